-- Pairs of definitions of one active metric mapping different canonical column sets.
WITH d AS (
    SELECT d.metric_id, d.definition_id, d.source_id,
           list_sort(list_distinct(list_transform(d.column_mapping, lambda x: x.canonical_column))) AS keys,
           len(d.column_mapping) AS n,
           row_number() OVER (PARTITION BY d.metric_id ORDER BY s.name COLLATE "C" NULLS FIRST, d.source_id) AS pos
    FROM metric_definitions d JOIN metric_catalog m ON m.metric_id = d.metric_id AND m.is_active
    LEFT JOIN data_systems s ON s.system_id = d.source_id
)
SELECT a.metric_id, a.definition_id AS definition_a, b.definition_id AS definition_b,
       a.source_id AS source_a_id, b.source_id AS source_b_id, 'column_mapping' AS divergence_type, 'medium' AS severity,
       list_sort(list_filter(a.keys, lambda x: NOT list_contains(b.keys, x))) AS only_in_a,
       list_sort(list_filter(b.keys, lambda x: NOT list_contains(a.keys, x))) AS only_in_b
FROM d a JOIN d b ON a.metric_id = b.metric_id AND a.pos < b.pos
WHERE a.n > 0 AND b.n > 0 AND a.keys <> b.keys
