-- Pairs of definitions of one active metric whose non-empty filter sets differ.
WITH d AS (
    SELECT d.*, s.name AS sname,
           row_number() OVER (PARTITION BY d.metric_id ORDER BY s.name COLLATE "C" NULLS FIRST, d.source_id) AS pos
    FROM metric_definitions d JOIN metric_catalog m ON m.metric_id = d.metric_id AND m.is_active
    LEFT JOIN data_systems s ON s.system_id = d.source_id
), p AS (
    SELECT a.metric_id, a.definition_id AS definition_a, b.definition_id AS definition_b,
           a.source_id AS source_a_id, b.source_id AS source_b_id,
           list_sort(list_distinct(a.filters)) AS fa, list_sort(list_distinct(b.filters)) AS fb
    FROM d a JOIN d b ON a.metric_id = b.metric_id AND a.pos < b.pos
)
SELECT metric_id, definition_a, definition_b, source_a_id, source_b_id, 'filter' AS divergence_type, 'high' AS severity,
       list_sort(list_concat(list_filter(fa, lambda x: NOT list_contains(fb, x)), list_filter(fb, lambda x: NOT list_contains(fa, x)))) AS difference
FROM p WHERE len(fa) > 0 AND len(fb) > 0 AND fa <> fb
