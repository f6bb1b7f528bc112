-- Every unordered pair of definitions of one metric, in system-name order.
WITH d AS (
    SELECT d.metric_id, d.definition_id, d.source_id,
           row_number() OVER (PARTITION BY d.metric_id ORDER BY s.name COLLATE "C" NULLS FIRST, d.source_id) AS pos
    FROM metric_definitions d LEFT JOIN data_systems s ON s.system_id = d.source_id
)
SELECT a.metric_id, row_number() OVER (PARTITION BY a.metric_id ORDER BY a.pos, b.pos) AS seq,
       a.definition_id AS definition_a, b.definition_id AS definition_b, a.source_id AS source_a_id, b.source_id AS source_b_id
FROM d a JOIN d b ON a.metric_id = b.metric_id AND a.pos < b.pos
