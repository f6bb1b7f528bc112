-- Coverage of the active metric catalog by definitions.
SELECT (SELECT count(*) FROM metric_catalog WHERE is_active) AS active_metrics,
       (SELECT count(*) FROM metric_catalog m WHERE is_active AND EXISTS (SELECT 1 FROM metric_definitions d WHERE d.metric_id = m.metric_id)) AS covered_metrics,
       (SELECT count(*) FROM metric_definitions) AS total_definitions,
       (SELECT count(*) FROM metric_definitions WHERE NOT is_consistent) AS inconsistent_definitions
