-- Definitions whose local name differs from the metric name beyond case and underscores.
SELECT d.metric_id, d.definition_id, d.source_id, d.local_name, 'Governance Standard' AS source_a, s.name AS source_b,
       'naming' AS divergence_type, 'medium' AS severity
FROM metric_definitions d LEFT JOIN metric_catalog m ON m.metric_id = d.metric_id
LEFT JOIN data_systems s ON s.system_id = d.source_id
WHERE coalesce(replace(lower(d.local_name), '_', '') <> replace(lower(m.name), '_', ''), true)
