-- Every definition with its metric and system names.
SELECT d.definition_id, d.metric_id, m.name AS metric_name, d.source_id, s.name AS system_name, d.local_name
FROM metric_definitions d LEFT JOIN metric_catalog m ON m.metric_id = d.metric_id
LEFT JOIN data_systems s ON s.system_id = d.source_id
