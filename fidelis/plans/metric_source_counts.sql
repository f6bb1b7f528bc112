-- Systems defining each metric with their stored consistency flags.
SELECT m.metric_id, count(d.definition_id) AS source_count,
       coalesce(list({'name': s.name, 'is_consistent': d.is_consistent} ORDER BY s.name NULLS FIRST, d.source_id)
                FILTER (WHERE d.definition_id IS NOT NULL), []) AS sources
FROM metric_catalog m LEFT JOIN metric_definitions d ON d.metric_id = m.metric_id
LEFT JOIN data_systems s ON s.system_id = d.source_id
GROUP BY m.metric_id
