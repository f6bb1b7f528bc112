-- Dictionary entry per metric with the sorted distinct names of defining systems.
SELECT m.name, m.description, m.formula AS calculation, m.data_type, m.owner AS business_owner,
       coalesce((SELECT list_sort(list(DISTINCT s.name)) FROM metric_definitions d JOIN data_systems s ON s.system_id = d.source_id
                 WHERE d.metric_id = m.metric_id), []) AS source_systems,
       m.tags
FROM metric_catalog m
