-- Catalog and history rows that break keys, references, choices or bounds.
SELECT 'data_systems' AS table_name, system_id AS row_id, 'source_type_choice' AS rule FROM data_systems
    WHERE source_type NOT IN ('snowflake', 'tableau', 'database', 'api', 'file', 'other')
UNION ALL SELECT 'metric_catalog', metric_id, 'name_unique' FROM metric_catalog
    WHERE name IN (SELECT name FROM metric_catalog WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'metric_definitions', definition_id, 'metric_reference' FROM metric_definitions d
    WHERE NOT EXISTS (SELECT 1 FROM metric_catalog m WHERE m.metric_id = d.metric_id)
UNION ALL SELECT 'metric_definitions', definition_id, 'source_reference' FROM metric_definitions d
    WHERE NOT EXISTS (SELECT 1 FROM data_systems s WHERE s.system_id = d.source_id)
UNION ALL SELECT 'metric_definitions', definition_id, 'type_choice' FROM metric_definitions
    WHERE definition_type NOT IN ('metric', 'dimension', 'relationship')
UNION ALL SELECT 'metric_definitions', definition_id, 'pair_unique' FROM metric_definitions
    WHERE (metric_id, source_id) IN (SELECT (metric_id, source_id) FROM metric_definitions
                                     WHERE metric_id IS NOT NULL AND source_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'quality_runs', run_id, 'source_reference' FROM quality_runs q
    WHERE NOT EXISTS (SELECT 1 FROM data_systems s WHERE s.system_id = q.source_id)
UNION ALL SELECT 'quality_runs', run_id, 'score_bounds' FROM quality_runs WHERE quality_score < 0 OR quality_score > 100
UNION ALL SELECT 'trust_history', score_id, 'source_reference' FROM trust_history t
    WHERE NOT EXISTS (SELECT 1 FROM data_systems s WHERE s.system_id = t.source_id)
UNION ALL SELECT 'trust_history', score_id, 'score_bounds' FROM trust_history
    WHERE coalesce(overall_score NOT BETWEEN 0 AND 100, false) OR coalesce(completeness_score NOT BETWEEN 0 AND 100, false)
       OR coalesce(accuracy_score NOT BETWEEN 0 AND 100, false) OR coalesce(consistency_score NOT BETWEEN 0 AND 100, false)
       OR coalesce(timeliness_score NOT BETWEEN 0 AND 100, false) OR coalesce(validity_score NOT BETWEEN 0 AND 100, false)
       OR coalesce(uniqueness_score NOT BETWEEN 0 AND 100, false)
UNION ALL SELECT 'trust_history', score_id, 'level_choice' FROM trust_history
    WHERE trust_level NOT IN ('verified', 'high', 'medium', 'low', 'untrusted')
