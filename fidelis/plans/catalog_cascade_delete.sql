-- Row counts before and after removing retired systems and their dependents.
WITH gone AS (SELECT system_id FROM data_systems WHERE NOT is_active)
SELECT 'data_systems' AS table_name, (SELECT count(*) FROM data_systems) AS rows_before,
       (SELECT count(*) FROM gone) AS rows_removed, (SELECT count(*) FROM data_systems WHERE system_id NOT IN (SELECT system_id FROM gone)) AS rows_after
UNION ALL SELECT 'metric_definitions', (SELECT count(*) FROM metric_definitions),
       (SELECT count(*) FROM metric_definitions WHERE source_id IN (SELECT system_id FROM gone)),
       (SELECT count(*) FROM metric_definitions WHERE source_id IS NULL OR source_id NOT IN (SELECT system_id FROM gone))
UNION ALL SELECT 'flow_requests', (SELECT count(*) FROM flow_requests),
       (SELECT count(*) FROM flow_requests WHERE from_id IN (SELECT system_id FROM gone) OR to_id IN (SELECT system_id FROM gone)),
       (SELECT count(*) FROM flow_requests WHERE NOT (from_id IN (SELECT system_id FROM gone) OR to_id IN (SELECT system_id FROM gone)))
UNION ALL SELECT 'quality_runs', (SELECT count(*) FROM quality_runs),
       (SELECT count(*) FROM quality_runs WHERE source_id IN (SELECT system_id FROM gone)),
       (SELECT count(*) FROM quality_runs WHERE source_id IS NULL OR source_id NOT IN (SELECT system_id FROM gone))
UNION ALL SELECT 'trust_history', (SELECT count(*) FROM trust_history),
       (SELECT count(*) FROM trust_history WHERE source_id IN (SELECT system_id FROM gone)),
       (SELECT count(*) FROM trust_history WHERE source_id IS NULL OR source_id NOT IN (SELECT system_id FROM gone))
