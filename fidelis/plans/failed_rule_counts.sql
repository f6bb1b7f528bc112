-- Runs per system and rule whose details list that rule as failed.
WITH j AS (
    SELECT source_id, run_at, try(CAST(details AS JSON)) AS d FROM quality_runs WHERE details IS NOT NULL
), ok AS (
    SELECT source_id, run_at, d FROM j
    WHERE d IS NOT NULL AND json_type(d) = 'OBJECT' AND json_type(d, '$.failed_rules') = 'ARRAY'
), r AS (
    SELECT DISTINCT source_id, run_at, x.value AS rule_name, rowid_ FROM (
        SELECT *, row_number() OVER () AS rowid_ FROM ok
    ), LATERAL (SELECT unnest(CAST(json_extract(d, '$.failed_rules[*]') AS JSON[])) AS e) t,
       LATERAL (SELECT json_extract_string(t.e, '$') AS value, json_type(t.e) AS ty) x
    WHERE x.ty = 'VARCHAR'
)
SELECT source_id, rule_name, count(*) AS failing_runs, max(run_at) AS last_failed_at FROM r GROUP BY ALL
