-- Accuracy per system from its latest validation run.
WITH q AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY run_at DESC, run_id DESC) AS r FROM quality_runs)
SELECT source_id, run_id, CASE WHEN total_rules = 0 THEN 0 ELSE round(100.0 * passed_rules / total_rules, 2) END AS accuracy
FROM q WHERE r = 1
