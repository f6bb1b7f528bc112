-- One-row catalog health figures.
SELECT (SELECT count(*) FROM data_systems WHERE is_active) AS active_systems,
       (SELECT count(*) FROM metric_catalog WHERE is_active) AS active_metrics,
       (SELECT count(*) FROM metric_definitions) AS definitions,
       (SELECT count(*) FROM metric_definitions WHERE NOT is_consistent) AS inconsistent_definitions,
       (SELECT overall_score FROM trust_history ORDER BY calculated_at DESC, score_id DESC LIMIT 1) AS latest_trust_score
