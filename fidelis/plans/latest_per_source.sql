-- Every system with its latest trust score and latest validation run.
WITH t AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY calculated_at DESC, score_id DESC) AS r FROM trust_history),
q AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY run_at DESC, run_id DESC) AS r FROM quality_runs)
SELECT s.system_id, s.name, t.score_id, t.overall_score, t.trust_level, q.run_id, q.quality_score, q.passed
FROM data_systems s LEFT JOIN t ON t.source_id = s.system_id AND t.r = 1
LEFT JOIN q ON q.source_id = s.system_id AND q.r = 1
