-- Newest ten validation runs and newest ten trust scores.
SELECT * FROM (
    SELECT 'validation' AS kind, CAST(row_number() OVER (ORDER BY run_at DESC, run_id DESC) AS INTEGER) AS position,
           run_id AS id, source_id, run_at AS time, quality_score AS score FROM quality_runs
) WHERE position <= 10
UNION ALL
SELECT * FROM (
    SELECT 'trust' AS kind, CAST(row_number() OVER (ORDER BY calculated_at DESC, score_id DESC) AS INTEGER) AS position,
           score_id AS id, source_id, calculated_at AS time, overall_score AS score FROM trust_history
) WHERE position <= 10
