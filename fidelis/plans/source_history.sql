-- Last twenty validation runs and trust scores per system, newest first.
SELECT * FROM (
    SELECT source_id, 'validation' AS kind,
           CAST(row_number() OVER (PARTITION BY source_id ORDER BY run_at DESC, run_id DESC) AS INTEGER) AS position,
           run_id AS id, run_at AS time, quality_score AS score FROM quality_runs
    UNION ALL
    SELECT source_id, 'trust', CAST(row_number() OVER (PARTITION BY source_id ORDER BY calculated_at DESC, score_id DESC) AS INTEGER),
           score_id, calculated_at, overall_score FROM trust_history
) WHERE position <= 20
