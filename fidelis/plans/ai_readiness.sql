-- Readiness for model use from each system's latest score and the seven-day mean.
WITH t AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY calculated_at DESC, score_id DESC) AS r FROM trust_history),
s AS (
    SELECT source_id, overall_score AS score FROM t WHERE r = 1
    UNION ALL
    SELECT NULL, coalesce(round(avg(overall_score), 1), 0) FROM trust_history
    WHERE calculated_at BETWEEN TIMESTAMPTZ '2024-12-25 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT source_id, score, CASE WHEN score >= 75 THEN 'ready' WHEN score >= 50 THEN 'review' ELSE 'not_ready' END AS readiness FROM s
