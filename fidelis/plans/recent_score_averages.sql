-- Seven-day mean trust and quality scores up to 2025-01-01.
WITH t AS (SELECT overall_score FROM trust_history
           WHERE calculated_at BETWEEN TIMESTAMPTZ '2024-12-25 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00'),
q AS (SELECT quality_score FROM quality_runs WHERE quality_score IS NOT NULL
           AND run_at BETWEEN TIMESTAMPTZ '2024-12-25 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT (SELECT count(*) FROM t) AS trust_rows, coalesce((SELECT round(avg(overall_score), 1) FROM t), 0) AS avg_trust,
       (SELECT count(*) FROM q) AS quality_rows, coalesce((SELECT round(avg(quality_score), 1) FROM q), 0) AS avg_quality
