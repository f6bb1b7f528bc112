-- Validation runs rolled up per system and UTC day, per system, and overall.
SELECT source_id, CAST(timezone('UTC', run_at) AS DATE) AS day, count(*) AS runs, count(*) FILTER (WHERE passed) AS passed_runs,
       round(avg(quality_score), 2) AS avg_quality, min(quality_score) AS min_quality, max(quality_score) AS max_quality
FROM quality_runs GROUP BY ROLLUP (source_id, CAST(timezone('UTC', run_at) AS DATE))
