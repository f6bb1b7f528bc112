-- Trust scores that fell by ten points or more from the system's previous score.
WITH p AS (
    SELECT source_id, score_id, calculated_at, overall_score,
           lag(score_id) OVER w AS previous_score_id, lag(overall_score) OVER w AS previous_score
    FROM trust_history WINDOW w AS (PARTITION BY source_id ORDER BY calculated_at, score_id)
)
SELECT *, previous_score - overall_score AS "drop" FROM p
WHERE previous_score_id IS NOT NULL AND previous_score - overall_score >= 10
