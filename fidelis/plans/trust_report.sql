-- Latest stored trust score per system as a status per dimension.
WITH t AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY calculated_at DESC, score_id DESC) AS r FROM trust_history),
l AS (SELECT * FROM t WHERE r = 1),
u AS (
    SELECT source_id, 'completeness' AS dimension, score_id, completeness_score AS score, overall_score FROM l
    UNION ALL SELECT source_id, 'accuracy', score_id, accuracy_score, overall_score FROM l
    UNION ALL SELECT source_id, 'consistency', score_id, consistency_score, overall_score FROM l
    UNION ALL SELECT source_id, 'timeliness', score_id, timeliness_score, overall_score FROM l
    UNION ALL SELECT source_id, 'validity', score_id, validity_score, overall_score FROM l
    UNION ALL SELECT source_id, 'uniqueness', score_id, uniqueness_score, overall_score FROM l
)
SELECT source_id, dimension, score_id, score,
       CASE WHEN score >= 75 THEN 'ok' WHEN score >= 60 THEN 'warn' ELSE 'fail' END AS status, overall_score,
       CAST(CASE WHEN overall_score >= 90 THEN 1 WHEN overall_score >= 75 THEN 2 WHEN overall_score >= 60 THEN 3 ELSE 4 END AS INTEGER) AS advice_tier
FROM u
