-- Mean of each trust dimension over the whole history.
SELECT coalesce(round(avg(completeness_score), 1), 0) AS completeness, coalesce(round(avg(accuracy_score), 1), 0) AS accuracy,
       coalesce(round(avg(consistency_score), 1), 0) AS consistency, coalesce(round(avg(timeliness_score), 1), 0) AS timeliness,
       coalesce(round(avg(validity_score), 1), 0) AS validity, coalesce(round(avg(uniqueness_score), 1), 0) AS uniqueness
FROM trust_history
