-- Six trust dimensions, overall score and level per system, over customer_records.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
           floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_purchase_date)) / 86400000000.0) AS age
    FROM customer_records
), keys AS (
    SELECT source_id, customer_id, count(*) AS c FROM customer_records GROUP BY ALL
), dup AS (
    SELECT source_id, sum(CASE WHEN c > 1 THEN c ELSE 0 END) AS dup FROM keys GROUP BY ALL
), a AS (
    SELECT source_id, count(*) AS n,
           count(customer_id) AS p1, count(rev) AS p2, count(order_count) AS p3,
           count(*) FILTER (WHERE rev BETWEEN 0 AND 100000) AS in1,
           count(*) FILTER (WHERE order_count BETWEEN 0 AND 1000) AS in2,
           count(rev) AS c1, avg(rev) AS m1, stddev_samp(rev) AS s1,
           count(order_count) AS c2, avg(order_count) AS m2, stddev_samp(order_count) AS s2,
           count(*) FILTER (WHERE age <= 90) AS fresh, avg(age) AS mean_age,
           count(*) FILTER (WHERE customer_segment IN ('gold', 'silver', 'bronze', 'platinum')) AS v1,
           count(*) FILTER (WHERE regexp_full_match(country_code, '[A-Z]{2}')) AS v2
    FROM r GROUP BY ALL
), d AS (
    SELECT a.source_id, n,
        100.0 * (p1 + p2 + p3) / (3.0 * n) AS completeness,
        (100.0 * in1 / n + 100.0 * in2 / n) / 2 AS accuracy,
        coalesce(
            (coalesce(CASE WHEN c1 >= 2 AND m1 <> 0 THEN greatest(0, 100 - 100 * abs(s1 / m1)) END, 0)
             + coalesce(CASE WHEN c2 >= 2 AND m2 <> 0 THEN greatest(0, 100 - 100 * abs(s2 / m2)) END, 0))
            / nullif((CASE WHEN c1 >= 2 AND m1 <> 0 THEN 1 ELSE 0 END) + (CASE WHEN c2 >= 2 AND m2 <> 0 THEN 1 ELSE 0 END), 0),
            80) AS consistency,
        CASE WHEN mean_age IS NULL THEN 0
             ELSE least(100, greatest(0, 100.0 * fresh / n
                  - CASE WHEN mean_age > 90 THEN least(30, 10 * (mean_age - 90) / 90) ELSE 0 END)) END AS timeliness,
        (100.0 * v1 / n + 100.0 * v2 / n) / 2 AS validity,
        100.0 * (1 - coalesce(dup.dup, 0) / n) AS uniqueness
    FROM a LEFT JOIN dup ON a.source_id IS NOT DISTINCT FROM dup.source_id
), o AS (
    SELECT *, 0.20 * completeness + 0.25 * accuracy + 0.25 * consistency + 0.15 * timeliness
              + 0.10 * validity + 0.05 * uniqueness AS overall FROM d
)
SELECT source_id, n AS row_count,
       round(completeness, 2) AS completeness, round(accuracy, 2) AS accuracy,
       round(consistency, 2) AS consistency, round(timeliness, 2) AS timeliness,
       round(validity, 2) AS validity, round(uniqueness, 2) AS uniqueness,
       round(overall, 2) AS overall_score,
       CASE WHEN overall >= 90 THEN 'verified' WHEN overall >= 75 THEN 'high'
            WHEN overall >= 60 THEN 'medium' WHEN overall >= 40 THEN 'low' ELSE 'untrusted' END AS trust_level
FROM o
