-- Overall trust score per system with weights completeness 0.4, accuracy 0.3, timeliness 0.3.
WITH r AS (
    SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
           floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_purchase_date)) / 86400000000.0) AS age
    FROM customer_records
), a AS (
    SELECT source_id, count(*) AS n,
           100.0 * (count(customer_id) + count(rev) + count(order_count)) / (3.0 * count(*)) AS completeness,
           (100.0 * count(*) FILTER (WHERE rev BETWEEN 0 AND 100000) / count(*)
            + 100.0 * count(*) FILTER (WHERE order_count BETWEEN 0 AND 1000) / count(*)) / 2 AS accuracy,
           count(*) FILTER (WHERE age <= 90) AS fresh, avg(age) AS mean_age
    FROM r GROUP BY source_id
), s AS (
    SELECT source_id, completeness, accuracy,
           CASE WHEN mean_age IS NULL THEN 0 ELSE least(100, greatest(0, 100.0 * fresh / n
                - CASE WHEN mean_age > 90 THEN least(30, 10 * (mean_age - 90) / 90) ELSE 0 END)) END AS timeliness
    FROM a
), o AS (SELECT source_id, 0.4 * completeness + 0.3 * accuracy + 0.3 * timeliness AS overall FROM s)
SELECT source_id, round(overall, 2) AS overall_score,
       CASE WHEN overall >= 90 THEN 'verified' WHEN overall >= 75 THEN 'high' WHEN overall >= 60 THEN 'medium'
            WHEN overall >= 40 THEN 'low' ELSE 'untrusted' END AS trust_level
FROM o
