-- Freshness of last_purchase_date per system against 90 days at 2025-01-01.
WITH r AS (
    SELECT source_id,
           floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_purchase_date)) / 86400000000.0) AS age
    FROM customer_records
), a AS (SELECT source_id, count(*) AS n, count(*) FILTER (WHERE age <= 90) AS fresh, avg(age) AS mean_age FROM r GROUP BY source_id)
SELECT source_id,
       round(CASE WHEN mean_age IS NULL THEN 0
                  ELSE least(100, greatest(0, 100.0 * fresh / n
                       - CASE WHEN mean_age > 90 THEN least(30, 10 * (mean_age - 90) / 90) ELSE 0 END)) END, 2) AS timeliness
FROM a
