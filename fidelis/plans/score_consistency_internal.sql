-- Relative spread of revenue and order_count per system; 80 when no column is eligible.
WITH a AS (
    SELECT source_id,
           count(CASE WHEN NOT isnan(revenue) THEN revenue END) AS c1, avg(CASE WHEN NOT isnan(revenue) THEN revenue END) AS m1,
           stddev_samp(CASE WHEN NOT isnan(revenue) THEN revenue END) AS s1,
           count(order_count) AS c2, avg(order_count) AS m2, stddev_samp(order_count) AS s2
    FROM customer_records GROUP BY source_id
), e AS (
    SELECT source_id,
           CASE WHEN c1 >= 2 AND m1 <> 0 THEN greatest(0, 100 - 100 * abs(s1 / m1)) END AS x1,
           CASE WHEN c2 >= 2 AND m2 <> 0 THEN greatest(0, 100 - 100 * abs(s2 / m2)) END AS x2
    FROM a
)
SELECT source_id,
       round(CASE WHEN x1 IS NULL AND x2 IS NULL THEN 80 ELSE (coalesce(x1, 0) + coalesce(x2, 0))
             / ((CASE WHEN x1 IS NULL THEN 0 ELSE 1 END) + (CASE WHEN x2 IS NULL THEN 0 ELSE 1 END)) END, 2) AS consistency
FROM e
