-- Values outside the allowed ranges per system and column; missing values pass.
WITH u AS (
    SELECT source_id, 'revenue' AS column_name,
           CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS v, 0.0 AS lo, 100000.0 AS hi
    FROM customer_records
    UNION ALL
    SELECT source_id, 'order_count', CAST(order_count AS DOUBLE), 0.0, 1000.0 FROM customer_records
)
SELECT source_id, column_name, count(*) AS total_count,
       count(*) FILTER (WHERE v < lo OR v > hi) AS outside_count,
       round(100.0 * count(*) FILTER (WHERE v < lo OR v > hi) / count(*), 2) AS percentage,
       min(v) AS min_value, max(v) AS max_value,
       count(*) FILTER (WHERE v < lo OR v > hi) = 0 AS passed
FROM u GROUP BY ALL
