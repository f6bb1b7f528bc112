-- Completeness, accuracy and uniqueness per (system, extract batch) over the whole table.
WITH k AS (SELECT source_id, batch_id, customer_id, count(*) AS c FROM customer_records GROUP BY ALL),
d AS (SELECT source_id, batch_id, coalesce(sum(c) FILTER (WHERE c >= 2), 0) AS dup FROM k GROUP BY ALL),
a AS (
    SELECT source_id, batch_id, count(*) AS n,
           count(customer_id) AS p1, count(*) FILTER (WHERE NOT isnan(revenue)) AS p2, count(order_count) AS p3,
           count(*) FILTER (WHERE NOT isnan(revenue) AND revenue BETWEEN 0 AND 100000) AS r1,
           count(*) FILTER (WHERE order_count BETWEEN 0 AND 1000) AS r2
    FROM customer_records GROUP BY ALL
)
SELECT a.source_id, a.batch_id, n AS rows,
       round((100.0 * p1 / n + 100.0 * p2 / n + 100.0 * p3 / n) / 3, 2) AS completeness,
       round((100.0 * r1 / n + 100.0 * r2 / n) / 2, 2) AS accuracy,
       round(100.0 * (1 - dup / n), 2) AS uniqueness
FROM a JOIN d USING (source_id, batch_id)
