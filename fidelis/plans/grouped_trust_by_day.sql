-- Completeness, accuracy and uniqueness per system and UTC change day.
WITH r AS (
    SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS day, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev
    FROM customer_records
), k AS (SELECT source_id, day, customer_id, count(*) AS c FROM r GROUP BY ALL),
d AS (SELECT source_id, day, coalesce(sum(c) FILTER (WHERE c > 1), 0) AS dup FROM k GROUP BY ALL),
a AS (
    SELECT source_id, day, count(*) AS n,
           100.0 * (count(customer_id) + count(rev) + count(order_count)) / (3.0 * count(*)) AS completeness,
           (100.0 * count(*) FILTER (WHERE rev BETWEEN 0 AND 100000) / count(*)
            + 100.0 * count(*) FILTER (WHERE order_count BETWEEN 0 AND 1000) / count(*)) / 2 AS accuracy
    FROM r GROUP BY ALL
)
SELECT a.source_id, a.day, n AS rows, round(completeness, 2) AS completeness, round(accuracy, 2) AS accuracy,
       round(100.0 * (1 - dup / n), 2) AS uniqueness
FROM a JOIN d ON a.source_id = d.source_id AND a.day = d.day
