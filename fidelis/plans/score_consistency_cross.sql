-- Exact-match consistency of revenue and customer_segment between systems 3 and 7.
WITH j AS (
    SELECT l.revenue AS lr, r.revenue AS rr, l.customer_segment AS ls, r.customer_segment AS rs
    FROM customer_records l JOIN customer_records r
      ON l.source_id = 3 AND r.source_id = 7 AND l.customer_id IS NOT DISTINCT FROM r.customer_id
), m AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE NOT isnan(lr) AND NOT isnan(rr) AND lr = rr) AS m1,
           count(*) FILTER (WHERE ls = rs) AS m2
    FROM j
)
SELECT 3 AS left_source_id, 7 AS right_source_id, n AS joined_rows,
       CASE WHEN n = 0 THEN 50 ELSE round((100.0 * m1 / n + 100.0 * m2 / n) / 2, 2) END AS consistency
FROM m
