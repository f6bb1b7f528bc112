-- First five differing joined rows per compared column between systems 3 and 7.
WITH l AS (SELECT * FROM customer_records WHERE source_id = 3),
r AS (SELECT * FROM customer_records WHERE source_id = 7),
j AS (
    SELECT l.customer_id, l.revenue AS lr, r.revenue AS rr, l.customer_segment AS ls, r.customer_segment AS rs
    FROM l JOIN r ON l.customer_id IS NOT DISTINCT FROM r.customer_id
), rev AS (
    SELECT 'revenue' AS column_name, customer_id, lr AS left_number, rr AS right_number,
           NULL::VARCHAR AS left_text, NULL::VARCHAR AS right_text,
           row_number() OVER (ORDER BY customer_id NULLS FIRST, lr NULLS FIRST, rr NULLS FIRST) AS rank
    FROM j WHERE NOT isnan(lr) AND NOT isnan(rr) AND abs(lr - rr) > 0.01
), seg AS (
    SELECT 'customer_segment', customer_id, NULL::DOUBLE, NULL::DOUBLE, ls, rs,
           row_number() OVER (ORDER BY customer_id NULLS FIRST, ls COLLATE "C" NULLS FIRST, rs COLLATE "C" NULLS FIRST)
    FROM j WHERE NOT (ls IS NOT NULL AND rs IS NOT NULL AND ls = rs)
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, customer_id, left_number, right_number, left_text, right_text
FROM (SELECT * FROM rev UNION ALL SELECT * FROM seg) WHERE rank <= 5
