-- Mismatch counts per column between systems 3 and 7, joined on customer_id (nulls equal).
WITH l AS (SELECT * FROM customer_records WHERE source_id = 3),
r AS (SELECT * FROM customer_records WHERE source_id = 7),
j AS (
    SELECT l.revenue AS lr, r.revenue AS rr, l.customer_segment AS ls, r.customer_segment AS rs
    FROM l JOIN r ON l.customer_id IS NOT DISTINCT FROM r.customer_id
),
m AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE NOT isnan(lr) AND NOT isnan(rr) AND abs(lr - rr) > 0.01) AS m_rev,
           count(*) FILTER (WHERE NOT (ls IS NOT NULL AND rs IS NOT NULL AND ls = rs)) AS m_seg
    FROM j
)
SELECT 'revenue' AS column_name, n AS joined_rows, m_rev AS mismatches,
       CASE WHEN n = 0 THEN 0 ELSE round(100.0 * m_rev / n, 2) END AS percentage, m_rev = 0 AS passed FROM m
UNION ALL
SELECT 'customer_segment', n, m_seg, CASE WHEN n = 0 THEN 0 ELSE round(100.0 * m_seg / n, 2) END, m_seg = 0 FROM m
