-- Four measurable data-quality policies per system, level error.
WITH c AS (
    SELECT source_id, customer_id, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev, order_count
    FROM customer_records
), a AS (
    SELECT source_id, count(*) AS n,
           100.0 * (count(customer_id) + count(rev) + count(order_count)) / (3.0 * count(*)) AS completeness,
           (count(*) - count(customer_id)) + (count(*) - count(rev)) AS nulls
    FROM c GROUP BY ALL
), k AS (SELECT source_id, customer_id, count(*) AS cnt FROM c GROUP BY ALL),
d AS (SELECT source_id, coalesce(sum(cnt) FILTER (WHERE cnt > 1), 0) AS dup FROM k GROUP BY ALL),
x AS (
    SELECT o.source_id, count(*) AS joined,
           count(*) FILTER (WHERE abs(o.rev - r.rev) <= 0.01) AS agree
    FROM c o JOIN c r ON r.source_id = 3 AND o.customer_id IS NOT DISTINCT FROM r.customer_id
    WHERE o.source_id <> 3 GROUP BY ALL
), m AS (
    SELECT a.source_id, completeness, nulls, 100.0 * dup / n AS dup_pct,
           CASE WHEN a.source_id = 3 OR coalesce(joined, 0) = 0 THEN NULL ELSE 100.0 * agree / joined END AS cross_pct
    FROM a JOIN d USING (source_id) LEFT JOIN x USING (source_id)
)
SELECT source_id, 'completeness' AS rule, completeness AS value, completeness > 95 AS passed, 'error' AS level FROM m
UNION ALL SELECT source_id, 'critical_nulls', nulls, nulls = 0, 'error' FROM m
UNION ALL SELECT source_id, 'duplicates', dup_pct, dup_pct < 1, 'error' FROM m
UNION ALL SELECT source_id, 'cross_system', cross_pct, cross_pct > 98, 'error' FROM m
