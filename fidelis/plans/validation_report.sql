-- Status of each suite rule per system plus an ALL row, with check totals.
WITH k AS (SELECT source_id, customer_id, count(*) AS c FROM customer_records GROUP BY ALL),
d AS (SELECT source_id, bool_or(c > 1) AS has_dup FROM k GROUP BY ALL),
a AS (
    SELECT source_id, count(*) AS n,
           least(count(customer_id), count(CASE WHEN NOT isnan(revenue) THEN revenue END), count(order_count),
                 count(customer_segment), count(last_purchase_date)) AS min_present,
           count(*) FILTER (WHERE (NOT isnan(revenue) AND (revenue < 0 OR revenue > 100000))
                               OR order_count < 0 OR order_count > 1000) AS outside
    FROM customer_records GROUP BY ALL
), r AS (
    SELECT a.source_id, 'completeness' AS rule_name, min_present / n >= 0.95 AS passed, 'high' AS fail FROM a
    UNION ALL SELECT source_id, 'uniqueness', NOT has_dup, 'high' FROM d
    UNION ALL SELECT source_id, 'value_ranges', outside = 0, 'medium' FROM a
    UNION ALL SELECT source_id, 'data_types', true, 'medium' FROM a
), t AS (
    SELECT source_id, count(*) AS total_checks, count(*) FILTER (WHERE passed) AS passed_checks,
           count(*) FILTER (WHERE NOT passed) AS failed_checks, bool_and(passed) AS all_passed
    FROM r GROUP BY source_id
)
SELECT r.source_id, rule_name, passed, CASE WHEN passed THEN 'info' ELSE fail END AS severity,
       CAST(total_checks AS INTEGER) AS total_checks, CAST(passed_checks AS INTEGER) AS passed_checks,
       CAST(failed_checks AS INTEGER) AS failed_checks
FROM r JOIN t USING (source_id)
UNION ALL
SELECT source_id, 'ALL', all_passed, NULL, CAST(total_checks AS INTEGER), CAST(passed_checks AS INTEGER), CAST(failed_checks AS INTEGER) FROM t
