-- Rule suite per system summarised as one validation run.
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
    SELECT a.source_id,
           min_present / n >= 0.95 AS completeness_ok,
           NOT has_dup AS uniqueness_ok,
           outside = 0 AS ranges_ok
    FROM a JOIN d USING (source_id)
), w AS (
    SELECT source_id,
           (CASE WHEN completeness_ok THEN 1 ELSE 0 END) + (CASE WHEN uniqueness_ok THEN 1 ELSE 0 END)
               + (CASE WHEN ranges_ok THEN 1 ELSE 0 END) + 1 AS passed_rules,
           (CASE WHEN completeness_ok THEN 0 ELSE 5 END) + (CASE WHEN uniqueness_ok THEN 0 ELSE 5 END)
               + (CASE WHEN ranges_ok THEN 0 ELSE 3 END) AS failed_weight
    FROM r
)
SELECT source_id, 4 AS total_rules, passed_rules, 4 - passed_rules AS failed_rules,
       CASE WHEN failed_weight = 0 THEN 100.0 ELSE 0.0 END AS quality_score,
       round(100.0 * (1 - failed_weight / 16.0), 2) AS graded_score,
       failed_weight = 0 AS passed
FROM w
