-- Present share of each required column per system.
WITH u AS (
    SELECT source_id, 'customer_id' AS column_name, customer_id IS NOT NULL AS p FROM customer_records
    UNION ALL SELECT source_id, 'revenue', revenue IS NOT NULL AND NOT isnan(revenue) FROM customer_records
    UNION ALL SELECT source_id, 'order_count', order_count IS NOT NULL FROM customer_records
    UNION ALL SELECT source_id, 'customer_segment', customer_segment IS NOT NULL FROM customer_records
    UNION ALL SELECT source_id, 'last_purchase_date', last_purchase_date IS NOT NULL FROM customer_records
)
SELECT source_id, column_name, count(*) AS total_count, count(*) FILTER (WHERE p) AS present_count,
       round(count(*) FILTER (WHERE p) / count(*), 4) AS ratio,
       count(*) FILTER (WHERE p) / count(*) < 0.95 AS below_threshold
FROM u GROUP BY ALL
