-- Mean present percentage over customer_id, revenue and order_count per system.
SELECT source_id,
       round((100.0 * count(customer_id) + 100.0 * count(*) FILTER (WHERE NOT isnan(revenue)) + 100.0 * count(order_count))
             / (3.0 * count(*)), 2) AS completeness
FROM customer_records GROUP BY source_id
