-- Hourly completeness per system by event time over the whole table.
SELECT source_id, time_bucket(INTERVAL 1 HOUR, updated_at) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer,
       count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS missing_revenue,
       count(*) FILTER (WHERE customer_segment IS NULL) AS missing_segment,
       round((100.0 * count(customer_id) / count(*) + 100.0 * count(*) FILTER (WHERE NOT isnan(revenue)) / count(*)
              + 100.0 * count(customer_segment) / count(*)) / 3, 2) AS completeness
FROM customer_records GROUP BY ALL
