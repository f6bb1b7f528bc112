-- Mean in-range percentage of revenue and order_count per system; missing values fail.
SELECT source_id,
       round((100.0 * count(*) FILTER (WHERE NOT isnan(revenue) AND revenue BETWEEN 0 AND 100000) / count(*)
              + 100.0 * count(*) FILTER (WHERE order_count BETWEEN 0 AND 1000) / count(*)) / 2, 2) AS accuracy
FROM customer_records GROUP BY source_id
