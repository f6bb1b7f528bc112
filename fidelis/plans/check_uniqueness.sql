-- Rows sharing a customer key with another row, per system (null keys equal).
WITH k AS (SELECT source_id, customer_id, count(*) AS c FROM customer_records GROUP BY ALL)
SELECT source_id, sum(c) AS total_rows,
       coalesce(sum(c) FILTER (WHERE c > 1), 0) AS duplicate_rows,
       count(*) FILTER (WHERE c > 1) AS duplicated_keys,
       round(100.0 * coalesce(sum(c) FILTER (WHERE c > 1), 0) / sum(c), 2) AS percentage,
       coalesce(sum(c) FILTER (WHERE c > 1), 0) = 0 AS passed
FROM k GROUP BY ALL
