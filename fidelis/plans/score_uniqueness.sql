-- Share of rows per system without an exact whole-row repeat.
WITH g AS (
    SELECT source_id, count(*) AS c FROM customer_records
    GROUP BY source_id, customer_id, revenue, order_count, customer_segment, last_purchase_date, country_code,
             email, notes, updated_at, extracted_at, batch_id
)
SELECT source_id, coalesce(sum(c) FILTER (WHERE c > 1), 0) AS duplicate_rows,
       round(100.0 * (1 - coalesce(sum(c) FILTER (WHERE c > 1), 0) / sum(c)), 2) AS uniqueness
FROM g GROUP BY source_id
