-- First five full rows per system whose customer key repeats (nulls equal), in column order.
WITH k AS (
    SELECT source_id, customer_id FROM customer_records GROUP BY ALL HAVING count(*) > 1
), e AS (
    SELECT c.* FROM customer_records c SEMI JOIN k
        ON c.source_id = k.source_id AND c.customer_id IS NOT DISTINCT FROM k.customer_id
), r AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY
        customer_id ASC NULLS FIRST, source_id ASC NULLS FIRST, revenue ASC NULLS FIRST,
        order_count ASC NULLS FIRST, customer_segment COLLATE "C" ASC NULLS FIRST,
        last_purchase_date ASC NULLS FIRST, country_code COLLATE "C" ASC NULLS FIRST,
        email COLLATE "C" ASC NULLS FIRST, notes COLLATE "C" ASC NULLS FIRST, updated_at ASC NULLS FIRST,
        extracted_at ASC NULLS FIRST, batch_id ASC NULLS FIRST) AS rank
    FROM e
)
SELECT source_id, CAST(rank AS INTEGER) AS rank, customer_id, revenue, order_count, customer_segment,
       last_purchase_date, country_code, email, notes, updated_at, extracted_at, batch_id
FROM r WHERE rank <= 5
