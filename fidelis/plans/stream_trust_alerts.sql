WITH customers AS (
  SELECT source_id, batch_id, customer_id, count(*) AS n FROM customer_records GROUP BY ALL
), repeated AS (
  SELECT source_id, batch_id, coalesce(sum(n) FILTER (n > 1), 0) AS repeats FROM customers GROUP BY ALL
), batches AS (
  SELECT source_id, batch_id, count(*) AS rows, max(extracted_at) AS last_arrival,
    100.0 * (count(customer_id) + count(*) FILTER (revenue IS NOT NULL AND NOT isnan(revenue)) + count(order_count)) / count(*) / 3 AS completeness,
    100.0 * (count(*) FILTER (revenue BETWEEN 0 AND 100000) + count(*) FILTER (order_count BETWEEN 0 AND 1000)) / count(*) / 2 AS accuracy
  FROM customer_records GROUP BY ALL
), scores AS (
  SELECT source_id, batch_id, rows, last_arrival, unnest(['completeness', 'accuracy', 'uniqueness']) AS dimension,
    unnest([completeness, accuracy, 100.0 * (1 - repeats / rows)]) AS score
  FROM batches JOIN repeated USING (source_id, batch_id)
)
SELECT source_id, batch_id, dimension, score, rows, last_arrival FROM scores WHERE score < 70 - 0.000001
