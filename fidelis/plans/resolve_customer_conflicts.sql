WITH trust AS (
  SELECT source_id, arg_max(overall_score, (calculated_at, score_id)) FILTER (true) AS score FROM trust_history GROUP BY source_id
), ranked AS (
  SELECT source_id, row_number() OVER (ORDER BY CASE WHEN isnan(score) THEN NULL ELSE score END DESC NULLS LAST, source_id) AS place
  FROM (SELECT DISTINCT source_id FROM customer_records) LEFT JOIN trust USING (source_id)
), records AS (
  SELECT customer_id, source_id, -place AS preference, updated_at, order_count, last_purchase_date,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
    CASE WHEN trim(customer_segment, ' ') != '' THEN customer_segment END AS customer_segment,
    CASE WHEN trim(country_code, ' ') != '' THEN country_code END AS country_code,
    CASE WHEN trim(email, ' ') != '' THEN email END AS email
  FROM customer_records JOIN ranked USING (source_id) WHERE customer_id IS NOT NULL
)
SELECT customer_id,
  arg_max(revenue, (preference, updated_at, revenue)) FILTER (revenue IS NOT NULL) AS revenue,
  arg_max(order_count, (preference, updated_at, order_count)) FILTER (order_count IS NOT NULL) AS order_count,
  arg_max(customer_segment, (preference, updated_at, customer_segment)) FILTER (customer_segment IS NOT NULL) AS customer_segment,
  arg_max(last_purchase_date, (preference, updated_at, last_purchase_date)) FILTER (last_purchase_date IS NOT NULL) AS last_purchase_date,
  arg_max(country_code, (preference, updated_at, country_code)) FILTER (country_code IS NOT NULL) AS country_code,
  arg_max(email, (preference, updated_at, email)) FILTER (email IS NOT NULL) AS email,
  count(DISTINCT source_id) AS systems,
  list_filter([
    CASE WHEN count(DISTINCT country_code) > 1 THEN 'country_code' END, CASE WHEN count(DISTINCT customer_segment) > 1 THEN 'customer_segment' END,
    CASE WHEN count(DISTINCT email) > 1 THEN 'email' END, CASE WHEN count(DISTINCT last_purchase_date) > 1 THEN 'last_purchase_date' END,
    CASE WHEN count(DISTINCT order_count) > 1 THEN 'order_count' END, CASE WHEN count(DISTINCT revenue) > 1 THEN 'revenue' END
  ], lambda x: x IS NOT NULL) AS conflicting_fields
FROM records GROUP BY customer_id
