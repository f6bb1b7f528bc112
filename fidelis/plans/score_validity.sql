-- Mean pass rate of four business rules per system; missing values fail.
SELECT source_id,
       round((100.0 * count(*) FILTER (WHERE order_count BETWEEN 0 AND 1000)
              + 100.0 * count(*) FILTER (WHERE customer_segment IN ('gold', 'silver', 'bronze', 'platinum'))
              + 100.0 * count(*) FILTER (WHERE regexp_full_match(country_code, '[A-Z]{2}'))
              + 100.0 * count(*) FILTER (WHERE regexp_full_match(email, '[^@ ]+@[^@ ]+'))) / (4.0 * count(*)), 2) AS validity
FROM customer_records GROUP BY source_id
