WITH daily AS (
  SELECT source_id, CASE WHEN rule_name IN ('completeness_nulls', 'completeness_columns') THEN 'completeness' ELSE rule_name END AS rule,
    (checked_at AT TIME ZONE 'UTC')::date AS day, count(*) AS checks, count(*) FILTER (passed) AS passes
  FROM rule_results WHERE passed IS NOT NULL GROUP BY ALL
), trend AS (
  SELECT d.source_id, d.rule, d.day,
    sum(e.checks) FILTER (e.day > d.day - 7)::bigint AS checks_7d,
    100.0 * sum(e.passes) FILTER (e.day > d.day - 7) / sum(e.checks) FILTER (e.day > d.day - 7) AS pass_rate_7d,
    sum(e.checks)::bigint AS checks_30d, 100.0 * sum(e.passes) / sum(e.checks) AS pass_rate_30d
  FROM daily d JOIN daily e ON e.source_id = d.source_id AND e.rule = d.rule AND e.day BETWEEN d.day - 29 AND d.day
  GROUP BY ALL
)
SELECT *, pass_rate_7d < pass_rate_30d AS falling FROM trend
