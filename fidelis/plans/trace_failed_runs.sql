WITH latest_state AS (
  SELECT from_id, to_id, coalesce(flow_type, 'etl') AS flow_type,
    coalesce(arg_max(is_active, (requested_at, request_id)) FILTER (is_active IS NOT NULL), true) AS is_active
  FROM flow_requests WHERE from_id != to_id GROUP BY ALL
), feeds AS (
  SELECT DISTINCT from_id, to_id FROM latest_state WHERE is_active
), failed AS (
  SELECT run_id, source_id, run_at FROM quality_runs WHERE NOT passed
), before AS (
  SELECT r.run_id, u.source_id AS feeder, u.run_at, u.run_id AS feeder_run
  FROM failed r JOIN feeds f ON f.to_id = r.source_id JOIN failed u ON u.source_id = f.from_id
  WHERE u.run_at >= r.run_at - INTERVAL 168 HOUR AND u.run_at < r.run_at
)
SELECT r.run_id, r.source_id, r.run_at,
  (SELECT count(*) FROM feeds f WHERE f.to_id = r.source_id)::int AS upstream_systems,
  coalesce(b.feeders, []) AS failed_upstream, b.latest AS upstream_run_id
FROM failed r LEFT JOIN (
  SELECT run_id, list_sort(list(DISTINCT feeder)) AS feeders, arg_max(feeder_run, (run_at, feeder_run)) AS latest FROM before GROUP BY run_id
) b USING (run_id)
