-- Current flows folded from flow requests.
WITH r AS (
    SELECT *, coalesce(flow_type, 'etl') AS ft FROM flow_requests WHERE NOT (channel = 'form' AND from_id = to_id)
)
SELECT from_id, to_id, ft AS flow_type,
       arg_max(description, (requested_at, request_id)) FILTER (WHERE description IS NOT NULL) AS description,
       arg_max(schedule, (requested_at, request_id)) FILTER (WHERE schedule IS NOT NULL) AS schedule,
       coalesce(arg_max(is_active, (requested_at, request_id)) FILTER (WHERE is_active IS NOT NULL), true) AS is_active,
       list_sort(list_distinct(flatten(list(metrics_transferred)))) AS metrics_transferred,
       count(*) AS request_count, min(requested_at) AS created_at, max(requested_at) AS updated_at
FROM r GROUP BY from_id, to_id, ft
