-- Metrics carried by each current flow, with names.
WITH r AS (
    SELECT from_id, to_id, coalesce(flow_type, 'etl') AS flow_type, unnest(metrics_transferred) AS metric_id
    FROM flow_requests WHERE NOT (channel = 'form' AND from_id = to_id)
), d AS (SELECT DISTINCT * FROM r)
SELECT d.from_id, d.to_id, d.flow_type, d.metric_id, m.name AS metric_name
FROM d LEFT JOIN metric_catalog m ON m.metric_id = d.metric_id
