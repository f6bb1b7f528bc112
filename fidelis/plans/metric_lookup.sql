-- Catalog entry for every metric name referenced by change requests.
SELECT r.requested_name, m.metric_id, m.display_name, m.data_type, m.is_active
FROM (SELECT DISTINCT metric_name AS requested_name FROM metric_changes) r
LEFT JOIN metric_catalog m ON m.name = r.requested_name
