-- Governance catalog counts.
SELECT (SELECT count(*) FROM metric_catalog) AS metric_count,
       (SELECT count(*) FROM metric_catalog WHERE is_active) AS active_metric_count,
       (SELECT count(*) FROM data_systems) AS system_count,
       (SELECT count(*) FROM (SELECT source_asset FROM asset_edges UNION SELECT target_asset FROM asset_edges)) AS asset_count,
       (SELECT count(*) FROM asset_edges) AS edge_count,
       (SELECT count(*) FROM (SELECT DISTINCT source_asset, target_asset FROM asset_edges)) AS distinct_edge_count
