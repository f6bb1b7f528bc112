-- Distinct direct upstream sources per target asset, sorted.
SELECT target_asset AS asset, list_sort(list(DISTINCT source_asset)) AS sources FROM asset_edges GROUP BY target_asset
