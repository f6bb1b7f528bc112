-- Both one-hop lists per asset.
WITH a AS (SELECT source_asset AS asset FROM asset_edges UNION SELECT target_asset FROM asset_edges)
SELECT a.asset,
       coalesce((SELECT list_sort(list(DISTINCT source_asset)) FROM asset_edges e WHERE e.target_asset = a.asset), []) AS upstream,
       coalesce((SELECT list_sort(list(target_asset)) FROM asset_edges e WHERE e.source_asset = a.asset), []) AS downstream
FROM a
