-- Direct downstream targets per source asset, duplicates kept, sorted.
SELECT source_asset AS asset, list_sort(list(target_asset)) AS targets FROM asset_edges GROUP BY source_asset
