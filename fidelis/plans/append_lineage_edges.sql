SELECT source_asset, target_asset,
  count(*) FILTER (recorded_at >= '2024-12-01 00:00:00+00') AS appended_edges,
  count(*) AS total_edges, appended_edges = total_edges AS is_new,
  arg_max(transformation, (recorded_at, transformation)) FILTER (transformation <> '') AS transformation
FROM asset_edges GROUP BY ALL HAVING appended_edges > 0
