-- Recorded edges collapsed per (source, target).
SELECT source_asset, target_asset, count(*) AS edge_count,
       arg_max(transformation, (recorded_at, transformation)) FILTER (WHERE transformation IS NOT NULL AND transformation <> '') AS transformation,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM asset_edges GROUP BY ALL
