WITH entries AS (
  SELECT * FROM data_assets
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY registered_at DESC, registration_id DESC) = 1
), linked AS (SELECT source_asset AS name FROM asset_edges UNION SELECT target_asset FROM asset_edges)
SELECT coalesce(e.name, l.name) AS name, e.name IS NOT NULL AS registered, l.name IS NOT NULL AS in_lineage,
  e.asset_type, e.description, e.source_system, e.columns, e.owner, e.classification, e.retention_period, e.registered_at
FROM entries e FULL JOIN linked l ON e.name = l.name
WHERE coalesce(e.name, l.name) IS NOT NULL
