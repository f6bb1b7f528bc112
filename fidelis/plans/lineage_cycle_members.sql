-- Assets on a directed cycle with the length of the shortest cycle through each.
WITH RECURSIVE e AS (SELECT DISTINCT source_asset AS s, target_asset AS d FROM asset_edges),
r(asset, reachable, hops) USING KEY (asset, reachable) AS (
    SELECT s, d, 1 FROM e
    UNION
    SELECT r.asset, e.d, r.hops + 1 FROM r JOIN e ON r.reachable = e.s
    LEFT JOIN recurring.r AS seen ON seen.asset = r.asset AND seen.reachable = e.d
    WHERE seen.asset IS NULL
)
SELECT asset, CAST(min(hops) AS INTEGER) AS cycle_length FROM r WHERE asset = reachable GROUP BY asset
