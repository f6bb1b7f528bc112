-- Systems reachable over active current flows from systems whose latest trust level is low or untrusted.
WITH RECURSIVE latest AS (
    SELECT source_id, trust_level,
           row_number() OVER (PARTITION BY source_id ORDER BY calculated_at DESC, score_id DESC) AS r
    FROM trust_history
), origins AS (SELECT source_id FROM latest WHERE r = 1 AND trust_level IN ('low', 'untrusted')),
req AS (
    SELECT *, coalesce(flow_type, 'etl') AS ft FROM flow_requests WHERE NOT (channel = 'form' AND from_id = to_id)
), flows AS (
    SELECT from_id, to_id, ft,
           coalesce(arg_max(is_active, (requested_at, request_id)) FILTER (WHERE is_active IS NOT NULL), true) AS active
    FROM req GROUP BY from_id, to_id, ft
), e AS (SELECT DISTINCT from_id AS s, to_id AS d FROM flows WHERE active AND from_id <> to_id),
r(origin_id, reached_id, hops) USING KEY (origin_id, reached_id) AS (
    SELECT e.s, e.d, 1 FROM e JOIN origins o ON o.source_id = e.s
    UNION
    SELECT r.origin_id, e.d, r.hops + 1 FROM r JOIN e ON r.reached_id = e.s
    LEFT JOIN recurring.r AS seen ON seen.origin_id = r.origin_id AND seen.reached_id = e.d
    WHERE seen.origin_id IS NULL
)
SELECT origin_id, reached_id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY ALL
