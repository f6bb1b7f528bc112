WITH runs AS (
  SELECT *, lag(run_id) OVER w AS previous_run_id FROM reconciliation_runs
  WINDOW w AS (PARTITION BY metric_id ORDER BY run_at, run_id)
), findings AS (
  SELECT DISTINCT run_id, concat_ws('|', coalesce(d.divergence_type, '-'), coalesce(d.source_a_id::text, '-'), coalesce(d.source_b_id::text, '-')) AS f
  FROM (SELECT run_id, unnest(divergences) AS d FROM reconciliation_runs)
)
SELECT r.run_id, r.metric_id, r.run_at, r.status, r.consistency_score, r.previous_run_id, p.status AS previous_status,
  p.consistency_score AS previous_score, r.consistency_score - p.consistency_score AS score_change,
  (SELECT count(*) FROM findings a WHERE a.run_id = r.run_id AND NOT EXISTS (FROM findings b WHERE b.run_id = r.previous_run_id AND b.f = a.f))::int AS new_findings,
  (SELECT count(*) FROM findings a WHERE a.run_id = r.previous_run_id AND NOT EXISTS (FROM findings b WHERE b.run_id = r.run_id AND b.f = a.f))::int AS resolved_findings
FROM runs r JOIN (SELECT DISTINCT run_id, status, consistency_score FROM reconciliation_runs) p ON p.run_id = r.previous_run_id
WHERE r.status IS DISTINCT FROM p.status
