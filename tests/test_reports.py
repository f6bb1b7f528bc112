"""Report jobs checked against brute-force pandas versions or against the jobs they summarise."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fidelis.plans import lineage_jobs, monitoring_jobs, reconcile_jobs
from tests.test_reconcile import nonempty, norm, sim


def test_trust_trend_is_the_ordered_history(spark, sf001):
    th = pd.read_parquet(f"{sf001}/trust_history.parquet").sort_values(["calculated_at", "score_id"])
    want = {s: [round(v, 6) for v in g.timeliness_score] for s, g in th.groupby("source_id")}
    got = {r.source_id: [round(p.score, 6) for p in r.points] for r in monitoring_jobs.trust_trend(spark, sf001).collect()}
    assert got == want


def test_run_records_agree_with_the_reports(spark, sf001):
    recs = {r.metric_id: r for r in reconcile_jobs.reconciliation_run_records(spark, sf001).collect()}
    scores = {r.metric_id: r for r in reconcile_jobs.metric_consistency_scores(spark, sf001).collect()}
    advice = {r.metric_id: list(r.advice) for r in reconcile_jobs.reconciliation_advice(spark, sf001).collect()}
    compared = {r.metric_id: list(r.source_ids) for r in reconcile_jobs.sources_compared(spark, sf001).collect()}
    log = pd.DataFrame([r.asDict() for r in reconcile_jobs.divergence_log(spark, sf001).collect()])
    assert set(recs) == set(scores)
    for mid, r in recs.items():
        s = scores[mid]
        assert (r.status, r.total_sources, r.consistent_sources, r.divergent_sources, r.consistency_score) == (
            s.status, s.total_sources, s.consistent_sources, s.divergent_sources, s.consistency_score,
        )
        assert list(r.advice) == advice[mid] and list(r.sources_compared) == compared[mid]
        seqs = [d.seq for d in r.divergences]
        assert seqs == sorted(seqs) and len(seqs) == s.finding_count
    if len(log):
        first = log.sort_values(["metric_id", "seq"]).groupby("metric_id").first()
        for mid, row in first.iterrows():
            d = recs[mid].divergences[0]
            assert (d.divergence_type, d.severity) == (row.divergence_type, row.severity)
    summary = reconcile_jobs.reconciliation_summary(spark, sf001).collect()[0]
    assert summary.metrics_analysed == len(scores)
    assert summary.divergent_metrics == sum(s.status == "divergent" for s in scores.values())
    assert summary.partial_metrics == sum(s.status == "partial" for s in scores.values())
    assert summary.total_findings == len(log)


def test_divergent_metric_flows_joins_flows_and_scores(spark, sf001):
    carried = {(r.from_id, r.to_id, r.flow_type, r.metric_id) for r in lineage_jobs.lineage_flow_metrics(spark, sf001).collect()}
    scores = {r.metric_id: r for r in reconcile_jobs.metric_consistency_scores(spark, sf001).collect()}
    want = {
        k: (scores[k[3]].status, scores[k[3]].consistency_score)
        for k in carried
        if k[3] in scores and scores[k[3]].status in ("divergent", "partial")
    }
    got = {
        (r.from_id, r.to_id, r.flow_type, r.metric_id): (r.status, r.consistency_score)
        for r in lineage_jobs.divergent_metric_flows(spark, sf001).collect()
    }
    assert got == want


def test_canonical_formula_divergence_over_all_metrics(spark, sf0001):
    defs = pd.read_parquet(f"{sf0001}/metric_definitions.parquet")
    metrics = pd.read_parquet(f"{sf0001}/metric_catalog.parquet").set_index("metric_id")
    systems = pd.read_parquet(f"{sf0001}/data_systems.parquet").set_index("system_id")
    want = {}
    for d in defs.itertuples():
        canon = metrics.formula.get(d.metric_id)
        if nonempty(canon) and nonempty(d.local_formula):
            s = sim(norm(canon), norm(d.local_formula))
            if s < 0.85:
                want[d.definition_id] = ("critical" if s < 0.5 else "high", systems.name.get(d.source_id))
    got = {
        r.definition_id: (r.severity, r.source_b)
        for r in reconcile_jobs.canonical_formula_divergence(spark, sf0001).collect()
    }
    assert got == want


def test_normalize_formulas_whole_tables(spark, sf001):
    defs = pd.read_parquet(f"{sf001}/metric_definitions.parquet")
    metrics = pd.read_parquet(f"{sf001}/metric_catalog.parquet")
    want = {("local", i): norm(f) for i, f in zip(defs.definition_id, defs.local_formula)}
    want.update({("canonical", i): norm(f) for i, f in zip(metrics.metric_id, metrics.formula)})
    got = {(r.kind, r.id): r.normalized for r in reconcile_jobs.normalize_formulas(spark, sf001).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark, sf001):
    df = pd.read_parquet(f"{sf001}/customer_records.parquet")
    exact = df.groupby("source_id").customer_id.nunique()
    for r in monitoring_jobs.approx_distinct_customers(spark, sf001).collect():
        assert r.exact_rows == int((df.source_id == r.source_id).sum())
        assert abs(r.distinct_customers - exact[r.source_id]) <= 0.05 * exact[r.source_id]


@pytest.mark.parametrize("base", ["sf001", "odd_dir"])
def test_approx_quantiles_within_rank_tolerance(spark, request, base):
    folder = request.getfixturevalue(base)
    df = pd.read_parquet(f"{folder}/customer_records.parquet")
    for r in monitoring_jobs.approx_revenue_quantiles(spark, folder).collect():
        v = df[df.source_id == r.source_id].revenue.to_numpy(dtype=float)
        v = np.sort(v[~np.isnan(v)])
        n = len(v)
        assert r.values_used == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            if n == 0:
                assert got is None
                continue
            ranks = np.nonzero(v == got)[0] + 1
            assert any((q - 0.01) * n <= k <= (q + 0.01) * n for k in ranks), (r.source_id, q)


@pytest.mark.parametrize("base", ["sf001", "odd_dir"])
def test_dimension_regressions_match_pandas(spark, request, base):
    folder = request.getfixturevalue(base)
    th = pd.read_parquet(f"{folder}/trust_history.parquet")
    dims = ["completeness", "accuracy", "consistency", "timeliness", "validity", "uniqueness"]
    want = {}
    for s, g in th.groupby("source_id"):
        g = g.sort_values(["calculated_at", "score_id"])
        last = g.iloc[-1]
        lo = last.calculated_at - pd.Timedelta(days=30)
        prior = g[(g.calculated_at >= lo) & (g.calculated_at <= last.calculated_at) & (g.score_id != last.score_id)]
        if prior.empty:
            continue
        for d in dims:
            mean = prior[f"{d}_score"].mean()
            if mean - last[f"{d}_score"] >= 10:
                want[(s, d)] = (int(last.score_id), round(mean - last[f"{d}_score"], 2), len(prior))
    got = {
        (r.source_id, r.dimension): (r.latest_score_id, r.drop, r.prior_rows)
        for r in monitoring_jobs.trust_dimension_regressions(spark, folder).collect()
    }
    assert set(got) == set(want)
    for k, (sid, drop, n) in want.items():
        assert got[k][0] == sid and got[k][2] == n
        assert got[k][1] == pytest.approx(drop, abs=0.011)
