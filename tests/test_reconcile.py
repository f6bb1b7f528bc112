"""Reconciliation checked against a plain-Python model of the same rules.

The model walks each active metric's definitions one by one, as a person
would: sort by system name, compare each definition with the standard, then
every pair, fold the divergent-source set in order. The Spark jobs must agree
with it on whole tables.
"""

from __future__ import annotations

import difflib
import re
from collections import defaultdict

import pandas as pd
import pytest

from fidelis.plans import reconcile_jobs as J


def norm(f):
    if f is None or f == "":
        return ""
    f = f.strip().lower()
    f = re.sub(r"\s+", " ", f)
    for n in ("sum", "count", "avg"):
        f = f.replace(f"{n} (", f"{n}(")
    return f.replace(" = ", "=").replace("'", '"')


def sim(a, b):
    return difflib.SequenceMatcher(None, a, b).ratio()


def nonempty(x):
    return x is not None and x != ""


def model(base):
    defs = pd.read_parquet(f"{base}/metric_definitions.parquet")
    metrics = pd.read_parquet(f"{base}/metric_catalog.parquet")
    systems = pd.read_parquet(f"{base}/data_systems.parquet")
    sname = dict(zip(systems.system_id, systems.name))
    by_metric = defaultdict(list)
    for r in defs.itertuples():
        by_metric[r.metric_id].append(r)
    out = {}
    for m in metrics.itertuples():
        if not m.is_active:
            continue
        ds = sorted(
            by_metric.get(m.metric_id, []),
            key=lambda d: (sname.get(d.source_id) is not None, sname.get(d.source_id) or "", d.source_id),
        )
        log = []
        for d in ds:
            if nonempty(m.formula) and nonempty(d.local_formula):
                s = sim(norm(m.formula), norm(d.local_formula))
                if s < 0.85:
                    log.append(("formula", "critical" if s < 0.5 else "high", None, d.source_id))
            if (d.local_name or "").lower().replace("_", "") != m.name.lower().replace("_", ""):
                log.append(("naming", "medium", None, d.source_id))
        n_canon = len(log)
        for i in range(len(ds)):
            for j in range(i + 1, len(ds)):
                a, b = ds[i], ds[j]
                if nonempty(a.local_formula) and nonempty(b.local_formula):
                    s = sim(norm(a.local_formula), norm(b.local_formula))
                    if s < 0.85:
                        log.append(("formula", "critical" if s < 0.5 else "high", a.source_id, b.source_id))
                fa, fb = set(a.filters), set(b.filters)
                if fa and fb and fa != fb:
                    log.append(("filter", "high", a.source_id, b.source_id))
                ka = {x["canonical_column"] for x in a.column_mapping}
                kb = {x["canonical_column"] for x in b.column_mapping}
                if len(a.column_mapping) and len(b.column_mapping) and ka != kb:
                    log.append(("column_mapping", "medium", a.source_id, b.source_id))
        s_set = []
        for f in log[:n_canon]:
            if f[3] not in s_set:
                s_set.append(f[3])
        for f in log[n_canon:]:
            if f[2] not in s_set and f[3] not in s_set:
                s_set.append(f[2])
        total = len(ds)
        if total == 0:
            score, status = 0.0, "consistent"
        else:
            raw = 100.0 * (total - len(s_set)) / total
            score = round(raw, 1)
            status = "consistent" if raw == 100 else ("partial" if raw >= 50 else "divergent")
        out[m.metric_id] = {
            "log": log,
            "divergent": sorted(s_set),
            "score": score,
            "status": status,
            "total": total,
        }
    return out


@pytest.fixture(scope="module")
def expected(sf0001):
    return model(sf0001)


def test_divergence_log_matches_model(spark, sf0001, expected):
    rows = J.divergence_log(spark, sf0001).collect()
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.metric_id, r.seq)):
        got[r.metric_id].append((r.divergence_type, r.severity, r.source_a_id, r.source_b_id))
    for mid, e in expected.items():
        assert got.get(mid, []) == e["log"], mid
    assert set(got) <= set(expected)


def test_scores_and_divergent_sources_match_model(spark, sf0001, expected):
    scores = {r.metric_id: r for r in J.metric_consistency_scores(spark, sf0001).collect()}
    div = {r.metric_id: r for r in J.divergent_sources(spark, sf0001).collect()}
    assert set(scores) == set(expected)
    for mid, e in expected.items():
        s = scores[mid]
        assert s.total_sources == e["total"]
        assert s.divergent_sources == len(e["divergent"])
        assert s.consistency_score == pytest.approx(e["score"])
        assert s.status == e["status"]
        assert s.finding_count == len(e["log"])
        if e["total"]:
            assert list(div[mid].divergent_source_ids) == e["divergent"]


def test_sources_compared_and_flags_follow_log(spark, sf0001, expected):
    compared = {r.metric_id: list(r.source_ids) for r in J.sources_compared(spark, sf0001).collect()}
    for mid, e in expected.items():
        ids = sorted({x for f in e["log"] for x in (f[2], f[3]) if x is not None})
        assert compared[mid] == ids
    flags = {r.definition_id: r.is_consistent for r in J.refresh_consistency_flags(spark, sf0001).collect()}
    defs = pd.read_parquet(f"{sf0001}/metric_definitions.parquet")
    for d in defs.itertuples():
        if d.metric_id in expected:
            blamed = {f[3] for f in expected[d.metric_id]["log"]}
            assert flags[d.definition_id] == (d.source_id not in blamed)
        else:
            assert flags[d.definition_id] == d.is_consistent


def test_advice_order(spark, sf0001, expected):
    adv = {r.metric_id: list(r.advice) for r in J.reconciliation_advice(spark, sf0001).collect()}
    for mid, e in expected.items():
        if e["total"] == 0:
            assert adv[mid] == ["no_definitions"]
            continue
        kinds = []
        if any(f[1] == "critical" for f in e["log"]):
            kinds.append("critical")
        for t in ("formula", "naming", "filter", "column_mapping"):
            if any(f[0] == t for f in e["log"]):
                kinds.append(t)
        if not e["log"]:
            kinds = ["all_clear"]
        if e["total"] == 1:
            kinds.append("single_source")
        assert adv[mid] == kinds


def test_similarity_matches_difflib(spark, sf0001):
    defs = pd.read_parquet(f"{sf0001}/metric_definitions.parquet")
    metrics = pd.read_parquet(f"{sf0001}/metric_catalog.parquet").set_index("metric_id")
    got = {r.definition_id: r.similarity for r in J.formula_similarity(spark, sf0001).collect()}
    for d in defs.itertuples():
        canon = metrics.formula.get(d.metric_id)
        assert got[d.definition_id] == pytest.approx(sim(norm(canon), norm(d.local_formula)))


def test_similarity_is_asymmetric_and_handles_empty(spark):
    from fidelis.operators.reconcile import with_similarity

    df = spark.createDataFrame(
        [(1, "tide", "diet"), (2, "diet", "tide"), (3, "", ""), (4, "", "x"), (5, "same", "same")],
        "id int, a string, b string",
    )
    got = {r.id: r.similarity for r in with_similarity(df, "a", "b").collect()}
    assert got == {1: pytest.approx(0.25), 2: pytest.approx(0.5), 3: 1.0, 4: 0.0, 5: 1.0}


def test_normalization_rules(spark):
    from pyspark.sql import functions as F

    from fidelis.functions.text import normalize_formula

    cases = [
        ("  SUM (amount)\t\tWHERE  status = 'done' ", 'sum(amount) where status="done"'),
        (None, ""),
        ("", ""),
        ("Count (x) = avg (y)", "count(x)=avg(y)"),
    ]
    df = spark.createDataFrame(cases, "f string, want string")
    for r in df.select(normalize_formula(F.col("f")).alias("got"), "want").collect():
        assert r.got == r.want
    for f, _ in cases:
        assert norm(f) == _ or f is None


def test_system_divergence_ranking_matches_model(spark, sf0001, expected):
    blamed = defaultdict(set)
    findings = defaultdict(int)
    for mid, e in expected.items():
        for f in e["log"]:
            blamed[f[3]].add(mid)
            findings[f[3]] += 1
    rows = J.system_divergence_ranking(spark, sf0001).collect()
    for r in rows:
        assert r.blamed_definitions == len(blamed.get(r.source_id, ()))
        assert r.findings == findings.get(r.source_id, 0)
    ranked = sorted(rows, key=lambda r: r.rank)
    keys = [(-r.blamed_definitions, -r.findings, r.source_id) for r in ranked]
    assert keys == sorted(keys)


def test_chosen_metrics_score_as_in_a_whole_run(spark, sf0001):
    chosen = J.reconcile_metrics(spark, sf0001, J._active_metrics(spark, sf0001)).collect()
    whole = {r.metric_id: r for r in J.reconciliation_run_records(spark, sf0001).collect()}
    assert {r.metric_id: r for r in chosen} == whole and len(chosen) == len(whole)
    one = spark.createDataFrame([(1,), (1,)], "metric_id long")
    assert [r for r in J.reconcile_metrics(spark, sf0001, one).collect()] == [whole[1]]


def test_inactive_metrics_reconcile_on_request(spark, sf0001):
    got = J.reconcile_metrics_on_request(spark, sf0001)
    inactive = spark.read.parquet(f"{sf0001}/metric_catalog.parquet").filter("NOT is_active")
    assert {r.metric_id for r in got.collect()} == {r.metric_id for r in inactive.collect()}
    assert got.count() == inactive.count()
