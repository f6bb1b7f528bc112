"""Name suggestions, level shifts and misassigned definitions against plain versions that try everything."""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
import pytest

from fidelis.operators.level_shifts import Series, steady_stretches
from fidelis.operators.names import nearest_names
from fidelis.plans import interchange_jobs, monitoring_jobs, reconcile_jobs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggested(name: str, known: list[str]) -> tuple:
    def key(text: str) -> str:
        return text.lower().replace("_", "")

    near = {k: edits(key(name), key(k)) for k in known if abs(len(key(k)) - len(key(name))) <= 2}
    best = min(near.values(), default=9)
    return (best, sorted(k for k, d in near.items() if d == best)) if best <= 2 else (None, [])


def test_suggestions_equal_comparing_every_pair(spark):
    rng = np.random.default_rng(5)
    known = sorted({"".join(rng.choice(list("abé_ 😀"), rng.integers(0, 8))) for _ in range(150)})
    stem = "a_name_that_goes_on_for_longer_than_what_the_index_holds"
    known += [stem, stem + "_b", "Net_Revenue", "netrevenue"]
    unknown = sorted({"".join(rng.choice(list("abcÉ_ 😀"), rng.integers(0, 9))) for _ in range(150)})
    unknown += [stem[2:] + "x", "x" + stem[:-1], stem + "cde", "NETREVENU", "net__revenue", "_", ""]
    frames = [spark.createDataFrame([(x,) for x in [*names, None]], "name string") for names in (unknown, known)]
    got = {r.name: (r.distance, r.suggestions) for r in nearest_names(*frames).collect()}
    assert got == {name: suggested(name, known) for name in unknown}


@pytest.mark.parametrize("table", ["sf0001", "odd_dir"])
def test_every_unknown_metric_name_is_looked_up(spark, request, table):
    folder = request.getfixturevalue(table)
    known = set(pd.read_parquet(f"{folder}/metric_catalog.parquet").name)
    used = set(pd.read_parquet(f"{folder}/metric_changes.parquet").metric_name) | set(pd.read_parquet(f"{folder}/metric_definitions.parquet").local_name)
    used |= {r.metric_id for r in interchange_jobs.read_semantic_documents(spark, folder).collect()}
    got = interchange_jobs.suggest_metric_names(spark, folder).collect()
    assert sorted(r.unknown_name for r in got) == sorted(used - known - {None})
    for r in got[::23]:
        assert (r.distance, r.suggestions) == suggested(r.unknown_name, sorted(known))


def cheapest(scores: list[float]) -> list[int]:
    """The cuts of the best division, found by trying every one."""
    n, x = len(scores), np.array(scores)
    fee = 2 * log(n) * np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0

    @lru_cache(None)
    def best(start: int) -> tuple:
        def cost(end: int) -> float:
            return ((x[start:end] - x[start:end].mean()) ** 2).sum()

        options = [(cost(n), 0, [])]
        for end in range(start + 5, n - 4):
            rest = best(end)
            options.append((cost(end) + fee + rest[0], rest[1] + 1, [end, *rest[2]]))
        least = min(o[0] for o in options)
        return min((o for o in options if o[0] <= least + 1e-7), key=lambda o: o[1:])

    return best(0)[2]


def series(scores: list[float]) -> list[tuple]:
    noise = float(np.mean(np.diff(scores) ** 2)) / 2 if len(scores) > 1 else 0.0
    s = Series(len(scores), noise, float(np.mean(scores)))
    for i, score in enumerate(scores):
        s.add(score, i, None)
    return s.stretches()


def test_stretches_equal_trying_all_divisions():
    rng, most = np.random.default_rng(3), 0
    for trial in range(250):
        parts = [np.full(rng.integers(1, 22), rng.integers(40, 60)) for _ in range(rng.integers(1, 6))]
        level = np.concatenate(parts).astype(float)
        scores = (level + np.round(rng.normal(0, rng.choice([0, 0.5, 3]), len(level)), 1)).tolist()
        got = series(scores)
        cuts = [0, *cheapest(scores), len(scores)]
        assert [r[0] for r in got] == cuts[:-1], (trial, scores)
        assert [r[2] for r in got] == np.diff(cuts).tolist()
        assert [r[3] for r in got] == pytest.approx([np.mean(scores[a:b]) for a, b in zip(cuts, cuts[1:])])
        most = max(most, len(got))
    assert most > 3


def test_long_steady_runs_keep_few_beginnings():
    s = Series(6000, 0.01, 75.0)
    for i in range(6000):
        s.add(50.0 if i < 3000 else 100.0, i, None)
    assert len(s.lists) < 50 and [r[2] for r in s.stretches()] == [3000, 3000]


def test_histories_are_split_in_order_of_time(spark, sf0001):
    history = pd.read_parquet(f"{sf0001}/trust_history.parquet").sort_values(["calculated_at", "score_id"])
    want = []
    for source, rows in history.groupby("source_id"):
        found = series(rows.overall_score.tolist())
        means = [None, *[r[3] for r in found]]
        want += [(source, i, rows.score_id.iloc[r[0]], r[2], r[3], r[3] - m if m else None) for i, (r, m) in enumerate(zip(found, means), 1)]
    got = monitoring_jobs.trust_score_shifts(spark, sf0001).orderBy("source_id", "stretch").collect()
    assert [(r.source_id, r.stretch, r.first_score_id, r.scores) for r in got] == [w[:4] for w in want]
    assert [r.mean_score for r in got] == pytest.approx([w[4] for w in want])
    assert [r.shift is None for r in got] == [r.stretch == 1 for r in got]
    times = history.set_index("score_id").calculated_at
    assert all(pd.Timestamp(r.started_at, tz="UTC") == pd.Timestamp(times[r.first_score_id]).tz_convert("UTC") for r in got)


def test_short_and_empty_histories(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [(1, day, 1, 50.0), (2, day, 3, 10.0), (2, day, 2, 30.0), *[(3, day, 10 + i, 7.0) for i in range(30)]]
    schema = "source_id long, calculated_at timestamp, score_id long, overall_score double"
    got = steady_stretches(spark.createDataFrame(rows, schema)).orderBy("source_id").collect()
    assert [(r.source_id, r.first_score_id, r.scores, r.mean_score, r.shift) for r in got] == [(1, 1, 1, 50.0, None), (2, 2, 2, 20.0, None), (3, 10, 30, 7.0, None)]
    assert steady_stretches(spark.createDataFrame([], schema)).count() == 0


def test_misassigned_definitions_equal_a_plain_search(spark, sf001):
    folder = sf001
    texts = {(r.kind, r.id): r.normalized for r in reconcile_jobs.normalize_formulas(spark, folder).collect()}
    catalog = pd.read_parquet(f"{folder}/metric_catalog.parquet")
    active = set(catalog[catalog.is_active].metric_id)
    flagged = {r.definition_id for r in reconcile_jobs.canonical_formula_divergence(spark, folder).collect()}
    computing = {}
    for m in sorted(active):
        computing.setdefault(texts["canonical", m], []).append(m)
    want = set()
    for d in pd.read_parquet(f"{folder}/metric_definitions.parquet").itertuples():
        local, own = texts["local", d.definition_id], texts.get(("canonical", d.metric_id))
        others = tuple(computing.get(local, []))
        if d.metric_id in active and local and own and local != own and others:
            want.add((d.definition_id, d.metric_id, d.source_id, others, d.definition_id in flagged))
    got = reconcile_jobs.misassigned_definitions(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.definition_id, r.metric_id, r.source_id, tuple(r.computes_metric_ids), r.flagged) for r in got} == want
