"""Outliers, shared customers, keys and snapshot differences against exact versions."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fidelis.operators import sketches as S
from fidelis.operators.keys import minimal_keys
from fidelis.operators.snapshots import changed_keys, row_differences
from fidelis.plans import catalog_jobs
from fidelis.plans import profile_jobs as P


def by_day(base: str) -> pd.DataFrame:
    records = pd.read_parquet(f"{base}/customer_records.parquet", columns=["source_id", "extracted_at", *P.MONITORED])
    day = pd.to_datetime(records.extracted_at, utc=True).dt.date
    return pd.concat([pd.DataFrame({"source_id": records.source_id, "day": day, "column": c, "value": records[c]}) for c in P.MONITORED]).dropna()


def test_outliers_are_judged_by_near_exact_quartiles(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        values = {k: np.sort(g.value.to_numpy(float)) for k, g in by_day(folder).groupby(["source_id", "column", "day"])}
        got = P.monitor_value_outliers(spark, folder).collect()
        assert {(r.source_id, r.column_name, r.day) for r in got} == values.keys()
        for r in got[:: 7]:
            earlier = [values.get((r.source_id, r.column_name, r.day - dt.timedelta(days=i))) for i in range(1, 31)]
            base = np.sort(np.concatenate([np.zeros(0), *[v for v in earlier if v is not None]]))
            today, n = values[r.source_id, r.column_name, r.day], len(base)
            assert (r.day_values, r.baseline_values) == (len(today), n)
            if not n:
                assert (r.q1, r.q3, r.outliers) == (None, None, None)
                continue
            for share, q in ((0.25, r.q1), (0.75, r.q3)):
                first, last = np.searchsorted(base, q) + 1, np.searchsorted(base, q, "right")
                assert first <= last  # one of the values
                assert first - max(1, 0.01 * n) <= share * n <= last + max(1, 0.01 * n)
            low, high = r.q1 - 3 * (r.q3 - r.q1), r.q3 + 3 * (r.q3 - r.q1)
            assert r.outliers == ((today < low) | (today > high)).sum()


def test_a_new_day_is_judged_from_stored_sketches(spark, sf0001):
    days = sorted(by_day(sf0001).day.unique())[:5]
    whole = P.monitor_value_outliers(spark, sf0001).where(F.col("day") <= days[-1]).collect()
    one_by_one = [r for day in days for r in P.judge_new_day(spark, sf0001, day).collect()]
    assert sorted(map(str, one_by_one)) == sorted(map(str, whole))


def test_overlap_is_within_two_percent(spark, sf001):
    records = pd.read_parquet(f"{sf001}/customer_records.parquet", columns=["source_id", "customer_id"])
    exact = {s: set(g.dropna()) for s, g in records.groupby("source_id").customer_id}
    got = P.system_customer_overlap(spark, sf001).collect()
    assert {(r.source_a, r.source_b) for r in got} == set(combinations(sorted(exact), 2))
    for r in got:
        a, b = exact[r.source_a], exact[r.source_b]
        assert abs(r.customers_a - len(a)) <= 0.02 * len(a) and abs(r.customers_b - len(b)) <= 0.02 * len(b)
        assert abs(r.shared_customers - len(a & b)) <= 0.02 * len(a | b)


def test_overlap_of_large_and_empty_systems(spark):
    n = 400_000
    rows = spark.range(2 * n).select((F.col("id") % 2).alias("g"), (F.floor(F.col("id") / 2) + F.col("id") % 2 * (n // 4)).alias("k"))
    rows = rows.union(spark.createDataFrame([(7, None)], "g long, k long"))
    got = {(r.a, r.b): r for r in S.shared_keys(rows, "g", "k").collect()}
    assert abs(got[0, 1].keys_a - n) <= 0.02 * n and abs(got[0, 1].shared_keys - 0.75 * n) <= 0.02 * 1.25 * n
    assert (got[0, 7].keys_b, got[0, 7].shared_keys) == (0, 0)


def brute_keys(rows: list[tuple], columns: list[str]) -> set:
    """Minimal keys of up to three columns, by trying all of them; NaN and nulls equal themselves."""
    rows = {tuple("nan" if v != v else v for v in r) for r in rows}
    keys = []
    for size in (1, 2, 3):
        for at in combinations(range(len(columns)), size):
            if len({tuple(r[i] for i in at) for r in rows}) == len(rows) and not any(set(k) <= set(at) for k in keys):
                keys.append(at)
    return {(tuple(columns[i] for i in k), len(rows)) for k in keys}


def test_keys_equal_brute_force(spark):
    rnd = np.random.default_rng(4)
    columns = ["a", "b", "c", "d"]
    rows = []
    for g in range(12):
        for _ in range(rnd.integers(1, 40)):
            pick = rnd.integers(0, [3, 5, 9, 30])
            rows.append((g, *[[None, 0.0, -0.0, float("nan")][v] if v < 4 else float(v) for v in pick]))
    rows += rows[::3]
    schema = "g long, " + ", ".join(f"{c} double" for c in columns)
    got: dict[int, set] = {}
    for r in minimal_keys(spark.createDataFrame(rows, schema), "g", columns).collect():
        got.setdefault(r.g, set()).add((tuple(r.key_columns), r.records))
    assert got == {g: k for g in range(12) if (k := brute_keys([r[1:] for r in rows if r[0] == g], columns))}


def test_keys_of_a_whole_table(spark, sf0001):
    columns = sorted(P.RECORD_COLUMNS)
    records = spark.read.parquet(f"{sf0001}/customer_records.parquet").select("source_id", *columns).collect()
    got: dict[int, set] = {}
    for r in P.discover_candidate_keys(spark, sf0001).collect():
        got.setdefault(r.source_id, set()).add((tuple(r.key_columns), r.records))
    sources = {r.source_id for r in records}
    assert got == {s: k for s in sources if (k := brute_keys([tuple(r)[1:] for r in records if r.source_id == s], columns))}


SNAPSHOT = "name string, n double, tags array<string>, flag boolean"


def test_row_differences_count_repeats(spark):
    before = [("a", 1.0, ["x"], True)] * 3 + [("b", None, None, None), ("c", 2.0, ["x", "y"], True), (None, 1.0, [], None)]
    after = [("a", 1.0, ["x"], True)] * 2 + [("b", None, None, None), ("c", 2.0, ["y", "x"], True), (None, 1.0, [], None)]
    old, new = (spark.createDataFrame(rows, SNAPSHOT) for rows in (before, after))
    got = {(r.name, tuple(r.tags), r.copies_before, r.copies_after) for r in row_differences(old, new, "name").collect()}
    assert got == {("a", ("x",), 3, 2), ("c", ("x", "y"), 1, 0), ("c", ("y", "x"), 0, 1)}
    assert row_differences(old, old, "name").count() == 0


@pytest.mark.parametrize("swapped", [False, True])
def test_reviewed_changes_equal_a_plain_comparison(spark, sf001, swapped):
    fields = P.CATALOG_FIELDS
    before = spark.read.parquet(f"{sf001}/metric_catalog.parquet").select("name", *fields)
    after = catalog_jobs.apply_metric_changes(spark, sf001).select("name", *fields)
    old, new = ({r.name: r for r in t.collect()} for t in ((after, before) if swapped else (before, after)))
    want = {}
    for name in old.keys() | new.keys():
        if name not in old or name not in new:
            want[name] = ("removed" if name in old else "added", [])
        elif old[name] != new[name]:
            want[name] = ("changed", sorted(f for f in fields if old[name][f] != new[name][f]))
    got = changed_keys(after, before, "name") if swapped else P.review_catalog_changes(spark, sf001)
    assert {r.name: (r.change, r.changed_fields) for r in got.collect()} == want
    assert len({change for change, _ in want.values()}) == 3
