"""Refresh order and time overlaps against exhaustive plain-Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pandas as pd
import pytest

from fidelis.operators.intervals import TILE, overlaps
from fidelis.operators.refresh import refresh_stages
from fidelis.plans import lineage_jobs as J


def expected_order(edges: set[tuple[str, str]]) -> dict[str, tuple]:
    """Groups by searching from every node; stages by walking the groups."""
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    nodes = {n for e in edges for n in e}
    reach = {}
    for n in nodes:
        seen, todo = set(), [n]
        while todo:
            for m in after[todo.pop()] - seen:
                seen.add(m)
                todo.append(m)
        reach[n] = seen
    group = {n: min([n, *(m for m in reach[n] if n in reach[m])]) for n in nodes}
    fed_by = defaultdict(set)
    for a, b in edges:
        if group[a] != group[b]:
            fed_by[group[b]].add(group[a])
    stages: dict[str, int] = {}

    def stage(g: str) -> int:
        if g not in stages:
            stages[g] = 1 + max(map(stage, fed_by[g]), default=0)
        return stages[g]

    sizes = pd.Series(list(group.values())).value_counts()
    return {n: (g, sizes[g], stage(g)) for n, g in group.items()}


def order_of(df) -> dict[str, tuple]:
    return {r.asset: (r.group_name, r.group_size, r.stage) for r in df.collect()}


def test_made_up_graphs(spark):
    rnd = random.Random(8)
    chain = {(f"c{i}", f"c{i + 1}") for i in range(7)} | {("c5", "c2")}  # a cycle inside a chain
    mixed = {(f"é{rnd.randrange(30)}", f"é{rnd.randrange(30)}") for _ in range(38)}
    for edges in (chain, mixed, {("a", "a")}, {("b", "a"), ("a", "b")}):
        rows = [*edges, *edges, (None, "lost")]
        got = order_of(refresh_stages(spark.createDataFrame(rows, "source string, target string")))
        assert got == expected_order(edges)
    assert refresh_stages(spark.createDataFrame([], "source string, target string")).count() == 0


def test_order_of_a_whole_table(spark, sf001):
    table = pd.read_parquet(f"{sf001}/asset_edges.parquet")
    assert order_of(J.asset_refresh_order(spark, sf001)) == expected_order(set(zip(table.source_asset, table.target_asset)))


def test_overlaps_equal_all_pairs(spark):
    rnd = random.Random(2)

    def intervals(n: int) -> list[tuple]:
        begins = [(rnd.choice("ab"), rnd.randrange(-TILE, 30 * TILE)) for _ in range(n)]
        return [(k, b, b + rnd.choice([0, 5, TILE // 3, 3 * TILE, 25 * TILE]), i) for i, (k, b) in enumerate(begins)]

    left, right = [*intervals(60), ("a", TILE, 2 * TILE, 60)], [*intervals(60), ("a", TILE, 2 * TILE, 60)]
    schema = 'k string, begin long, end long, {} int'
    got = overlaps(spark.createDataFrame(left, schema.format("l")), spark.createDataFrame(right, schema.format("r")), "k").collect()
    want = [(l, r, max(b, d), min(e, f)) for k, b, e, l in left for q, d, f, r in right if k == q and max(b, d) < min(e, f)]
    assert sorted((r.l, r.r, r.begin, r.end) for r in got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_flow_time_equals_all_pairs(spark, folder, request):
    base = request.getfixturevalue(folder)
    end = pd.Timestamp("2025-01-01", tz="UTC")

    def utc(times: pd.Series) -> pd.Series:
        return pd.to_datetime(times, utc=True)

    requests = pd.read_parquet(f"{base}/flow_requests.parquet").assign(at=lambda t: utc(t.requested_at))
    trust = pd.read_parquet(f"{base}/trust_history.parquet").assign(at=lambda t: utc(t.calculated_at))
    requests = requests[(requests.from_id != requests.to_id) & (requests["at"] < end)].sort_values(["at", "request_id"])
    trust = trust[trust["at"] < end].sort_values(["at", "score_id"])
    levels = {s: list(zip(g["at"], [*g["at"][1:], end], g.trust_level)) for s, g in trust.groupby("source_id")}
    want = {}
    for (a, b, kind), g in requests.assign(flow_type=requests.flow_type.fillna("etl")).groupby(["from_id", "to_id", "flow_type"]):
        hours, runs = [0.0, 0.0, 0.0], True
        for begin, stop, given in zip(g["at"], [*g["at"][1:], end], g.is_active):
            runs = runs if given is None or pd.isna(given) else bool(given)
            if not runs:
                continue
            spans = [((min(stop, t) - max(begin, f)).total_seconds() / 3600, level) for f, t, level in levels.get(a, []) if f < stop and t > begin]
            length = (stop - begin).total_seconds() / 3600
            hours[0] += length
            hours[1] += sum(h for h, level in spans if level in ("low", "untrusted"))
            hours[2] += length - sum(h for h, _ in spans)
        want[a, b, kind] = hours
    got = {(r.from_id, r.to_id, r.flow_type): list(r)[3:] for r in J.low_trust_flow_time(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, hours in want.items():
        assert got[key] == pytest.approx(hours, abs=1e-6)
