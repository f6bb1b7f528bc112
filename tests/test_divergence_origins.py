"""Origins of diverging formulas against a plain search along the flows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from fidelis.operators.lineage import divergence_origins
from fidelis.plans import lineage_jobs, reconcile_jobs


def searched(flows, diverging) -> set:
    following = defaultdict(set)
    for a, b, metrics in flows:
        for m in metrics:
            if a != b:
                following[m, a].add(b)

    def reached(metric, start):
        seen, todo = set(), [start]
        while todo:
            new = following[metric, todo.pop()] - seen
            seen |= new
            todo += new
        return seen - {start}

    down = {(m, s): reached(m, s) for m, s in diverging}
    touched = {(m, s) for a, b, metrics in flows if a != b for m in metrics for s in (a, b)}
    out = set()
    for m, s in diverging & touched:
        up = tuple(sorted(o for k, o in diverging if k == m and s in down[k, o]))
        out.add((m, s, not up, up, len(down[m, s])))
    return out


def rows(found) -> set:
    return {(r.metric_id, r.source_id, r.introduced, tuple(r.upstream_divergent), r.downstream_systems) for r in found.collect()}


def test_cycles_self_loops_and_metrics_left_behind(spark, sf0001):
    lineage_jobs.shared_dir(spark)
    # 1 and 2 feed each other; metric 8 stops at 3; 5 only feeds itself; 6 has no flow.
    flows = [(1, 2, [7]), (2, 1, [7]), (2, 3, [7, 8]), (3, 4, [7]), (5, 5, [7]), (9, 1, [8])]
    diverging = {(7, 1), (7, 4), (7, 5), (7, 6), (8, 2), (8, 4)}
    frames = spark.createDataFrame(flows, "from_id long, to_id long, metrics_transferred array<long>"), spark.createDataFrame(sorted(diverging), "metric_id long, source_id long")
    want = {(7, 1, True, (), 3), (7, 4, False, (1,), 0), (8, 2, True, (), 1)}
    assert rows(divergence_origins(*frames)) == want == searched(flows, diverging)


@pytest.mark.parametrize("table", ["sf001", "odd_dir"])
def test_origins_equal_a_plain_search(spark, request, table):
    folder = request.getfixturevalue(table)
    active = {r.metric_id for r in reconcile_jobs._active_metrics(spark, folder).collect()}
    diverging = {(r.metric_id, r.source_id) for r in reconcile_jobs.canonical_formula_divergence(spark, folder).collect() if r.metric_id in active}
    flows = [(r.from_id, r.to_id, r.metrics_transferred) for r in lineage_jobs.upsert_system_flows(spark, folder).collect() if r.is_active]
    got = rows(lineage_jobs.trace_divergence_origins(spark, folder))
    assert got == searched(flows, diverging) and got
