"""Lineage lists, flow folding and reachability on small graphs."""

from __future__ import annotations

import datetime as dt

from fidelis.operators import lineage as L

EDGE_SCHEMA = "source_asset string, target_asset string, transformation string, recorded_at timestamp"


def edges(spark, pairs):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(a, b, tr, t + dt.timedelta(hours=i)) for i, (a, b, tr) in enumerate(pairs)], EDGE_SCHEMA
    )


def test_one_hop_lists(spark):
    e = edges(spark, [("a", "b", None), ("a", "b", "copy"), ("b", "c", "")])
    down = {r.asset: list(r.targets) for r in L.downstream(e).collect()}
    up = {r.asset: list(r.sources) for r in L.upstream(e).collect()}
    assert down == {"a": ["b", "b"], "b": ["c"]}
    assert up == {"b": ["a"], "c": ["b"]}
    hood = {r.asset: (list(r.upstream), list(r.downstream)) for r in L.neighbourhood(e).collect()}
    assert hood == {"a": ([], ["b", "b"]), "b": (["a"], ["c"]), "c": (["b"], [])}
    tr = {(r.source_asset, r.target_asset): (r.edge_count, r.transformation) for r in L.edge_transformations(e).collect()}
    assert tr == {("a", "b"): (2, "copy"), ("b", "c"): (1, None)}


def test_reachability_with_cycles_and_self_edges(spark):
    e = edges(spark, [("a", "b", None), ("b", "c", None), ("c", "a", None), ("c", "d", None), ("d", "d", None), ("x", "a", None)])
    reach = {(r.start, r.reached): r.hops for r in L.reachability(e, "source_asset", "target_asset").collect()}
    assert reach[("a", "a")] == 3
    assert reach[("d", "d")] == 1
    assert reach[("x", "d")] == 4
    assert ("d", "a") not in reach
    assert len(reach) == len(set(reach))
    seeded = {(r.start, r.reached) for r in L.reachability(
        e, "source_asset", "target_asset", seeds=spark.createDataFrame([("c",)], "source_asset string")
    ).collect()}
    assert seeded == {("c", "a"), ("c", "b"), ("c", "c"), ("c", "d")}


def test_current_flows_fold(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    schema = (
        "request_id long, from_id long, to_id long, flow_type string, description string, "
        "metrics_transferred array<long>, is_active boolean, schedule string, channel string, requested_at timestamp"
    )
    reqs = spark.createDataFrame(
        [
            (1, 1, 2, None, "first", [3, 1], None, "daily", "form", t),
            (2, 1, 2, "etl", "second", [1, 2, 2], False, "hourly", "api", t + dt.timedelta(days=1)),
            (3, 5, 5, "etl", "loop", [], None, "", "form", t),
            (4, 5, 5, "etl", "api loop", [], None, "", "api", t),
        ],
        schema,
    )
    flows = {(r.from_id, r.to_id, r.flow_type): r for r in L.current_flows(reqs).collect()}
    assert set(flows) == {(1, 2, "etl"), (5, 5, "etl")}
    f = flows[(1, 2, "etl")]
    assert (f.description, f.schedule, f.is_active, list(f.metrics_transferred), f.request_count) == (
        "second", "hourly", False, [1, 2, 3], 2,
    )
    assert flows[(5, 5, "etl")].is_active is True


def test_cyclic_core_keeps_exactly_the_cycles(spark):
    e = edges(
        spark,
        [("in", "a", None), ("a", "b", None), ("b", "a", None), ("b", "out", None), ("out", "sink", None),
         ("s", "s", None), ("x", "y", None), ("a", "b", None)],
    )
    core = {(r.source_asset, r.target_asset) for r in L.cyclic_core(e, "source_asset", "target_asset", cut_every=1).collect()}
    assert core == {("a", "b"), ("b", "a"), ("s", "s")}
    core3 = {(r.source_asset, r.target_asset) for r in L.cyclic_core(e, "source_asset", "target_asset").collect()}
    assert core3 == core
