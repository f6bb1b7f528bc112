"""Lineage between data assets and between systems.

Asset lineage is an append-only edge log (duplicates kept, cycles possible).
System lineage is folded from flow requests into current flows keyed by
(from, to, flow type).

Multi-hop reachability is a breadth-first search over all start nodes at once:
each round joins the newest frontier to the edges on the frontier's end node,
drops pairs already reached (so the first time a pair appears is its shortest
hop count, and cycles terminate), and checkpoints the result to cut lineage.
The number of rounds is the longest shortest path, not the graph size.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FLOW_TYPE = "etl"


def _sorted(c: Column) -> Column:
    return F.array_sort(c)


def downstream(edges: DataFrame) -> DataFrame:
    """Per source asset: direct targets of every edge row, duplicates kept, sorted."""
    return edges.groupBy(F.col("source_asset").alias("asset")).agg(
        _sorted(F.collect_list("target_asset")).alias("targets")
    )


def upstream(edges: DataFrame) -> DataFrame:
    """Per target asset: distinct direct sources, sorted."""
    return edges.groupBy(F.col("target_asset").alias("asset")).agg(
        _sorted(F.collect_set("source_asset")).alias("sources")
    )


def neighbourhood(edges: DataFrame) -> DataFrame:
    """Every asset with both one-hop lists; missing sides are empty arrays."""
    down = downstream(edges).withColumnRenamed("targets", "downstream")
    up = upstream(edges).withColumnRenamed("sources", "upstream").withColumnRenamed("asset", "_a")
    j = down.join(up, down["asset"] == up["_a"], "full_outer")
    empty = F.array().cast("array<string>")
    return j.select(
        F.coalesce(F.col("asset"), F.col("_a")).alias("asset"),
        F.coalesce(F.col("upstream"), empty).alias("upstream"),
        F.coalesce(F.col("downstream"), empty).alias("downstream"),
    )


def edge_transformations(edges: DataFrame) -> DataFrame:
    """One row per (source, target): edge count, latest non-empty transformation, first and last time."""
    t = F.col("transformation")
    usable = t.isNotNull() & (F.length(t) > 0)
    return edges.groupBy("source_asset", "target_asset").agg(
        F.count(F.lit(1)).alias("edge_count"),
        F.max_by(F.when(usable, t), F.when(usable, F.struct(F.col("recorded_at"), t))).alias("transformation"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
    )


def flow_key_columns(requests: DataFrame) -> DataFrame:
    """Requests with the flow type defaulted and ignored form self-loops removed."""
    return requests.withColumn(
        "flow_type", F.coalesce(F.col("flow_type"), F.lit(DEFAULT_FLOW_TYPE))
    ).where(~((F.col("channel") == "form") & (F.col("from_id") == F.col("to_id"))))


def current_flows(requests: DataFrame) -> DataFrame:
    """Fold flow requests into current flows keyed by (from, to, flow type).

    Requests apply in (requested_at, request_id) order: the first creates the
    flow, later ones overwrite description, schedule and is_active when given,
    and every request adds its metric ids. One partial aggregate per key; the
    "last given value" is a ``max_by`` over the ordering struct of the rows
    that give it.
    """
    r = flow_key_columns(requests)
    order = F.struct(F.col("requested_at"), F.col("request_id"))

    def last_given(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    return r.groupBy("from_id", "to_id", "flow_type").agg(
        last_given("description").alias("description"),
        last_given("schedule").alias("schedule"),
        F.coalesce(last_given("is_active"), F.lit(True)).alias("is_active"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("metrics_transferred")))).alias(
            "metrics_transferred"
        ),
        F.count(F.lit(1)).alias("request_count"),
        F.min("requested_at").alias("created_at"),
        F.max("requested_at").alias("updated_at"),
    )


def flow_metrics(flows: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per (flow, carried metric id) with the metric name, null if unknown."""
    carried = flows.select("from_id", "to_id", "flow_type", F.explode("metrics_transferred").alias("metric_id"))
    names = metrics.select(F.col("metric_id").alias("_mid"), F.col("name").alias("metric_name"))
    return carried.join(names, F.col("metric_id") == F.col("_mid"), "left").drop("_mid")


def reachability(
    edges: DataFrame,
    src: str,
    dst: str,
    seeds: DataFrame | None = None,
    cut_every: int = 4,
    until_cycle: bool = False,
) -> DataFrame:
    """All (start, reached, hops) with ``reached`` reachable from ``start`` in one or more edges.

    ``edges`` may hold duplicates; they are made distinct first. With
    ``seeds`` (one column named like ``src``) the search starts only there.
    ``hops`` is the shortest path length; a node on a cycle reaches itself.
    With ``until_cycle`` the search from a node ends once it reaches itself.
    Each round's new pairs are checkpointed into the session's checkpoint
    folder, and the accumulated pairs every ``cut_every`` rounds, so long
    searches keep a short plan and survive lost executors.
    """
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).where(
        F.col("_s").isNotNull() & F.col("_d").isNotNull()
    ).distinct().checkpoint(eager=True)
    first = e if seeds is None else e.join(
        seeds.select(F.col(src).alias("_s")).distinct(), "_s", "left_semi"
    )
    reach = first.select(F.col("_s").alias("start"), F.col("_d").alias("reached"), F.lit(1).alias("hops"))
    reach = reach.checkpoint(eager=True)

    def searching(found: DataFrame) -> DataFrame:
        closed = found.where("start = reached").select("start")
        return found.join(closed, "start", "left_anti") if until_cycle else found

    frontier = searching(reach)
    rounds = 1
    while True:
        step = (
            frontier.join(e, frontier["reached"] == e["_s"])
            .select("start", F.col("_d").alias("reached"), (F.col("hops") + 1).alias("hops"))
            .distinct()
        )
        new = step.join(reach, ["start", "reached"], "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            break
        reach = reach.unionByName(new)
        rounds += 1
        if rounds % cut_every == 0:
            reach = reach.checkpoint(eager=True)
        frontier = searching(new)
    return reach


def highest_upstream(edges: DataFrame, src: str, dst: str, levels: DataFrame) -> DataFrame:
    """Nodes that can be reached from a node of a higher level than their own: that level and the fewest edges to it.

    ``levels`` holds one (name, level) per node that has one, 1 or higher.
    Every round passes the levels that rose in the last round one edge on. As
    a node only takes a level above all it has, it changes at most once per
    level, and the first arrival of a level has come the shortest way.
    """
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct().checkpoint(eager=True)
    reached = risen = levels.select("name", "level", F.lit(0).alias("hops"))
    for hops in count(1):
        best = reached.groupBy(F.col("name").alias("_n")).agg(F.max("level").alias("_best"))
        arriving = risen.join(e, risen["name"] == e["_s"]).groupBy("_d").agg(F.max("level").alias("level"))
        risen = arriving.join(best, F.col("_d") == F.col("_n"), "left").filter("_best IS NULL OR level > _best").select(
            F.col("_d").alias("name"), "level", F.lit(hops).alias("hops")
        ).checkpoint(eager=True)
        if risen.isEmpty():
            break
        reached = reached.unionByName(risen).checkpoint(eager=True)
    highest = reached.groupBy("name").agg(F.max_by(F.struct("level", "hops"), "level").alias("top"))
    return highest.select("name", "top.*").filter("hops > 0")


def cyclic_core(edges: DataFrame, src: str, dst: str, cut_every: int = 3) -> DataFrame:
    """The distinct edges that can lie on a directed cycle.

    Repeatedly drops edges whose source has no incoming edge or whose target
    has no outgoing edge; what remains holds every cycle, since each node of a
    cycle has both. Each round is two semi joins on the shrinking edge set and
    is checkpointed; rounds are bounded by the depth of the acyclic part.
    """
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).where(
        F.col("_s").isNotNull() & F.col("_d").isNotNull()
    ).distinct().checkpoint(eager=True)
    size = e.count()
    for i in count(1):
        has_in = e.select(F.col("_d").alias("_s")).distinct()
        has_out = e.select(F.col("_s").alias("_d")).distinct()
        e = e.join(has_in, "_s", "left_semi").join(has_out, "_d", "left_semi")
        if i % cut_every == 0:
            # Sizes only shrink: no change over a whole interval means a fixpoint.
            e = e.checkpoint(eager=True)
            new_size = e.count()
            if new_size == size:
                break
            size = new_size
    return e.select(F.col("_s").alias(src), F.col("_d").alias(dst))


def divergence_origins(flows: DataFrame, diverging: DataFrame) -> DataFrame:
    """Systems that diverge in a metric they send or receive, with the diverging systems that it reaches them from.

    ``flows`` has ``from_id``, ``to_id`` and ``metrics_transferred``;
    ``diverging`` one row per ``metric_id`` and ``source_id``. A metric travels
    only along flows that carry it. One search starts from all diverging
    systems at once; its size is bounded by the pairs of systems per metric.
    """
    diverging = diverging.select(F.struct("metric_id", "source_id").alias("start")).distinct().checkpoint(eager=True)
    carried = flows.where("from_id <> to_id").select("from_id", "to_id", F.explode("metrics_transferred").alias("metric_id"))
    metrics = diverging.select(F.col("start.metric_id").alias("metric_id")).distinct()
    edges = carried.join(metrics, "metric_id", "left_semi").select(
        F.struct("metric_id", F.col("from_id").alias("source_id")).alias("start"), F.struct("metric_id", F.col("to_id").alias("source_id")).alias("end")
    ).distinct().checkpoint(eager=True)
    reach = reachability(edges, "start", "end", seeds=diverging).where("start <> reached").select("start", "reached")

    touched = diverging.join(edges.select("start").union(edges.select("end")), "start", "left_semi")
    sent = reach.groupBy("start").agg(F.count(F.lit(1)).cast("int").alias("downstream_systems"))
    received = reach.groupBy(F.col("reached").alias("start")).agg(F.array_sort(F.collect_list("start.source_id")).alias("upstream_divergent"))
    found = touched.join(sent, "start", "left").join(received, "start", "left")
    upstream = F.coalesce("upstream_divergent", F.array().cast("array<bigint>"))
    return found.select(
        "start.*", (F.size(upstream) == 0).alias("introduced"), upstream.alias("upstream_divergent"),
        F.coalesce("downstream_systems", F.lit(0)).alias("downstream_systems"),
    )
