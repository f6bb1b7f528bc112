"""Lineage jobs over recorded asset edges and system flow requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fidelis.functions.measures import MICROS_PER_HOUR, ts_micros
from fidelis.operators import lineage as L
from fidelis.operators import monitoring as M
from fidelis.operators import reconcile as RC
from fidelis.operators.intervals import overlaps
from fidelis.operators.refresh import refresh_stages
from fidelis.plans import customer_rules as R
from fidelis.session import output_dir, shared_dir
from fidelis.sources.tables import read_table, write_snapshot

# Trust levels whose systems make everything they feed suspect.
LOW_TRUST_LEVELS = ("low", "untrusted")


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "asset_edges")


def lineage_downstream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each asset's direct downstream targets, repeated edges kept."""
    return L.downstream(_edges(spark, base_dir))


def lineage_upstream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each asset's direct upstream sources, each once."""
    return L.upstream(_edges(spark, base_dir))


def lineage_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every asset's one-hop upstream and downstream lists."""
    return L.neighbourhood(_edges(spark, base_dir))


def lineage_edge_transformations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded edges collapsed per (source, target) with counts and the latest transformation."""
    return L.edge_transformations(_edges(spark, base_dir))


def upsert_system_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current system-to-system flows folded from the flow requests, written as a new snapshot."""
    flows = L.current_flows(read_table(spark, base_dir, "flow_requests"))
    return write_snapshot(flows, f"{output_dir(spark, 'upsert_system_flows', base_dir, ['flow_requests'])}/flows")


def lineage_flow_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current flow with every metric it carries and the metric's name."""
    flows = L.current_flows(read_table(spark, base_dir, "flow_requests"))
    return L.flow_metrics(flows, read_table(spark, base_dir, "metric_catalog"))


def lineage_transitive_downstream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every asset reachable downstream of each asset, with the shortest hop count."""
    shared_dir(spark)
    reach = L.reachability(_edges(spark, base_dir), "source_asset", "target_asset")
    return reach.select(F.col("start").alias("asset"), F.col("reached").alias("reachable"), F.col("hops").cast("int"))


def lineage_cycle_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets on a directed cycle, with the length of the shortest cycle through each.

    The search runs only on the cyclic core of the graph: every cycle lies in
    it, and on mostly acyclic lineage it is a small part of all edges.
    """
    shared_dir(spark)
    core = L.cyclic_core(_edges(spark, base_dir), "source_asset", "target_asset")
    reach = L.reachability(core, "source_asset", "target_asset", until_cycle=True)
    return reach.where(F.col("start") == F.col("reached")).select(
        F.col("start").alias("asset"), F.col("hops").cast("int").alias("cycle_length")
    )


def low_trust_downstream_systems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Systems fed, directly or through others, by a system whose latest trust is low."""
    shared_dir(spark)
    trust = read_table(spark, base_dir, "trust_history")
    latest = M.latest_by(trust, ["source_id"], "calculated_at", "score_id", ["trust_level"])
    origins = latest.where(F.col("trust_level").isin(*LOW_TRUST_LEVELS)).select(F.col("source_id").alias("from_id"))
    flows = L.current_flows(read_table(spark, base_dir, "flow_requests"))
    active = flows.where(F.col("is_active") & (F.col("from_id") != F.col("to_id")))
    reach = L.reachability(active, "from_id", "to_id", seeds=origins)
    return reach.select(
        F.col("start").alias("origin_id"), F.col("reached").alias("reached_id"), F.col("hops").cast("int")
    )


def divergent_metric_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current flows carrying active metrics whose definitions diverge (partial or divergent)."""
    flows = L.current_flows(read_table(spark, base_dir, "flow_requests"))
    carried = flows.select("from_id", "to_id", "flow_type", F.explode("metrics_transferred").alias("metric_id"))
    from fidelis.plans.reconcile_jobs import reconciliation_run

    metrics = read_table(spark, base_dir, "metric_catalog")
    prep, log = reconciliation_run(spark, base_dir)
    active = metrics.where(F.col("is_active")).select("metric_id")
    scores = RC.consistency_scores(active, prep, log).where(F.col("status").isin("divergent", "partial"))
    return carried.join(scores.select("metric_id", "status", "consistency_score"), "metric_id").select(
        "from_id", "to_id", "flow_type", "metric_id", "status", "consistency_score"
    )


def trace_divergence_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Systems whose formula of an active metric diverges, told apart by whether it may have come from another one."""
    shared_dir(spark)
    metrics = read_table(spark, base_dir, "metric_catalog").where("is_active")
    definitions = RC.prepare(read_table(spark, base_dir, "metric_definitions"), metrics, read_table(spark, base_dir, "data_systems"))
    flows = L.current_flows(read_table(spark, base_dir, "flow_requests")).where("is_active")
    return L.divergence_origins(flows, RC.canonical_formula_findings(definitions.where("metric_active")))


def asset_refresh_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """All assets of the lineage in refresh order: every asset after all that feed it, cycles together."""
    return refresh_stages(_edges(spark, base_dir).select(F.col("source_asset").alias("source"), F.col("target_asset").alias("target")))


def low_trust_flow_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours that each system flow was active, and those with a sender of low or unknown trust, up to the scoring time."""
    flow, until = ["from_id", "to_id", "flow_type"], ts_micros(R.AS_OF)

    def states(rows: DataFrame, by: list[str], time: str, number: str) -> DataFrame:
        """Each row with the time from it until the next one."""
        rows = rows.withColumn("begin", F.unix_micros(time)).where(F.col("begin") < until)
        following = F.lead("begin").over(Window.partitionBy(*by).orderBy(time, number))
        return rows.withColumn("end", F.coalesce(following, F.lit(until)))

    requests = states(L.flow_key_columns(read_table(spark, base_dir, "flow_requests")).where("from_id <> to_id"), flow, "requested_at", "request_id")
    so_far = Window.partitionBy(*flow).orderBy("requested_at", "request_id")
    given = F.last("is_active", ignorenulls=True).over(so_far)
    flows = requests.withColumn("runs", F.coalesce(given, F.lit(True))).select(*flow, "begin", "end", "runs")
    levels = states(read_table(spark, base_dir, "trust_history"), ["source_id"], "calculated_at", "score_id")
    levels = levels.select(F.col("source_id").alias("from_id"), "begin", "end", F.col("trust_level").isin(*LOW_TRUST_LEVELS).alias("low"))

    length = F.col("end") - F.col("begin")
    active = flows.groupBy(*flow).agg(F.sum(F.when(F.col("runs"), length).otherwise(0)).alias("active"))
    scored = overlaps(flows.where("runs").drop("runs"), levels, "from_id").groupBy(*flow).agg(
        F.sum(length).alias("scored"), F.sum(F.when(F.col("low"), length).otherwise(0)).alias("low")
    )

    def hours(micros: Column) -> Column:
        return micros / MICROS_PER_HOUR

    totals = active.join(scored, flow, "left").fillna(0, ["scored", "low"])
    return totals.select(
        *flow, hours(F.col("active")).alias("active_hours"), hours(F.col("low")).alias("low_trust_hours"),
        hours(F.col("active") - F.col("scored")).alias("unscored_hours"),
    )
