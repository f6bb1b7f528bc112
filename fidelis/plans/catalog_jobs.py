"""Catalog jobs: lookups, search, constraint checks, bulk changes, cascades and exports.

Jobs that change the catalog write new snapshots under the session's shared
folder (``spark.checkpoint.dir``), keyed by their inputs, and return the
stored result; a rerun after a stop reuses a finished snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.operators import catalog as C
from fidelis.plans import customer_rules as R
from fidelis.session import output_dir
from fidelis.sources.documents import write_document
from fidelis.sources.tables import read_table, write_snapshot

POLICY_COLUMNS = "name string, description string, rules array<string>, enforcement_level string"
SEARCH_TERM = "account"
CASCADE_TABLES = ["data_systems", "metric_definitions", "flow_requests", "quality_runs", "trust_history"]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def search_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics whose name, description or a tag mentions the search term."""
    return C.search_metrics(_t(spark, base_dir, "metric_catalog"), SEARCH_TERM)


def catalog_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every definition with its metric and system names."""
    return C.enriched_definitions(
        _t(spark, base_dir, "metric_definitions"), _t(spark, base_dir, "metric_catalog"), _t(spark, base_dir, "data_systems")
    )


def metric_source_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Systems defining each metric, with each system's stored consistency flag."""
    return C.metric_source_counts(
        _t(spark, base_dir, "metric_catalog"), _t(spark, base_dir, "metric_definitions"), _t(spark, base_dir, "data_systems")
    )


def catalog_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog and history rows breaking keys, references, choices or bounds."""
    return C.constraint_violations(
        _t(spark, base_dir, "data_systems"),
        _t(spark, base_dir, "metric_catalog"),
        _t(spark, base_dir, "metric_definitions"),
        _t(spark, base_dir, "quality_runs"),
        _t(spark, base_dir, "trust_history"),
    )


def governance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of metrics, active metrics, systems, assets and lineage edges."""
    from fidelis.operators.monitoring import combine_scalars

    metrics = _t(spark, base_dir, "metric_catalog")
    edges = _t(spark, base_dir, "asset_edges")
    assets = edges.select(F.col("source_asset").alias("a")).union(edges.select("target_asset")).distinct()
    row = combine_scalars(
        {
            "metric_count": metrics.agg(F.count(F.lit(1)).alias("v")),
            "active_metric_count": metrics.agg(F.count_if(F.col("is_active")).alias("v")),
            "system_count": _t(spark, base_dir, "data_systems").agg(F.count(F.lit(1)).alias("v")),
            "asset_count": assets.agg(F.count("a").alias("v")),
            "edge_count": edges.agg(F.count(F.lit(1)).alias("v")),
            "distinct_edge_count": edges.select("source_asset", "target_asset").distinct().agg(F.count(F.lit(1)).alias("v")),
        }
    )
    return row.select(*[F.col(c).cast("long").alias(c) for c in row.columns])


def metric_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog entry for every metric name referenced by change requests (nulls if unknown)."""
    names = _t(spark, base_dir, "metric_changes").select(F.col("metric_name").alias("requested_name")).distinct()
    cat = _t(spark, base_dir, "metric_catalog").select(
        F.col("name").alias("_n"), "metric_id", "display_name", "data_type", "is_active"
    )
    return names.join(cat, F.col("requested_name") == F.col("_n"), "left").drop("_n")


def catalog_cascade_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete retired systems and their dependents; write each table as a new snapshot."""
    tables = C.cascade_delete(
        _t(spark, base_dir, "data_systems"),
        _t(spark, base_dir, "metric_definitions"),
        _t(spark, base_dir, "flow_requests"),
        _t(spark, base_dir, "quality_runs"),
        _t(spark, base_dir, "trust_history"),
        ~F.col("is_active"),
    )
    out_dir = output_dir(spark, "catalog_cascade_delete", base_dir, CASCADE_TABLES)
    rows = []
    for name, (kept, before) in tables.items():
        stored = write_snapshot(kept, f"{out_dir}/{name}")
        rows.append(_before_after(name, before, stored))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after"
    )


def _before_after(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    from fidelis.operators.monitoring import combine_scalars

    row = combine_scalars(
        {
            "rows_before": before.agg(F.count(F.lit(1)).alias("v")),
            "rows_after": after.agg(F.count(F.lit(1)).alias("v")),
        }
    )
    return row.select(
        F.lit(name).alias("table_name"), F.col("rows_before").cast("long"), F.col("rows_after").cast("long")
    )


def apply_metric_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply bulk metric changes; write the catalog, definitions and flows as new snapshots."""
    catalog = _t(spark, base_dir, "metric_catalog")
    changes = _t(spark, base_dir, "metric_changes")
    out_dir = output_dir(spark, "apply_metric_changes", base_dir, ["metric_catalog", "metric_changes", "metric_definitions", "flow_requests"])
    final = write_snapshot(C.apply_metric_changes(catalog, changes), f"{out_dir}/metric_catalog")
    survivors = final.select(F.col("metric_id").alias("_keep"))
    gone = catalog.select(F.col("metric_id").alias("_gone")).join(
        survivors, F.col("_gone") == F.col("_keep"), "left_anti"
    )
    defs = _t(spark, base_dir, "metric_definitions").join(gone, F.col("metric_id") == F.col("_gone"), "left_anti")
    write_snapshot(defs, f"{out_dir}/metric_definitions")
    flows = _t(spark, base_dir, "flow_requests")
    carried = (
        flows.select("request_id", F.posexplode("metrics_transferred").alias("_i", "_mid"))
        .join(gone, F.col("_mid") == F.col("_gone"), "left_anti")
        .groupBy("request_id")
        .agg(F.array_sort(F.collect_list(F.struct("_i", "_mid"))).alias("_kept"))
    )
    pruned = flows.join(carried.withColumnRenamed("request_id", "_rid"), F.col("request_id") == F.col("_rid"), "left").select(
        *[c for c in flows.columns if c != "metrics_transferred"],
        F.coalesce(F.transform("_kept", lambda x: x["_mid"]), F.array().cast("array<bigint>")).alias("metrics_transferred"),
    )
    write_snapshot(pruned.select(*flows.columns), f"{out_dir}/flow_requests")
    return final


def dictionary_entries(metrics: DataFrame, definitions: DataFrame, systems: DataFrame) -> DataFrame:
    """Dictionary entry per metric, with the sorted distinct names of systems defining it."""
    s = systems.select(F.col("system_id").alias("_s"), F.col("name").alias("_sn"))
    per = (
        definitions.join(s, F.col("source_id") == F.col("_s"))
        .groupBy(F.col("metric_id").alias("_m"))
        .agg(F.array_sort(F.collect_set("_sn")).alias("_systems"))
    )
    return metrics.join(per, F.col("metric_id") == F.col("_m"), "left").select(
        "name",
        "description",
        F.col("formula").alias("calculation"),
        "data_type",
        F.col("owner").alias("business_owner"),
        F.coalesce(F.col("_systems"), F.array().cast("array<string>")).alias("source_systems"),
        "tags",
    )


def data_quality_policy(spark: SparkSession) -> DataFrame:
    """The policy that ``policy_gate`` applies, worded from the limits it checks."""
    rules = [
        f"completeness of {', '.join(R.CRITICAL_COLUMNS)} > {R.COMPLETENESS_ABOVE}%",
        f"nulls in {', '.join(R.NEVER_NULL)} = 0",
        f"rows with a repeated {R.KEY} < {R.DUPLICATES_BELOW}%",
        f"revenue agreement with system {R.LEFT_SYSTEM} > {R.AGREEMENT_ABOVE}%",
    ]
    return spark.createDataFrame([("data_quality", "Limits checked for every system", rules, R.POLICY_LEVEL)], POLICY_COLUMNS)


def export_governance_dictionary(spark: SparkSession, base_dir: str, policies: DataFrame | None = None) -> DataFrame:
    """Metric dictionary keyed by name plus assets and policies, as one JSON document.

    The policies are the measured data-quality limits and, if given, the rows
    of ``policies`` (name, description, rules, enforcement_level).
    """
    entries = dictionary_entries(
        _t(spark, base_dir, "metric_catalog"), _t(spark, base_dir, "metric_definitions"), _t(spark, base_dir, "data_systems")
    )
    edges = _t(spark, base_dir, "asset_edges")
    assets = (
        edges.select(F.col("source_asset").alias("name")).union(edges.select("target_asset")).distinct()
        .select("name", F.split("name", r"\.", 2)[0].alias("zone"))
    )
    exported_at = _dt.datetime.now(_dt.timezone.utc).isoformat()
    stated = data_quality_policy(spark)
    if policies is not None:
        stated = stated.unionByName(policies.select(*stated.columns))
    out_dir = output_dir(
        spark, "export_governance_dictionary", base_dir,
        ["metric_catalog", "metric_definitions", "data_systems", "asset_edges"],
        sorted(map(repr, stated.collect())),
    )
    write_document(
        {"metrics": (entries, "name"), "assets": (assets, "name"), "policies": (stated, "name")},
        {"exported_at": exported_at},
        out_dir,
    )
    return entries
