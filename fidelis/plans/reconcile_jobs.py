"""Metric reconciliation jobs over the catalog, the definitions and the systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.functions.measures import ts_lit
from fidelis.functions.text import normalize_formula
from fidelis.operators import reconcile as RC
from fidelis.session import history_dir, job_dir, materialize, output_dir, run_name
from fidelis.sources.tables import (
    append_history,
    read_table,
    run_partition,
    table_fingerprint,
    write_snapshot,
)

RUN_AT = "2025-01-01T00:00:00Z"


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "metric_definitions"),
        read_table(spark, base_dir, "metric_catalog"),
        read_table(spark, base_dir, "data_systems"),
    )


def _prep(spark: SparkSession, base_dir: str, active_only: bool) -> DataFrame:
    defs, metrics, systems = _inputs(spark, base_dir)
    prep = RC.prepare(defs, metrics, systems)
    return prep.where(F.col("metric_active")) if active_only else prep


def _active_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_catalog").where(F.col("is_active")).select("metric_id")


def normalize_formulas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized formula text of every definition (local) and metric (canonical)."""
    defs, metrics, _ = _inputs(spark, base_dir)
    local = defs.select(
        F.lit("local").alias("kind"), F.col("definition_id").alias("id"),
        normalize_formula(F.col("local_formula")).alias("normalized"),
    )
    canonical = metrics.select(
        F.lit("canonical").alias("kind"), F.col("metric_id").alias("id"),
        normalize_formula(F.col("formula")).alias("normalized"),
    )
    return local.unionByName(canonical)


def formula_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similarity of each definition's local formula to its metric's canonical formula."""
    return RC.formula_similarity(_prep(spark, base_dir, False))


def canonical_formula_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Definitions whose local formula diverges from the canonical formula."""
    f = RC.canonical_formula_findings(_prep(spark, base_dir, False))
    return f.select(
        "metric_id", "definition_id", "source_id",
        F.lit(RC.GOVERNANCE_STANDARD).alias("source_a"), F.col("system_name").alias("source_b"),
        "divergence_type", "severity", "similarity",
    )


def naming_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Definitions whose local name differs from the governed name beyond case and underscores."""
    f = RC.naming_findings(_prep(spark, base_dir, False))
    return f.select(
        "metric_id", "definition_id", "source_id", "local_name",
        F.lit(RC.GOVERNANCE_STANDARD).alias("source_a"), F.col("system_name").alias("source_b"),
        "divergence_type", "severity",
    )


def definition_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unordered pair of definitions of one metric, in system-name order."""
    p = RC.definition_pairs(_prep(spark, base_dir, False))
    return p.select(
        "metric_id", "seq",
        F.col("a_definition_id").alias("definition_a"), F.col("b_definition_id").alias("definition_b"),
        F.col("a_source_id").alias("source_a_id"), F.col("b_source_id").alias("source_b_id"),
    )


def _pair_findings(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Pairwise findings of one kind, read from the stored reconciliation run."""
    _, log = _log(spark, base_dir)
    return log.where((F.col("_stage") == 1) & (F.col("divergence_type") == kind)).select(
        "metric_id", "definition_a", "definition_b", "source_a_id", "source_b_id", "divergence_type", "severity",
        "similarity", "difference", "only_in_a", "only_in_b",
    )


def pairwise_formula_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of systems whose local formulas for one active metric diverge."""
    return _pair_findings(spark, base_dir, "formula").drop("difference", "only_in_a", "only_in_b")


def filter_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of definitions of one active metric with different non-empty filter sets."""
    return _pair_findings(spark, base_dir, "filter").drop("similarity", "only_in_a", "only_in_b")


def column_mapping_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of definitions of one active metric mapping different canonical columns."""
    return _pair_findings(spark, base_dir, "column_mapping").drop("similarity", "difference")


RECONCILIATION_INPUTS = ["metric_definitions", "metric_catalog", "data_systems"]
# Bumped whenever the stored definitions or findings change shape or meaning.
RUN_LAYOUT = "reconciliation-run-2"


def reconciliation_run(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Prepared active definitions and their finding log, stored once per state of the inputs.

    A reconciliation run writes both tables under a key made from the input
    tables' fingerprint; every report of the same run reads them instead of
    recomputing, and a changed input table starts a new run.
    """
    key = table_fingerprint(spark, base_dir, RECONCILIATION_INPUTS)
    run_dir = job_dir(spark, "reconciliation_run", RUN_LAYOUT, key)
    prep = write_snapshot(_prep(spark, base_dir, True), f"{run_dir}/definitions")
    log = write_snapshot(RC.divergence_log(prep), f"{run_dir}/findings")
    return prep, log


def _log(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return reconciliation_run(spark, base_dir)


def divergence_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered log of all reconciliation findings per active metric."""
    _, log = _log(spark, base_dir)
    return log.select(
        "metric_id", "seq", "divergence_type", "severity", "definition_a", "definition_b",
        "source_a_id", "source_b_id", "detail", "recommendation",
    )


def divergent_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active metric, the systems counted as divergent by the order-dependent rule."""
    prep, log = _log(spark, base_dir)
    return RC.divergent_sources(prep, log)


def metric_consistency_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consistency score and status of every active metric."""
    prep, log = _log(spark, base_dir)
    return RC.consistency_scores(_active_metrics(spark, base_dir), prep, log)


def reconciliation_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered advice kinds and messages per active metric."""
    prep, log = _log(spark, base_dir)
    return RC.advice(_active_metrics(spark, base_dir), prep, log)


def sources_compared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog systems named on either side of any finding, per active metric."""
    _, log = _log(spark, base_dir)
    return RC.sources_compared(_active_metrics(spark, base_dir), log, read_table(spark, base_dir, "data_systems"))


def _refreshed_flags(defs: DataFrame, chosen: DataFrame, log: DataFrame) -> DataFrame:
    """Definitions with consistency flag and verification time renewed for the chosen metrics."""
    blamed = log.select(F.col("metric_id").alias("_m"), F.col("source_b_id").alias("_s")).distinct()
    ids = chosen.select(F.col("metric_id").alias("_chosen"))
    j = defs.join(ids, F.col("metric_id") == F.col("_chosen"), "left").join(
        blamed, (F.col("metric_id") == F.col("_m")) & (F.col("source_id") == F.col("_s")), "left"
    )
    is_chosen = F.col("_chosen").isNotNull()
    renewed = {
        "is_consistent": F.when(is_chosen, F.col("_s").isNull()).otherwise(F.col("is_consistent")),
        "last_verified": F.when(is_chosen, ts_lit(RUN_AT)).otherwise(F.col("last_verified")),
    }
    return j.select(*[renewed.get(c, F.col(c)).alias(c) for c in defs.columns])


def refresh_consistency_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recomputed consistency flag and verification time of every definition.

    The definitions are written as a new snapshot with the refreshed flags;
    the flags are returned from it.
    """
    defs, _, _ = _inputs(spark, base_dir)
    _, log = _log(spark, base_dir)
    refreshed = _refreshed_flags(defs, _active_metrics(spark, base_dir), log)
    stored = write_snapshot(refreshed, f"{output_dir(spark, 'refresh_consistency_flags', base_dir, RECONCILIATION_INPUTS)}/metric_definitions")
    return stored.select("definition_id", "is_consistent", "last_verified")


def _run_records(chosen: DataFrame, prep: DataFrame, log: DataFrame, systems: DataFrame) -> DataFrame:
    scores = RC.consistency_scores(chosen, prep, log)
    adv = RC.advice(chosen, prep, log)
    compared = RC.sources_compared(chosen, log, systems)
    nested = log.groupBy("metric_id").agg(
        F.array_sort(
            F.collect_list(F.struct("seq", "divergence_type", "severity", "source_a_id", "source_b_id"))
        ).alias("divergences")
    )
    empty = F.array().cast("array<struct<seq:bigint,divergence_type:string,severity:string,source_a_id:bigint,source_b_id:bigint>>")
    return (
        scores.join(compared, "metric_id")
        .join(adv, "metric_id")
        .join(nested, "metric_id", "left")
        .select(
            "metric_id", "status", "total_sources", "consistent_sources", "divergent_sources",
            "consistency_score", F.col("source_ids").alias("sources_compared"),
            F.coalesce(F.col("divergences"), empty).alias("divergences"),
            "advice", ts_lit(RUN_AT).alias("run_at"),
        )
    )


def reconciliation_run_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run record per active metric: status, counts, compared systems, findings, advice.

    Records are appended to the reconciliation history partitioned by run
    date, once per run, and returned from the stored rows.
    """
    return append_history(
        _run_records(_active_metrics(spark, base_dir), *_log(spark, base_dir), read_table(spark, base_dir, "data_systems")),
        history_dir(spark, "reconciliation_history"),
        run_name(spark, base_dir, RECONCILIATION_INPUTS, RUN_AT, RUN_LAYOUT),
        run_partition(RUN_AT),
    )


def reconcile_metrics(spark: SparkSession, base_dir: str, chosen: DataFrame) -> DataFrame:
    """Reconcile the metrics whose ``metric_id`` is in ``chosen``, active or not, each once.

    Their run records join the reconciliation history, and the definitions are
    written as a new snapshot in which only theirs have a new consistency flag.
    """
    defs, metrics, systems = _inputs(spark, base_dir)
    ids = materialize(metrics.select("metric_id").join(chosen.select("metric_id"), "metric_id", "left_semi"))
    # One number for the choice, whatever its size, names the run.
    choice = ids.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("metric_id"))).first()
    prep = materialize(RC.prepare(defs.join(ids, "metric_id", "left_semi"), metrics, systems))
    log = materialize(RC.divergence_log(prep))
    out_dir = output_dir(spark, "reconcile_metrics", base_dir, RECONCILIATION_INPUTS, RUN_LAYOUT, tuple(choice))
    write_snapshot(_refreshed_flags(defs, ids, log), f"{out_dir}/metric_definitions")
    return append_history(
        _run_records(ids, prep, log, systems),
        history_dir(spark, "reconciliation_history"),
        run_name(spark, base_dir, RECONCILIATION_INPUTS, RUN_AT, RUN_LAYOUT, tuple(choice)),
        run_partition(RUN_AT),
    )


def reconcile_metrics_on_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciliation of all inactive metrics, for a look before one of them is used again."""
    inactive = read_table(spark, base_dir, "metric_catalog").filter("NOT is_active")
    return reconcile_metrics(spark, base_dir, inactive).select(
        "metric_id", "status", "total_sources", "consistent_sources", "divergent_sources", "consistency_score",
        F.size("divergences").cast("long").alias("finding_count"), "advice",
    )


def reconciliation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics analysed, divergent and partial metrics, and findings of one run.

    Summarised from the run records stored in the reconciliation history.
    """
    records = reconciliation_run_records(spark, base_dir)
    return records.agg(
        F.count(F.lit(1)).alias("metrics_analysed"),
        F.count_if(F.col("status") == "divergent").alias("divergent_metrics"),
        F.count_if(F.col("status") == "partial").alias("partial_metrics"),
        F.coalesce(F.sum(F.size("divergences")), F.lit(0)).cast("long").alias("total_findings"),
    )


def system_divergence_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Systems ranked by how many of their active-metric definitions the findings blame."""
    prep, log = _log(spark, base_dir)
    return RC.system_divergence_ranking(prep, log)


def misassigned_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Definitions whose formula is that of other active metrics, not of their own, and whether reconciliation flags them."""
    return RC.computing_other_metrics(_prep(spark, base_dir, True), read_table(spark, base_dir, "metric_catalog").where("is_active"))
