"""Monitoring jobs over the catalog and the stored validation and trust history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.operators import monitoring as M
from fidelis.operators.level_shifts import steady_stretches
from fidelis.sources.interchange import is_one_json_value
from fidelis.sources.tables import read_table

AS_OF = "2025-01-01T00:00:00Z"
RECENT_DAYS = 7
TRAILING_DAYS = 30


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def catalog_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: active systems and metrics, definitions, inconsistent ones, latest trust score."""
    systems = _t(spark, base_dir, "data_systems")
    metrics = _t(spark, base_dir, "metric_catalog")
    defs = _t(spark, base_dir, "metric_definitions")
    trust = _t(spark, base_dir, "trust_history")
    row = M.combine_scalars(
        {
            "active_systems": systems.agg(F.count_if(F.col("is_active")).alias("v")),
            "active_metrics": metrics.agg(F.count_if(F.col("is_active")).alias("v")),
            "definitions": defs.agg(F.count(F.lit(1)).alias("v")),
            "inconsistent_definitions": defs.agg(F.count_if(~F.col("is_consistent")).alias("v")),
            "latest_trust_score": trust.agg(
                F.max_by("overall_score", F.struct("calculated_at", "score_id")).alias("v")
            ),
        }
    )
    return row.select(
        *[F.col(c).cast("long").alias(c) for c in ("active_systems", "active_metrics", "definitions", "inconsistent_definitions")],
        F.col("latest_trust_score").cast("double"),
    )


def recent_score_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day mean trust and quality scores (0 when none)."""
    trust = _t(spark, base_dir, "trust_history").where(M.in_window(F.col("calculated_at"), AS_OF, RECENT_DAYS))
    runs = _t(spark, base_dir, "quality_runs").where(
        M.in_window(F.col("run_at"), AS_OF, RECENT_DAYS) & F.col("quality_score").isNotNull()
    )
    row = M.combine_scalars(
        {
            "trust_rows": trust.agg(F.count(F.lit(1)).alias("v")),
            "avg_trust": trust.agg(F.avg("overall_score").alias("v")),
            "quality_rows": runs.agg(F.count(F.lit(1)).alias("v")),
            "avg_quality": runs.agg(F.avg("quality_score").alias("v")),
        }
    )
    return row.select(
        F.col("trust_rows").cast("long"),
        F.coalesce(F.round("avg_trust", 1), F.lit(0.0)).alias("avg_trust"),
        F.col("quality_rows").cast("long"),
        F.coalesce(F.round("avg_quality", 1), F.lit(0.0)).alias("avg_quality"),
    )


def trust_level_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored trust scores per level over the whole history, largest first."""
    counts = _t(spark, base_dir, "trust_history").groupBy("trust_level").agg(
        F.count(F.lit(1)).alias("score_count")
    )
    from pyspark.sql import Window

    w = Window.orderBy(F.col("score_count").desc(), F.col("trust_level").asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def dimension_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each trust dimension over the whole history, 1 place (0 when empty)."""
    trust = _t(spark, base_dir, "trust_history")
    return trust.agg(
        *[
            F.coalesce(F.round(F.avg(col), 1), F.lit(0.0)).alias(dim)
            for dim, col in M.TRUST_DIMENSION_COLUMNS.items()
        ]
    )


def recent_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest ten validation runs and newest ten trust scores."""
    runs = _t(spark, base_dir, "quality_runs").select(
        F.lit("validation").alias("kind"),
        F.col("run_id").alias("id"),
        "source_id",
        F.col("run_at").alias("time"),
        F.col("quality_score").alias("score"),
    )
    trust = _t(spark, base_dir, "trust_history").select(
        F.lit("trust").alias("kind"),
        F.col("score_id").alias("id"),
        "source_id",
        F.col("calculated_at").alias("time"),
        F.col("overall_score").alias("score"),
    )
    order = [F.col("time").desc(), F.col("id").desc()]
    out = M.top_k_global(runs, order, 10).unionByName(M.top_k_global(trust, order, 10))
    return out.select("kind", "position", "id", "source_id", "time", "score")


def latest_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every system with its latest trust score and latest validation run, or nulls."""
    systems = _t(spark, base_dir, "data_systems").select("system_id", "name")
    trust = M.latest_by(
        _t(spark, base_dir, "trust_history"), ["source_id"], "calculated_at", "score_id",
        ["score_id", "overall_score", "trust_level"],
    ).withColumnRenamed("source_id", "_ts")
    runs = M.latest_by(
        _t(spark, base_dir, "quality_runs"), ["source_id"], "run_at", "run_id",
        ["run_id", "quality_score", "passed"],
    ).withColumnRenamed("source_id", "_qs")
    return (
        systems.join(trust, F.col("system_id") == F.col("_ts"), "left")
        .join(runs, F.col("system_id") == F.col("_qs"), "left")
        .select("system_id", "name", "score_id", "overall_score", "trust_level", "run_id", "quality_score", "passed")
    )


def source_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each system's last twenty validation runs and trust scores, newest first."""
    runs = _t(spark, base_dir, "quality_runs").select(
        "source_id",
        F.lit("validation").alias("kind"),
        F.col("run_id").alias("id"),
        F.col("run_at").alias("time"),
        F.col("quality_score").alias("score"),
    )
    trust = _t(spark, base_dir, "trust_history").select(
        "source_id",
        F.lit("trust").alias("kind"),
        F.col("score_id").alias("id"),
        F.col("calculated_at").alias("time"),
        F.col("overall_score").alias("score"),
    )
    order = [F.col("time").desc(), F.col("id").desc()]
    out = M.top_k_per_group(runs.unionByName(trust), ["source_id", "kind"], order, 20)
    return out.select("source_id", "kind", "position", "id", "time", "score")


def reconciliation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active metrics, those with a definition, all definitions and inconsistent ones."""
    metrics = _t(spark, base_dir, "metric_catalog")
    defs = _t(spark, base_dir, "metric_definitions")
    active = metrics.where(F.col("is_active")).select("metric_id")
    covered = active.join(defs.select(F.col("metric_id").alias("_m")), F.col("metric_id") == F.col("_m"), "left_semi")
    row = M.combine_scalars(
        {
            "active_metrics": active.agg(F.count(F.lit(1)).alias("v")),
            "covered_metrics": covered.agg(F.count(F.lit(1)).alias("v")),
            "total_definitions": defs.agg(F.count(F.lit(1)).alias("v")),
            "inconsistent_definitions": defs.agg(F.count_if(~F.col("is_consistent")).alias("v")),
        }
    )
    return row.select(*[F.col(c).cast("long").alias(c) for c in row.columns])


def ai_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readiness for model use from each system's latest score and the seven-day mean."""
    trust = _t(spark, base_dir, "trust_history")
    latest = M.latest_by(trust, ["source_id"], "calculated_at", "score_id", ["overall_score"]).select(
        "source_id", F.col("overall_score").alias("score")
    )
    recent = trust.where(M.in_window(F.col("calculated_at"), AS_OF, RECENT_DAYS)).agg(
        F.lit(None).cast("long").alias("source_id"),
        F.coalesce(F.round(F.avg("overall_score"), 1), F.lit(0.0)).alias("score"),
    )
    out = latest.unionByName(recent)
    return out.select("source_id", "score", M.readiness(F.col("score")).alias("readiness"))


def score_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored trust scores that fell by ten points or more from the system's previous one."""
    trust = _t(spark, base_dir, "trust_history").select("source_id", "score_id", "calculated_at", "overall_score")
    with_prev = M.previous_in_order(trust, ["source_id"], "calculated_at", "score_id", ["score_id", "overall_score"])
    drop = F.col("prev_overall_score") - F.col("overall_score")
    return with_prev.where(F.col("prev_score_id").isNotNull() & (drop >= 10)).select(
        "source_id",
        "score_id",
        "calculated_at",
        "overall_score",
        F.col("prev_score_id").alias("previous_score_id"),
        F.col("prev_overall_score").alias("previous_score"),
        drop.alias("drop"),
    )


def daily_quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation runs per (system, day), per system and overall, for trend charts."""
    from fidelis.functions.measures import utc_date

    runs = _t(spark, base_dir, "quality_runs").withColumn("day", utc_date(F.col("run_at")))
    return runs.rollup("source_id", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("passed")).alias("passed_runs"),
        F.round(F.avg("quality_score"), 2).alias("avg_quality"),
        F.min("quality_score").alias("min_quality"),
        F.max("quality_score").alias("max_quality"),
    )


def failed_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs per (system, rule) whose stored details list the rule as failed."""
    runs = _t(spark, base_dir, "quality_runs")
    whole = F.when(is_one_json_value(F.col("details")), F.col("details"))
    listed = F.try_variant_get(F.try_parse_json(whole), "$.failed_rules", "array<variant>")
    # Only strings name rules; a number in the list does not.
    names = F.transform(listed, lambda x: F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string")))
    usable = runs.select("source_id", "run_at", F.explode(F.array_distinct(names)).alias("rule_name"))
    return usable.where(F.col("rule_name").isNotNull()).groupBy("source_id", "rule_name").agg(
        F.count(F.lit(1)).alias("failing_runs"), F.max("run_at").alias("last_failed_at")
    )


def score_accuracy_from_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per system from its latest validation run: share of rules passed."""
    runs = _t(spark, base_dir, "quality_runs")
    latest = M.latest_by(runs, ["source_id"], "run_at", "run_id", ["run_id", "passed_rules", "total_rules"])
    acc = F.when(F.col("total_rules") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * F.col("passed_rules") / F.col("total_rules"), 2)
    )
    return latest.select("source_id", "run_id", acc.alias("accuracy"))


def trust_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest stored trust score per system as a status per dimension and an advice tier."""
    fields = ["score_id", "overall_score"] + list(M.TRUST_DIMENSION_COLUMNS.values())
    latest = M.latest_by(_t(spark, base_dir, "trust_history"), ["source_id"], "calculated_at", "score_id", fields)
    items = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("score")) for d, c in M.TRUST_DIMENSION_COLUMNS.items()]
    )
    tier = (
        F.when(F.col("overall_score") >= 90, 1)
        .when(F.col("overall_score") >= 75, 2)
        .when(F.col("overall_score") >= 60, 3)
        .otherwise(4)
    )
    out = latest.select("source_id", "score_id", "overall_score", F.inline(items))
    status = F.when(F.col("score") >= 75, "ok").when(F.col("score") >= 60, "warn").otherwise("fail")
    return out.select(
        "source_id", "dimension", "score_id", "score", status.alias("status"), "overall_score",
        tier.cast("int").alias("advice_tier"),
    )


TREND_DIMENSION = "timeliness"


def trust_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each system's trust history as a time-ordered series of one dimension."""
    return M.trust_points(_t(spark, base_dir, "trust_history"), TREND_DIMENSION)


def trust_trailing_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean overall trust score per system over the 30 days up to the scoring time."""
    return M.trailing_average(_t(spark, base_dir, "trust_history"), AS_OF, TRAILING_DAYS)


def catalog_browse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second page of twenty medium-level trust scores from June 2024, newest first."""
    trust = _t(spark, base_dir, "trust_history")
    t = F.unix_micros(F.col("calculated_at"))
    from fidelis.functions.measures import ts_micros

    facet = (
        (F.col("trust_level") == "medium")
        & (t >= F.lit(ts_micros("2024-06-01T00:00:00Z")))
        & (t < F.lit(ts_micros("2024-07-01T00:00:00Z")))
    )
    order = [F.col("calculated_at").desc(), F.col("score_id").desc()]
    page, size = 2, 20
    top = M.top_k_global(trust.where(facet), order, page * size)
    return top.where(F.col("position") > (page - 1) * size).select(
        F.col("position").cast("long").alias("position"),
        "score_id", "source_id", "overall_score", "trust_level", "calculated_at",
    )


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per system (HyperLogLog++, about 1% error)."""
    records = _t(spark, base_dir, "customer_records")
    return records.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("customer_id", 0.01).alias("distinct_customers"),
    )


def approx_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated revenue quartiles and 99th percentile per system, to suggest range rules."""
    records = _t(spark, base_dir, "customer_records")
    rev = F.when(~F.isnan("revenue"), F.col("revenue"))
    q = F.percentile_approx(rev, [0.25, 0.5, 0.75, 0.99], 10000)
    agg = records.groupBy("source_id").agg(F.count(rev).alias("values_used"), q.alias("q"))
    return agg.select(
        "source_id",
        "values_used",
        *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))],
    )


# Look-back and minimum fall of the per-dimension regression report.
REGRESSION_DAYS = 30
REGRESSION_MIN_DROP = 10.0


def trust_dimension_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimensions whose latest stored score is 10+ points below the system's previous 30-day mean."""
    return M.dimension_regressions(_t(spark, base_dir, "trust_history"), REGRESSION_DAYS, REGRESSION_MIN_DROP)


def validation_rule_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass rate per system and rule over the 7 and the 30 days up to each day with a check."""
    from pyspark.sql import Window

    from fidelis.functions.measures import utc_date

    # Completeness is stored under another name when it fails.
    rule = F.when(F.col("rule_name").isin("completeness_nulls", "completeness_columns"), "completeness").otherwise(F.col("rule_name"))
    checks = read_table(spark, base_dir, "rule_results").filter("passed IS NOT NULL")
    daily = checks.groupBy("source_id", rule.alias("rule"), utc_date(F.col("checked_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("checks"), F.count_if("passed").alias("passes")
    )
    by_day = Window.partitionBy("source_id", "rule").orderBy(F.unix_date("day"))
    rates = []
    for days in (7, 30):
        window = by_day.rangeBetween(1 - days, 0)
        total = F.sum("checks").over(window)
        rates += [total.alias(f"checks_{days}d"), (F.sum("passes").over(window) * 100.0 / total).alias(f"pass_rate_{days}d")]
    return daily.select("source_id", "rule", "day", *rates).withColumn("falling", F.col("pass_rate_7d") < F.col("pass_rate_30d"))


def trace_failed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed validation runs with the feeding systems that failed in the week before.

    The latest failure of a feeding system before a run decides for it. Time is
    cut into weeks, and a failure counts in its own and the next one, so that
    a search reads two weeks of one system and never a whole history.
    """
    from pyspark.sql import Window

    from fidelis.functions.measures import MICROS_PER_DAY
    from fidelis.operators.lineage import current_flows

    week = 7 * MICROS_PER_DAY
    failed = read_table(spark, base_dir, "quality_runs").filter("NOT passed").select(
        "run_id", "source_id", "run_at", F.unix_micros("run_at").alias("at")
    )
    flows = current_flows(read_table(spark, base_dir, "flow_requests")).filter("is_active AND from_id != to_id")
    feeds = flows.select(F.col("from_id").alias("feeder"), F.col("to_id").alias("source_id")).distinct()
    own_week = F.floor(F.col("at") / F.lit(week))
    searches = failed.join(feeds, "source_id").select("feeder", own_week.alias("week"), "at", F.lit(0).alias("kind"), "run_id")
    failures = failed.select(
        F.col("source_id").alias("feeder"), F.explode(F.array(own_week, own_week + 1)).alias("week"), "at", F.lit(1).alias("kind"), "run_id"
    )
    # At the same time, searches sort before failures and so miss them.
    before = Window.partitionBy("feeder", "week").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.when(F.col("kind") == 1, F.struct("at", "run_id"))).over(before)
    found = searches.unionByName(failures).withColumn("latest", latest).filter("kind = 0")
    recent = F.when(F.col("latest.at") >= F.col("at") - week, F.col("latest"))
    traced = found.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("upstream_systems"),
        F.array_sort(F.collect_list(F.when(recent.isNotNull(), F.col("feeder")))).alias("failed_upstream"),
        F.max(recent).alias("latest"),
    )
    return failed.join(traced, "run_id", "left").select(
        "run_id", "source_id", "run_at", F.coalesce("upstream_systems", F.lit(0)).alias("upstream_systems"),
        F.coalesce("failed_upstream", F.array().cast("array<bigint>")).alias("failed_upstream"),
        F.col("latest.run_id").alias("upstream_run_id"),
    )


def trust_score_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each system's trust history in stretches of steady level, with the lasting shifts between them."""
    return steady_stretches(read_table(spark, base_dir, "trust_history"))
