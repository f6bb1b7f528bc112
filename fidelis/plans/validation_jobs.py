"""Validation jobs over the customer records of every system.

Each system's extract is checked with the rule suite in one grouped pass; the
per-rule results, per-column details and one run summary per system can be
stored in the validation history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.functions.measures import clean, count_where, pct, present, ts_lit
from fidelis.operators import trust as T
from fidelis.operators import validation as V
from fidelis.plans import customer_rules as R
from fidelis.session import history_dir, materialize, run_name
from fidelis.sources.tables import append_history, read_table, run_partition

REQUIRED_WITH_TIER = R.REQUIRED_COLUMNS + ["loyalty_tier"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_records")


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fails as critical when the extract schema lacks a required column."""
    return V.check_required_columns(_records(spark, base_dir), REQUIRED_WITH_TIER)


def check_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present share of each required column per system, against 0.95."""
    return V.check_completeness(_records(spark, base_dir), [R.SYSTEM], R.REQUIRED_COLUMNS, 0.95)


def check_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows sharing a customer key with another row, per system."""
    return V.check_uniqueness(_records(spark, base_dir), [R.SYSTEM], [R.KEY])


def check_value_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the allowed ranges per system and column."""
    return V.check_value_ranges(_records(spark, base_dir), [R.SYSTEM], R.VALUE_RANGES)


def duplicate_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five full rows with a repeated customer key in each system."""
    return V.duplicate_samples(_records(spark, base_dir), [R.SYSTEM], [R.KEY], 5)


def suite_results(records: DataFrame) -> DataFrame:
    """Per system and rule: passed, reported severity and failure severity."""
    return V.validation_suite(records, [R.SYSTEM], R.suite_config())


def validate_source_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule suite per system, summarised as one validation run per system.

    Per-rule results, per-column details and the run summaries are stored in
    the validation history; the stored summaries are returned.
    """
    run = run_name(spark, base_dir, ["customer_records"], R.AS_OF, R.suite_config())
    stored = record_validation_runs(_records(spark, base_dir), history_dir(spark, "validation_history"), run, R.AS_OF)
    return stored.select(
        "source_id", "total_rules", "passed_rules", "failed_rules", "quality_score", "graded_score", "passed"
    )


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of each rule per system plus an ALL row, with check totals."""
    return V.validation_report(suite_results(_records(spark, base_dir)), [R.SYSTEM])


def check_details(records: DataFrame) -> DataFrame:
    """Per-column details of the suite: failed count, total, percentage, min and max.

    One aggregate over the records and one over their keys.
    """
    aggs, rows = [F.count(F.lit(1)).alias("n")], []
    none = F.lit(None).cast("double")
    for c in R.REQUIRED_COLUMNS:
        aggs.append(count_where(~present(records, c)).alias(f"missing_{c}"))
        rows.append([F.lit("completeness"), F.lit(c), F.col(f"missing_{c}"), none, none])
    for c, (low, high) in R.VALUE_RANGES.items():
        v = clean(records, c)
        aggs += [
            count_where(v.isNotNull() & ~v.between(F.lit(low), F.lit(high))).alias(f"outside_{c}"),
            F.min(v).cast("double").alias(f"min_{c}"),
            F.max(v).cast("double").alias(f"max_{c}"),
        ]
        rows.append([F.lit("value_ranges"), F.lit(c), F.col(f"outside_{c}"), F.col(f"min_{c}"), F.col(f"max_{c}")])
    repeated = T.duplicate_row_counts(records, [R.SYSTEM], [R.KEY])
    wide = T.null_safe_join(records.groupBy(R.SYSTEM).agg(*aggs), repeated, [R.SYSTEM])
    rows.append([F.lit("uniqueness"), F.lit(R.KEY), F.coalesce("duplicate_rows", F.lit(0)), none, none])
    names = ["rule_name", "column_name", "failed_count", "actual_min", "actual_max"]
    return wide.select(R.SYSTEM, F.col("n").alias("total_count"), V._stack(rows, names)).select(
        R.SYSTEM, "rule_name", "column_name", F.col("failed_count").cast("long").alias("failed_count"), "total_count",
        F.round(pct(F.col("failed_count"), F.col("total_count")), 2).alias("percentage"), "actual_min", "actual_max",
    )


def results_from_details(details: DataFrame, records: DataFrame) -> DataFrame:
    """What ``suite_results`` gives, from stored details and the schema of the records."""
    config = R.suite_config()
    filled = (F.col("total_count") - F.col("failed_count")) / F.col("total_count")
    passes = {"completeness": filled >= config.completeness_threshold}
    rules = {"completeness": "high", "uniqueness": "high", "value_ranges": "medium"}
    wide = details.groupBy(R.SYSTEM).agg(
        *[F.bool_and(F.when(F.col("rule_name") == r, passes.get(r, F.col("failed_count") == 0))).alias(r) for r in rules]
    )
    typed = all(ok for _, _, ok in V.check_schema_types(records, config.expected_types))
    rows = [V.rule_row(r, F.col(r), severity) for r, severity in rules.items()]
    rows.append(V.rule_row("data_types", F.lit(typed), "medium"))
    return wide.select(R.SYSTEM, V._stack(rows, ["rule_name", "passed", "severity", "fail_severity"]))


def record_validation_runs(records: DataFrame, history: str, run: str, run_at: str) -> DataFrame:
    """Store per-rule results, per-column details and one run summary per system.

    Rows are appended under the folder ``history``, partitioned by run date,
    at most once per ``run``; the run's summaries are returned. The records
    are read for the details alone, from which the rest follows.
    """
    part = run_partition(run_at)
    details = append_history(check_details(records), f"{history}/check_details", run, part)
    results = results_from_details(details, records).withColumn("checked_at", ts_lit(run_at))
    results = append_history(results, f"{history}/check_results", run, part)
    summary = V.quality_summary(results, [R.SYSTEM]).withColumn("run_at", ts_lit(run_at))
    return append_history(summary, f"{history}/validation_runs", run, part)


def compared_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both compared systems reduced to weighted (key, compared values) rows in one scan."""
    reduced = materialize(
        V.reduce_sides(
            _records(spark, base_dir), R.SYSTEM, (R.LEFT_SYSTEM, R.RIGHT_SYSTEM), R.KEY,
            R.COMPARED_NUMERIC + R.COMPARED_TEXT,
        )
    )
    return (
        reduced.where(F.col(R.SYSTEM) == R.LEFT_SYSTEM),
        reduced.where(F.col(R.SYSTEM) == R.RIGHT_SYSTEM),
    )


def compare_customer_systems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mismatch counts per compared column between two systems' customers.

    The counts are stored with the check, and the check itself is stored in
    the validation history as rule ``cross_system_consistency`` (critical on
    failure).
    """
    left, right = compared_sides(spark, base_dir)
    m = V.cross_system_mismatches(
        left, right, R.KEY, R.COMPARED_NUMERIC, R.COMPARED_TEXT, R.TOLERANCE, weight="weight"
    )
    out = history_dir(spark, "cross_system_checks")
    rules = (R.LEFT_SYSTEM, R.RIGHT_SYSTEM, R.KEY, R.COMPARED_NUMERIC, R.COMPARED_TEXT, R.TOLERANCE)
    run = run_name(spark, base_dir, ["customer_records"], R.AS_OF, *rules)
    counts = m.select(
        "column_name",
        "joined_rows",
        "mismatches",
        F.when(F.col("joined_rows") == 0, F.lit(0.0))
        .otherwise(F.round(pct(F.col("mismatches"), F.col("joined_rows")), 2))
        .alias("percentage"),
        (F.col("mismatches") == 0).alias("passed"),
    )
    stored = append_history(counts, f"{out}/column_mismatches", run, run_partition(R.AS_OF))
    rule = cross_system_rule(stored).select(
        F.lit(R.LEFT_SYSTEM).cast("long").alias("left_source_id"),
        F.lit(R.RIGHT_SYSTEM).cast("long").alias("right_source_id"),
        "rule_name", "passed", "severity", ts_lit(R.AS_OF).alias("checked_at"),
    )
    append_history(rule, f"{out}/check_results", run, run_partition(R.AS_OF))
    return stored


def cross_system_rule(mismatches: DataFrame) -> DataFrame:
    """The stored check row: rule cross_system_consistency, critical on failure."""
    return mismatches.agg(F.bool_and("passed").alias("passed")).select(
        F.lit("cross_system_consistency").alias("rule_name"),
        "passed",
        F.when(F.col("passed"), F.lit("info")).otherwise(F.lit("critical")).alias("severity"),
    )


def cross_system_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five differing joined rows per compared column between two systems."""
    left, right = compared_sides(spark, base_dir)
    parts = []
    for c in R.COMPARED_NUMERIC:
        s = V.first_differing_rows(left, right, R.KEY, c, True, R.TOLERANCE, 5, weight="weight")
        parts.append(
            s.select(
                F.lit(c).alias("column_name"),
                "rank",
                R.KEY,
                F.col("left_value").cast("double").alias("left_number"),
                F.col("right_value").cast("double").alias("right_number"),
                F.lit(None).cast("string").alias("left_text"),
                F.lit(None).cast("string").alias("right_text"),
            )
        )
    for c in R.COMPARED_TEXT:
        s = V.first_differing_rows(left, right, R.KEY, c, False, R.TOLERANCE, 5, weight="weight")
        parts.append(
            s.select(
                F.lit(c).alias("column_name"),
                "rank",
                R.KEY,
                F.lit(None).cast("double").alias("left_number"),
                F.lit(None).cast("double").alias("right_number"),
                F.col("left_value").cast("string").alias("left_text"),
                F.col("right_value").cast("string").alias("right_text"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def policy_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four measurable default data-quality policies per system, level error.

    completeness > 95, no nulls in the critical fields (customer_id, revenue),
    duplicates < 1% and cross-system revenue agreement with the baseline
    system > 98%. The records are read once, into row counts per system,
    customer and revenue; all four rules follow from those.
    """
    records = _records(spark, base_dir)
    cols = R.CRITICAL_COLUMNS
    counted = materialize(
        count_revenues(
            records,
            *[count_where(present(records, c)).alias(f"p{i}") for i, c in enumerate(cols)],
            sum((count_where(~present(records, c)) for c in R.NEVER_NULL), F.lit(0)).alias("nulls"),
        )
    )
    sums = [F.sum(c).alias(c) for c in [*(f"p{i}" for i in range(len(cols))), "nulls"]]
    base = counted.groupBy(R.SYSTEM).agg(F.sum("rows").alias("n"), *sums)
    dup_rows = (
        counted.groupBy(R.SYSTEM, R.KEY)
        .agg(F.sum("rows").alias("c"))
        .groupBy(R.SYSTEM)
        .agg(F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(0)).alias("dup"))
    )
    cross = agreement_with_baseline(counted, R.LEFT_SYSTEM, R.TOLERANCE)
    completeness = sum((pct(F.col(f"p{i}"), F.col("n")) for i in range(len(cols))), F.lit(0.0)) / F.lit(
        float(len(cols))
    )
    joined = base.join(dup_rows, R.SYSTEM, "left").join(cross, R.SYSTEM, "left")
    dup_pct = pct(F.coalesce(F.col("dup"), F.lit(0)), F.col("n"))
    rows = [
        [F.lit("completeness"), completeness, completeness > R.COMPLETENESS_ABOVE],
        [F.lit("critical_nulls"), F.col("nulls").cast("double"), F.col("nulls") == 0],
        [F.lit("duplicates"), dup_pct, dup_pct < R.DUPLICATES_BELOW],
        [F.lit("cross_system"), F.col("agreement"), F.col("agreement") > R.AGREEMENT_ABOVE],
    ]
    return joined.select(
        R.SYSTEM,
        V._stack(rows, ["rule", "value", "passed"]),
    ).select(R.SYSTEM, "rule", F.col("value").cast("double").alias("value"), "passed", F.lit(R.POLICY_LEVEL).alias("level"))


def count_revenues(records: DataFrame, *measures: Column) -> DataFrame:
    """Rows (and other measures) per system, customer and revenue (``rev``, NaN as null)."""
    revenue = clean(records, "revenue").alias("rev")
    return records.groupBy(R.SYSTEM, R.KEY, revenue).agg(F.count(F.lit(1)).alias("rows"), *measures)


def agreement_with_baseline(counted: DataFrame, baseline: int, tolerance: float) -> DataFrame:
    """Per system: percent of rows joined to the baseline system whose revenues agree.

    Takes what ``count_revenues`` gives. Joined rows are counted from per-key
    counts, agreeing pairs from per (key, revenue bucket) counts, so the
    many-to-many join is never built. Null for the baseline system itself and
    for an empty join.
    """
    ref = counted.where(F.col(R.SYSTEM) == baseline)
    others = counted.where(F.col(R.SYSTEM) != baseline)
    rk = ref.groupBy(R.KEY).agg(F.sum("rows").alias("rc")).withColumnRenamed(R.KEY, "_rk")
    lk = others.groupBy(R.SYSTEM, R.KEY).agg(F.sum("rows").alias("lc"))
    joined = (
        lk.join(rk, F.col(R.KEY).eqNullSafe(F.col("_rk")))
        .groupBy(R.SYSTEM)
        .agg(F.sum(F.col("lc") * F.col("rc")).alias("joined"))
    )
    width = tolerance if tolerance > 0 else 1.0
    lv = (
        others.where(F.col("rev").isNotNull())
        .select(R.SYSTEM, R.KEY, "rev", F.col("rows").alias("lc"))
        .withColumn("_b", V.bucket(F.col("rev"), width))
    )
    rv = (
        ref.where(F.col("rev").isNotNull())
        .select(
            F.col(R.KEY).alias("_rk"),
            F.col("rev").alias("_rrev"),
            F.col("rows").alias("rc"),
            F.explode(V.near_buckets(F.col("rev"), width)).alias("_rb"),
        )
    )
    agree = (
        lv.join(rv, F.col(R.KEY).eqNullSafe(F.col("_rk")) & (F.col("_b") == F.col("_rb")))
        .where((F.col("rev") == F.col("_rrev")) | (F.abs(F.col("rev") - F.col("_rrev")) <= F.lit(tolerance)))
        .groupBy(R.SYSTEM)
        .agg(F.sum(F.col("lc") * F.col("rc")).alias("agree"))
    )
    return joined.join(agree, R.SYSTEM, "left").select(
        R.SYSTEM,
        F.when(F.col("joined") > 0, pct(F.coalesce(F.col("agree"), F.lit(0)), F.col("joined"))).alias("agreement"),
    )
