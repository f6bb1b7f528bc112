"""Trust scoring jobs over the customer records of every system.

Each job takes the Spark session and the folder holding the tables, and
returns a lazy DataFrame. Scoring is grouped by system, so one job scores all
systems in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.functions.measures import round2, ts_lit, utc_date
from fidelis.operators import trust as T
from fidelis.operators.monitoring import latest_by
from fidelis.plans import customer_rules as R
from fidelis.session import history_dir, run_name
from fidelis.sources.tables import append_history, read_table, run_partition


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_records")


def trust_history_rows(
    scores: DataFrame, calculated_at: str, weights: dict[str, float], noted: tuple[str, ...] = ()
) -> DataFrame:
    """Trust scores laid out as trust history rows: six dimension columns, issues, metadata, time.

    The columns ``noted`` go into the metadata.
    """
    meta = F.to_json(
        F.struct(
            F.col("row_count").alias("row_count"),
            F.create_map(*[x for d, w in weights.items() for x in (F.lit(d), F.lit(w))]).alias("weights"),
            *noted,
        )
    )
    return scores.select(
        "source_id",
        "overall_score",
        "trust_level",
        *[F.col(d).alias(f"{d}_score") for d in T.DIMENSIONS],
        "issues",
        meta.alias("metadata"),
        ts_lit(calculated_at).alias("calculated_at"),
        "row_count",
    )


def score_source_trust(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six dimensions, weighted overall score and trust level per system.

    The scores are appended to the trust history (one row per system, run
    time as partition), once per run, and returned from the stored rows.
    """
    cfg = R.trust_config()
    scores = T.trust_score(_records(spark, base_dir), [R.SYSTEM], cfg)
    history = trust_history_rows(scores, R.AS_OF, T.validate_weights(cfg.weights))
    run = run_name(spark, base_dir, ["customer_records"], R.AS_OF, cfg)
    stored = append_history(history, history_dir(spark, "trust_history"), run, run_partition(R.AS_OF))
    return stored.select(
        "source_id",
        F.col("row_count").cast("long").alias("row_count"),
        *[F.col(f"{d}_score").alias(d) for d in T.DIMENSIONS],
        "overall_score",
        "trust_level",
    )


def _one_dimension(spark, base_dir, dimension: str, config: T.TrustConfig) -> DataFrame:
    m = T.group_measures(_records(spark, base_dir), [R.SYSTEM], config, (dimension,))
    return m.select("source_id", round2(F.col(dimension)).alias(dimension))


def score_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean present percentage over the critical columns, per system."""
    return _one_dimension(spark, base_dir, "completeness", R.trust_config())


def score_accuracy_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean in-range percentage (missing values fail), per system."""
    return _one_dimension(spark, base_dir, "accuracy", R.trust_config())


def score_consistency_internal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative spread of revenue and order count, per system."""
    return _one_dimension(spark, base_dir, "consistency", R.trust_config())


def score_timeliness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freshness of the last purchase date against a 90-day limit, per system."""
    return _one_dimension(spark, base_dir, "timeliness", R.trust_config())


def score_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pass rate of range, allowed-value and pattern rules, per system."""
    cfg = R.trust_config()
    cfg.business_rules = R.validity_rules()
    return _one_dimension(spark, base_dir, "validity", cfg)


def score_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rows without an exact whole-row repeat, per system."""
    cfg = R.trust_config()
    cfg.key_columns = None
    m = T.group_measures(_records(spark, base_dir), [R.SYSTEM], cfg, ("uniqueness",))
    return m.select("source_id", "duplicate_rows", round2(F.col("uniqueness")).alias("uniqueness"))


def score_consistency_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-match consistency of shared columns between two systems' customers."""
    from fidelis.plans.validation_jobs import compared_sides

    left, right = compared_sides(spark, base_dir)
    out = T.cross_consistency(left, right, R.KEY, R.COMPARED_NUMERIC + R.COMPARED_TEXT, weight="weight")
    return out.select(
        F.lit(R.LEFT_SYSTEM).cast("long").alias("left_source_id"),
        F.lit(R.RIGHT_SYSTEM).cast("long").alias("right_source_id"),
        "joined_rows",
        round2(F.col("consistency")).alias("consistency"),
    )


# Custom weight profile of the reweighted score; omitted dimensions weigh 0.
REWEIGHT_PROFILE = {"completeness": 0.4, "accuracy": 0.3, "timeliness": 0.3}


def reweighted_trust_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall score and level per system under a custom weight profile."""
    weights = T.validate_weights(REWEIGHT_PROFILE)
    used = tuple(d for d in T.DIMENSIONS if weights[d] > 0)
    m = T.group_measures(_records(spark, base_dir), [R.SYSTEM], R.trust_config(), used)
    total = F.lit(0.0)
    for d in used:
        total = total + F.col(d) * F.lit(weights[d])
    return m.select("source_id", round2(total).alias("overall_score"), T.trust_level(total).alias("trust_level"))


def grouped_trust_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness, accuracy and uniqueness for every (system, change day) in one job."""
    records = _records(spark, base_dir).withColumn("day", utc_date(F.col("updated_at")))
    m = T.group_measures(records, [R.SYSTEM, "day"], R.trust_config(), ("completeness", "accuracy", "uniqueness"))
    return m.select(
        "source_id",
        "day",
        F.col("row_count").cast("long").alias("rows"),
        round2(F.col("completeness")).alias("completeness"),
        round2(F.col("accuracy")).alias("accuracy"),
        round2(F.col("uniqueness")).alias("uniqueness"),
    )


def resolve_customer_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per customer: every field from the most trusted system that has it, and which fields disagree.

    All of it is one aggregate per customer, so a customer with a third of all
    records is combined before the shuffle like any other.
    """
    score = F.when(~F.isnan("overall_score"), F.col("overall_score") + 0.0)
    trust = latest_by(
        read_table(spark, base_dir, "trust_history").withColumn("trust", score), ["source_id"], "calculated_at", "score_id", ["trust"]
    )
    records = _records(spark, base_dir).filter("customer_id IS NOT NULL").join(trust, "source_id", "left")
    found = {
        "revenue": ~F.isnan("revenue"), "order_count": F.lit(True), "customer_segment": F.length(F.trim("customer_segment")) > 0,
        "last_purchase_date": F.lit(True), "country_code": F.length(F.trim("country_code")) > 0, "email": F.length(F.trim("email")) > 0,
    }
    values = {c: F.when(has, F.col(c)) for c, has in found.items()}
    # Nulls are the smallest, so systems without a score come last.
    preferred = [F.col("trust"), -F.col("source_id"), F.col("updated_at")]
    best = [F.max(F.when(v.isNotNull(), F.struct(*preferred, v.alias("value")))).getField("value").alias(c) for c, v in values.items()]
    differ = [F.when(F.min(v) != F.max(v), F.lit(c)) for c, v in sorted(values.items())]
    return records.groupBy("customer_id").agg(
        *best, F.count_distinct("source_id").alias("systems"), F.array_compact(F.array(*differ)).alias("conflicting_fields")
    )
