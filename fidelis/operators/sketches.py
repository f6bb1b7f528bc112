"""Monitoring from mergeable sketches, which are stored once and never need the records again.

Quantile sketches per system, day and column judge each day's values against the
days before it. Theta sketches per system tell how many customers two systems share.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.functions.joins import small
from fidelis.functions.measures import present, utc_date
from fidelis.session import materialize

# Size of the quantile sketches: ranks are off by less than 0.2 % of all values, and exact for a few thousand.
QUANTILE_K = 1600
# Entries of the theta sketches, as a power of two: counts are off by 0.4 % on average.
THETA_SIZE = 16
BASELINE_DAYS = 30
FENCE = 3.0  # interquartile ranges beyond the quartiles
UNIT = ["source_id", "day", "column_name"]


def _present_values(records: DataFrame, columns: list[str]) -> Column:
    """One entry per checked column with a value: its name and the value as a double."""
    items = [F.when(present(records, c), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))) for c in columns]
    return F.array_compact(F.array(*items))


def daily_sketches(records: DataFrame, columns: list[str], time: str = "extracted_at") -> DataFrame:
    """A quantile sketch and the number of present values per system, UTC day and column."""
    values = records.select("source_id", utc_date(F.col(time)).alias("day"), F.inline(_present_values(records, columns)))
    return values.groupBy(*UNIT).agg(F.kll_sketch_agg_double("value", QUANTILE_K).alias("sketch"), F.count("value").alias("day_values"))


def baselines(sketches: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Quartiles of the 30 days before each of ``days`` (default: all days with a sketch), from stored sketches alone."""
    judged = (sketches if days is None else days).select(*UNIT, "day_values")
    later = F.explode(F.sequence(F.lit(1), F.lit(BASELINE_DAYS)))
    before = sketches.select("source_id", "column_name", "sketch", F.col("day").alias("_day"), later.alias("_later"))
    before = before.select("source_id", F.date_add("_day", F.col("_later")).alias("day"), "column_name", "sketch")
    merged = before.join(judged.select(*UNIT), UNIT, "left_semi").groupBy(*UNIT).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = merged.select(
        *UNIT, F.kll_sketch_get_n_double("sketch").alias("baseline_values"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.25)).alias("q1"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.75)).alias("q3"),
    )
    return judged.join(quartiles, UNIT, "left").fillna(0, ["baseline_values"])


def outlying_records(records: DataFrame, bounds: DataFrame, columns: list[str], time: str = "extracted_at") -> DataFrame:
    """The records with a value beyond the fences of its system, day and column, once per such column."""
    spread = F.lit(FENCE) * (F.col("q3") - F.col("q1"))
    fences = bounds.where("q1 IS NOT NULL").groupBy("source_id", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("q1", "q3", (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))))).alias("_fences")
    )
    fences = small(materialize(fences.withColumnsRenamed({"source_id": "_source", "day": "_of"})))
    day = utc_date(F.col(time))
    joined = records.withColumn("day", day).join(fences, (F.col("source_id") == F.col("_source")) & (F.col("day") == F.col("_of")))
    beyond = F.filter(
        _present_values(records, columns),
        lambda v: (v["value"] < F.col("_fences")[v["column_name"]]["low"]) | (v["value"] > F.col("_fences")[v["column_name"]]["high"]),
    )
    found = joined.select(*records.columns, "day", "_fences", F.inline(beyond))
    limits = F.col("_fences")[F.col("column_name")]
    return found.select(*records.columns, "day", "column_name", "value", limits["low"].alias("low"), limits["high"].alias("high"))


def judge_days(bounds: DataFrame, outlying: DataFrame) -> DataFrame:
    """Each system, day and column with its baseline and its number of outlying values."""
    counts = outlying.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("outliers"))
    return bounds.join(counts, UNIT, "left").select(
        *UNIT, "day_values", "baseline_values", "q1", "q3", F.when(F.col("q1").isNotNull(), F.coalesce("outliers", F.lit(0))).alias("outliers")
    )


def shared_keys(records: DataFrame, group: str, key: str) -> DataFrame:
    """Estimated number of different keys in each group, and in both of every pair of groups, from one scan.

    The result has a row for each pair of groups. Nothing but one sketch of half a megabyte at most
    per group is compared, so the cost of a pair does not grow with the records.
    """
    sketches = materialize(records.groupBy(group).agg(F.theta_sketch_agg(key, THETA_SIZE).alias("sketch")))
    # Every block of groups meets every other one in a task, so there are about as many tasks as cores.
    blocks = isqrt(records.sparkSession.sparkContext.defaultParallelism) + 1
    sketches = sketches.coalesce(blocks).withColumn("keys", F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)))
    first = sketches.select(F.col(group).alias("a"), F.col("sketch").alias("sketch_a"), F.col("keys").alias("keys_a"))
    second = sketches.select(F.col(group).alias("b"), F.col("sketch").alias("sketch_b"), F.col("keys").alias("keys_b"))
    both = F.coalesce(F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")), F.lit(0))
    return first.join(second, F.col("a") < F.col("b")).select("a", "b", "keys_a", "keys_b", both.alias("shared_keys"))
