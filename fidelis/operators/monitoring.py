"""Roll-ups over stored validation runs and trust scores.

Latest-row lookups use ``max_by`` over a (time, id) ordering struct, which
aggregates partially on the map side; top-k lists use ``orderBy().limit()``
(a distributed take-ordered) or a ``row_number`` filter that Spark plans as a
per-partition group limit. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fidelis.functions.measures import MICROS_PER_DAY, ts_lit, ts_micros, utc_date

TRUST_DIMENSION_COLUMNS = {
    "completeness": "completeness_score",
    "accuracy": "accuracy_score",
    "consistency": "consistency_score",
    "timeliness": "timeliness_score",
    "validity": "validity_score",
    "uniqueness": "uniqueness_score",
}


def latest_by(df: DataFrame, by: list[str], time_col: str, id_col: str, fields: list[str]) -> DataFrame:
    """Per group, the fields of the row with the latest (time, id)."""
    picked = F.max_by(F.struct(*fields), F.struct(F.col(time_col), F.col(id_col)))
    agg = df.groupBy(*by).agg(picked.alias("_latest")) if by else df.agg(picked.alias("_latest"))
    return agg.select(*by, *[F.col(f"_latest.{f}").alias(f) for f in fields])


def combine_scalars(parts: dict[str, DataFrame]) -> DataFrame:
    """Join several one-row, one-column aggregates into one row without a cross join.

    Each part holds one column ``v``; the parts are stacked with a label and
    pivoted back by a single aggregate.
    """
    stacked = None
    for name, df in parts.items():
        labelled = df.select(F.lit(name).alias("_k"), F.col("v").cast("double").alias("_v"))
        stacked = labelled if stacked is None else stacked.unionByName(labelled)
    return stacked.agg(*[F.max(F.when(F.col("_k") == n, F.col("_v"))).alias(n) for n in parts])


def in_window(time: Column, as_of: str, days: int) -> Column:
    lo = ts_lit(as_of) - F.make_dt_interval(F.lit(days))
    return (time >= lo) & (time <= ts_lit(as_of))


def readiness(score: Column) -> Column:
    return F.when(score >= 75, "ready").when(score >= 50, "review").otherwise("not_ready")


def top_k_global(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with their position 1..k."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)


def previous_in_order(
    df: DataFrame, by: list[str], time_col: str, id_col: str, fields: list[str]
) -> DataFrame:
    """Attach the previous row's ``fields`` (as ``prev_<f>``) in (time, id) order per group.

    A plain ``lag`` over ``partitionBy(by)`` would stream a hot group's whole
    history through one task. Here rows are first split by UTC day: ``lag``
    runs within (group, day), and the first row of each day takes the last row
    of the group's previous non-empty day, found by a window over one summary
    row per (group, day).
    """
    d = df.withColumn("_day", utc_date(F.col(time_col)))
    order = [F.col(time_col), F.col(id_col)]
    w = Window.partitionBy(*by, "_day").orderBy(*order)
    within = d.select(
        "*",
        *[F.lag(F.col(f)).over(w).alias(f"_in_{f}") for f in fields],
        F.row_number().over(w).alias("_pos"),
    )
    last = latest_by(d, by + ["_day"], time_col, id_col, fields)
    dw = Window.partitionBy(*by).orderBy("_day")
    prev_day = last.select(
        *by, "_day", *[F.lag(F.col(f)).over(dw).alias(f"_pd_{f}") for f in fields]
    )
    cond = None
    for c in by + ["_day"]:
        e = within[c].eqNullSafe(prev_day[c])
        cond = e if cond is None else cond & e
    joined = within.join(prev_day, cond, "left")
    return joined.select(
        *[within[c] for c in df.columns],
        *[
            F.when(F.col("_pos") == 1, F.col(f"_pd_{f}")).otherwise(F.col(f"_in_{f}")).alias(f"prev_{f}")
            for f in fields
        ],
    )


def trust_points(history: DataFrame, dimension: str) -> DataFrame:
    """Per source, the time-ordered series of the overall score or one dimension."""
    if dimension == "overall":
        value = F.col("overall_score")
    elif dimension in TRUST_DIMENSION_COLUMNS:
        value = F.col(TRUST_DIMENSION_COLUMNS[dimension])
    else:
        value = F.lit(0.0)
    items = history.select(
        "source_id",
        F.struct(F.col("calculated_at"), F.col("score_id"), value.cast("double").alias("score")).alias("p"),
    )
    grouped = items.groupBy("source_id").agg(F.array_sort(F.collect_list("p")).alias("ps"))
    return grouped.select(
        "source_id",
        F.transform(
            "ps", lambda p: F.struct(p["calculated_at"].alias("calculated_at"), p["score"].alias("score"))
        ).alias("points"),
    )


def trailing_average(history: DataFrame, as_of: str, days: int) -> DataFrame:
    lo = ts_micros(as_of) - days * MICROS_PER_DAY
    t = F.unix_micros(F.col("calculated_at"))
    inside = (t >= F.lit(lo)) & (t <= F.lit(ts_micros(as_of)))
    return history.groupBy("source_id").agg(
        F.count_if(inside).cast("long").alias("rows_in_window"),
        F.coalesce(F.avg(F.when(inside, F.col("overall_score"))), F.lit(0.0)).alias("average_score"),
    )


def dimension_regressions(history: DataFrame, days: int, min_drop: float) -> DataFrame:
    """Per source, dimensions whose latest value fell ``min_drop`` or more below their recent mean.

    The recent mean covers the source's rows in the ``days`` before its latest
    row (latest excluded). One partial aggregate finds each source's latest
    row, one equi-join on the source brings it to the history rows, and one
    aggregate averages the window; no per-source window over the history.
    """
    cols = list(TRUST_DIMENSION_COLUMNS.values())
    latest = latest_by(history, ["source_id"], "calculated_at", "score_id", ["score_id", "calculated_at", *cols])
    last = latest.select(
        F.col("source_id").alias("_src"),
        F.col("score_id").alias("latest_score_id"),
        F.col("calculated_at").alias("latest_at"),
        *[F.col(c).alias(f"_last_{c}") for c in cols],
    )
    t = F.unix_micros(F.col("calculated_at"))
    end = F.unix_micros(F.col("latest_at"))
    prior = (
        history.join(last, F.col("source_id") == F.col("_src"))
        .where((t >= end - F.lit(days * MICROS_PER_DAY)) & (F.col("score_id") != F.col("latest_score_id")) & (t <= end))
        .groupBy("_src", "latest_score_id", "latest_at")
        .agg(F.count(F.lit(1)).alias("prior_rows"), *[F.avg(c).alias(f"_avg_{c}") for c in cols])
    )
    j = last.join(prior, ["_src", "latest_score_id", "latest_at"])
    items = F.array(
        *[
            F.struct(
                F.lit(d).alias("dimension"),
                F.col(f"_last_{c}").alias("latest_score"),
                F.col(f"_avg_{c}").alias("recent_mean"),
            )
            for d, c in TRUST_DIMENSION_COLUMNS.items()
        ]
    )
    out = j.select(F.col("_src").alias("source_id"), "latest_score_id", "latest_at", "prior_rows", F.inline(items))
    drop = F.col("recent_mean") - F.col("latest_score")
    return out.where(drop >= F.lit(min_drop)).select(
        "source_id", "dimension", "latest_score_id", "latest_at", "latest_score",
        F.round("recent_mean", 2).alias("recent_mean"), F.round(drop, 2).alias("drop"),
        F.col("prior_rows").cast("long"),
    )
