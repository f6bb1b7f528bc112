"""Six-dimension trust scoring.

A dataset (or every group of it, given ``by`` columns) is scored on
completeness, accuracy, consistency, timeliness, validity and uniqueness, each
0-100, and the dimensions are weighed into an overall score and a trust level.

Plan shape: all row-level measures of all dimensions are folded into ONE
aggregate over the input (partial aggregation on the map side, so a hot group
costs no more than a cold one), uniqueness adds one two-level key aggregate,
and cross-system consistency adds one pre-aggregated join. The per-group
results are tiny and are joined back null-safely on the group columns.

Fallback values are part of the semantics: accuracy 75 without ranges,
consistency 80 without an eligible column, timeliness 70 without a time
column, validity 75 without rules, uniqueness 100 for an empty group.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fidelis.functions.measures import (
    age_days,
    clean,
    count_where,
    mean_of_present,
    pct,
    present,
    round2,
)

DIMENSIONS = ("completeness", "accuracy", "consistency", "timeliness", "validity", "uniqueness")

# Default dimension weights of the overall trust score.
DEFAULT_WEIGHTS = {
    "completeness": 0.20,
    "accuracy": 0.25,
    "consistency": 0.25,
    "timeliness": 0.15,
    "validity": 0.10,
    "uniqueness": 0.05,
}

# Trust levels by lower bound of the unrounded overall score, highest first.
TRUST_LEVELS = [(90.0, "verified"), (75.0, "high"), (60.0, "medium"), (40.0, "low")]
LOWEST_LEVEL = "untrusted"

# Scores used when a dimension has nothing to measure.
FALLBACK = {"accuracy": 75.0, "consistency": 80.0, "timeliness": 70.0, "validity": 75.0, "cross": 50.0}

# A dimension below this (unrounded) value is listed as an issue.
ISSUE_THRESHOLD = 70.0


@dataclass(frozen=True)
class RangeRule:
    column: str
    low: float
    high: float


@dataclass(frozen=True)
class AllowedValuesRule:
    column: str
    values: tuple


@dataclass(frozen=True)
class PatternRule:
    """Regex (Java syntax) that must match from the first character."""

    column: str
    pattern: str


@dataclass
class TrustConfig:
    critical_columns: list[str] | None = None
    value_ranges: dict[str, tuple[float, float]] | None = None
    consistency_columns: list[str] | None = None
    timestamp_column: str | None = None
    max_age_days: int = 7
    as_of: str | _dt.datetime | None = None
    business_rules: list = field(default_factory=list)
    key_columns: list[str] | None = None
    weights: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))


def validate_weights(weights: dict[str, float]) -> dict[str, float]:
    """Weights must name known dimensions and sum to 1 within 0.01."""
    unknown = set(weights) - set(DIMENSIONS)
    if unknown:
        raise ValueError(f"unknown trust dimensions: {sorted(unknown)}")
    if abs(sum(weights.values()) - 1.0) > 0.01:
        raise ValueError(f"trust weights must sum to 1.0, got {sum(weights.values()):.4f}")
    return {d: float(weights.get(d, 0.0)) for d in DIMENSIONS}


# ---------------------------------------------------------------------------
# Row-level measures, expressed as (aggregate columns, final expression).
# ---------------------------------------------------------------------------


class _Plan:
    """Collects named aggregate expressions shared by all dimensions."""

    def __init__(self) -> None:
        self.aggs: list[Column] = [F.count(F.lit(1)).alias("_n")]
        self._i = 0

    def add(self, expr: Column) -> Column:
        name = f"_m{self._i}"
        self._i += 1
        self.aggs.append(expr.alias(name))
        return F.col(name)


def _n() -> Column:
    return F.col("_n")


def completeness_measure(
    df: DataFrame, plan: _Plan, columns: list[str] | None, by: list[str] = ()
) -> Column:
    cols = [c for c in (columns or [c for c in df.columns if c not in by]) if c in df.columns]
    if not cols:
        return F.lit(0.0)
    shares = [pct(plan.add(count_where(present(df, c))), _n()) for c in cols]
    return F.when(_n() > 0, mean_of_present(shares, 0.0)).otherwise(F.lit(0.0))


def accuracy_measure(df: DataFrame, plan: _Plan, ranges: dict[str, tuple[float, float]] | None) -> Column:
    usable = [(c, lo, hi) for c, (lo, hi) in (ranges or {}).items() if c in df.columns]
    if not usable:
        return F.lit(FALLBACK["accuracy"])
    shares = [
        pct(plan.add(count_where(present(df, c) & F.col(c).between(F.lit(lo), F.lit(hi)))), _n())
        for c, lo, hi in usable
    ]
    return F.when(_n() > 0, mean_of_present(shares, FALLBACK["accuracy"])).otherwise(
        F.lit(FALLBACK["accuracy"])
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def consistency_measure(
    df: DataFrame, plan: _Plan, columns: list[str] | None, by: list[str] = ()
) -> Column:
    default = [c for c in numeric_columns(df) if c not in by]
    cols = [c for c in (columns if columns is not None else default) if c in df.columns]
    scores = []
    for c in cols:
        v = clean(df, c).cast("double")
        cnt = plan.add(F.count(v))
        mean = plan.add(F.avg(v))
        sd = plan.add(F.stddev_samp(v))
        eligible = (cnt >= 2) & mean.isNotNull() & (mean != 0)
        scores.append(
            F.when(eligible, F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(100.0) * F.abs(sd / mean)))
        )
    if not scores:
        return F.lit(FALLBACK["consistency"])
    return mean_of_present(scores, FALLBACK["consistency"])


def timeliness_measure(
    df: DataFrame, plan: _Plan, column: str | None, max_age: int, as_of
) -> Column:
    if not column or column not in df.columns or as_of is None:
        return F.lit(FALLBACK["timeliness"])
    age = age_days(F.col(column).cast("timestamp"), as_of)
    fresh = plan.add(count_where(age <= F.lit(max_age)))
    mean_age = plan.add(F.avg(age))
    score = pct(fresh, _n())
    excess = mean_age - F.lit(float(max_age))
    penalty = (
        F.lit(30.0)
        if max_age == 0
        else F.least(F.lit(30.0), F.lit(10.0) * excess / F.lit(float(max_age)))
    )
    score = F.when(mean_age > F.lit(float(max_age)), score - penalty).otherwise(score)
    score = F.least(F.lit(100.0), F.greatest(F.lit(0.0), score))
    return F.when(mean_age.isNull(), F.lit(0.0)).otherwise(score)


def rule_condition(df: DataFrame, rule) -> Column | None:
    """Pass condition of one business rule; None when the column is unknown."""
    if rule.column not in df.columns:
        return None
    c = F.col(rule.column)
    ok = present(df, rule.column)
    if isinstance(rule, RangeRule):
        return ok & c.between(F.lit(rule.low), F.lit(rule.high))
    if isinstance(rule, AllowedValuesRule):
        return ok & c.isin(list(rule.values))
    if isinstance(rule, PatternRule):
        return ok & c.cast("string").rlike("^(?:" + rule.pattern + ")")
    return None


def validity_measure(df: DataFrame, plan: _Plan, rules: list) -> Column:
    conds = [rule_condition(df, r) for r in rules]
    shares = [pct(plan.add(count_where(c)), _n()) for c in conds if c is not None]
    if not shares:
        return F.lit(FALLBACK["validity"])
    return F.when(_n() > 0, mean_of_present(shares, FALLBACK["validity"])).otherwise(
        F.lit(FALLBACK["validity"])
    )


def null_safe_join(left: DataFrame, right: DataFrame, by: list[str], how: str = "left") -> DataFrame:
    """Join two per-group results on the group columns, nulls equal."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = None
    for c in by:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in by])


def merge_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Columns of two one-row results side by side, without a join.

    Both rows are stacked as structs and folded back by one aggregate.
    """
    lt = left.select(F.struct(*left.columns)).schema[0].dataType
    rt = right.select(F.struct(*right.columns)).schema[0].dataType
    stacked = left.select(F.struct(*left.columns).alias("_l"), F.lit(None).cast(rt).alias("_r")).unionByName(
        right.select(F.lit(None).cast(lt).alias("_l"), F.struct(*right.columns).alias("_r"))
    )
    row = stacked.agg(F.first("_l", ignorenulls=True).alias("_l"), F.first("_r", ignorenulls=True).alias("_r"))
    return row.select("_l.*", "_r.*")


def duplicate_row_counts(df: DataFrame, by: list[str], keys: list[str]) -> DataFrame:
    """Per group: rows whose key occurs two or more times, and how many such keys.

    Two-level aggregation: (group, key) counts first, combined on the map side,
    so a placeholder key holding a third of all rows never lands whole in one
    task. Null keys group together, as equal.
    """
    if not keys:
        raise ValueError("key columns must not be empty")
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"unknown key columns: {missing}")
    # Group columns are constant within a group, so they add nothing to the key.
    per_key = df.groupBy(*by, *[k for k in keys if k not in by]).agg(F.count(F.lit(1)).alias("_cnt"))
    return (per_key.groupBy(*by) if by else per_key).agg(
        F.coalesce(F.sum(F.when(F.col("_cnt") > 1, F.col("_cnt"))), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count_if(F.col("_cnt") > 1).cast("long").alias("duplicated_keys"),
    )


def group_measures(
    df: DataFrame, by: list[str], config: TrustConfig, dimensions: tuple = DIMENSIONS
) -> DataFrame:
    """Unrounded dimensions per group: one fused aggregate plus, for uniqueness, the key aggregate.

    Only the requested ``dimensions`` are measured; result columns are the
    group columns, ``row_count`` and one column per requested dimension.
    """
    plan = _Plan()
    exprs = {}
    if "completeness" in dimensions:
        exprs["completeness"] = completeness_measure(df, plan, config.critical_columns, by)
    if "accuracy" in dimensions:
        exprs["accuracy"] = accuracy_measure(df, plan, config.value_ranges)
    if "consistency" in dimensions:
        exprs["consistency"] = consistency_measure(df, plan, config.consistency_columns, by)
    if "timeliness" in dimensions:
        exprs["timeliness"] = timeliness_measure(
            df, plan, config.timestamp_column, config.max_age_days, config.as_of
        )
    if "validity" in dimensions:
        exprs["validity"] = validity_measure(df, plan, config.business_rules)
    base = df.groupBy(*by).agg(*plan.aggs) if by else df.agg(*plan.aggs)
    base = base.select(*by, F.col("_n").alias("row_count"), *[e.alias(d) for d, e in exprs.items()])
    if "uniqueness" not in dimensions:
        return base
    keys = config.key_columns or df.columns
    dup = duplicate_row_counts(df, by, keys)
    joined = null_safe_join(base, dup, by) if by else merge_one_row(base, dup)
    uniqueness = F.when(
        F.col("row_count") > 0,
        F.lit(100.0) * (F.lit(1.0) - F.coalesce(F.col("duplicate_rows"), F.lit(0)) / F.col("row_count")),
    ).otherwise(F.lit(100.0))
    return joined.select(
        *base.columns,
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
        uniqueness.alias("uniqueness"),
    )


def trust_level(score: Column) -> Column:
    expr = None
    for bound, level in TRUST_LEVELS:
        expr = F.when(score >= bound, level) if expr is None else expr.when(score >= bound, level)
    return expr.otherwise(LOWEST_LEVEL)


def overall_score(weights: dict[str, float]) -> Column:
    w = validate_weights(weights)
    total = F.lit(0.0)
    for d in DIMENSIONS:
        total = total + F.col(d) * F.lit(w[d])
    return total


def trust_issues() -> Column:
    """One message per dimension below the issue threshold, in dimension order."""
    items = F.array(*[F.struct(F.lit(d).alias("d"), F.col(d).alias("s")) for d in DIMENSIONS])
    low = F.filter(items, lambda x: x["s"] < F.lit(ISSUE_THRESHOLD))
    return F.transform(
        low,
        lambda x: F.format_string(
            "Low %s score: %.1f%%", x["d"], F.round(x["s"], 1)
        ),
    )


def accuracy_from_checks(checks: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy per group from validation results: 100 * passed checks / checks.

    ``checks`` holds the group columns and a boolean ``passed`` per check.
    """
    agg = checks.groupBy(*by).agg(
        F.count_if(F.col("passed")).alias("_passed"), F.count(F.lit(1)).alias("_total")
    )
    return agg.select(*by, F.coalesce(pct(F.col("_passed"), F.col("_total")), F.lit(0.0)).alias("accuracy"))


def trust_score(
    df: DataFrame, by: list[str], config: TrustConfig, checks: DataFrame | None = None
) -> DataFrame:
    """Full trust score per group: six rounded dimensions, overall, level and issues.

    With ``checks`` (validation results per group), accuracy is the share of
    passed checks instead of the range measure.
    """
    weights = validate_weights(config.weights)
    m = group_measures(df, by, config).drop("duplicate_rows")
    if checks is not None:
        acc = accuracy_from_checks(checks, by).withColumnRenamed("accuracy", "_checked")
        m = (null_safe_join(m, acc, by) if by else merge_one_row(m, acc)).withColumn(
            "accuracy", F.coalesce(F.col("_checked"), F.col("accuracy"))
        ).drop("_checked")
    overall = overall_score(weights)
    return m.select(
        *by,
        "row_count",
        *[round2(F.col(d)).alias(d) for d in DIMENSIONS],
        round2(overall).alias("overall_score"),
        trust_level(overall).alias("trust_level"),
        trust_issues().alias("issues"),
    )


def cross_consistency(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: list[str],
    weight: str | None = None,
) -> DataFrame:
    """Mean exact-match percentage of ``columns`` over the inner join on ``key``.

    Null keys match each other and repeated keys multiply, yet the join is never
    materialised: both sides are first reduced to (key, value) counts, so the
    number of matching pairs is a sum of count products. A key repeated
    millions of times costs one row per distinct value.

    With ``weight``, each input row stands for that many identical rows.

    Returns one row: joined_rows, consistency (unrounded; 50 for an empty join).
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    lk = left.groupBy(key).agg(rows.alias("lc"))
    rk = right.groupBy(key).agg(rows.alias("rc"))
    parts = [
        lk.join(rk, lk[key].eqNullSafe(rk[key])).agg(
            F.lit("joined_rows").alias("m"), F.sum(F.col("lc") * F.col("rc")).alias("v")
        )
    ]
    for i, c in enumerate(columns):
        lv = left.where(present(left, c)).groupBy(key, c).agg(rows.alias("lc"))
        rv = right.where(present(right, c)).groupBy(key, c).agg(rows.alias("rc"))
        parts.append(
            lv.join(rv, lv[key].eqNullSafe(rv[key]) & (lv[c] == rv[c])).agg(
                F.lit(f"match{i}").alias("m"), F.sum(F.col("lc") * F.col("rc")).alias("v")
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    names = ["joined_rows"] + [f"match{i}" for i in range(len(columns))]
    row = stacked.agg(
        *[F.coalesce(F.max(F.when(F.col("m") == n, F.col("v"))), F.lit(0)).cast("long").alias(n) for n in names]
    )
    shares = [pct(F.col(f"match{i}"), F.col("joined_rows")) for i in range(len(columns))]
    score = F.when(F.col("joined_rows") > 0, mean_of_present(shares, FALLBACK["cross"])).otherwise(
        F.lit(FALLBACK["cross"])
    )
    return row.select("joined_rows", score.alias("consistency"))
