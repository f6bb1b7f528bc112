"""Row-level measures shared by validation and trust scoring.

Every helper returns a Column expression that stays inside whole-stage
codegen. The null rules follow the product's semantics:

* a value is *present* unless it is null or NaN (NaN is only possible in
  floating columns); empty or blank text is present;
* validation range checks let missing values pass, trust accuracy and validity
  rules let them fail;
* times are UTC, computed from epoch microseconds so the session time zone
  never changes a result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def present(df: DataFrame, name: str) -> Column:
    """True when the value is neither null nor NaN."""
    c = F.col(name)
    if is_floating(df, name):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def clean(df: DataFrame, name: str) -> Column:
    """The value with NaN turned into null, so aggregates skip it."""
    c = F.col(name)
    if is_floating(df, name):
        return F.when(~F.isnan(c), c)
    return c


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double; null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def mean_of_present(cols: list[Column], default: float) -> Column:
    """Mean of the non-null columns of the list; ``default`` when all are null."""
    arr = F.filter(F.array(*[c.cast("double") for c in cols]), lambda x: x.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr)).otherwise(F.lit(default))


def round2(c: Column) -> Column:
    return F.round(c, 2)


def ts_micros(value: str | _dt.datetime) -> int:
    """Epoch microseconds of an ISO time (UTC when no zone is given)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value: str | _dt.datetime) -> Column:
    """A timestamp literal, exact to the microsecond and zone-independent."""
    return F.timestamp_micros(F.lit(ts_micros(value)))


def utc_date(c: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def age_days(c: Column, as_of: str | _dt.datetime) -> Column:
    """Whole days elapsed from ``c`` to ``as_of``, floored; negative in the future."""
    return F.floor((F.lit(ts_micros(as_of)) - F.unix_micros(c)) / F.lit(MICROS_PER_DAY))
