"""Column expressions and joins that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.session import materialize

SPACE_RUN = r"[\x20\x09-\x0D]+"
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` needs it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def small(stored: DataFrame) -> DataFrame:
    """A stored table, marked to be sent to all tasks if its count is small."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def join_by_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Add a table with one row per ``source`` to ``rows`` (null matches null).

    The table is stored first and sent to all tasks only if it is small by
    count, so large texts are not shuffled; beyond that it is a plain join.
    """
    few = small(materialize(per_source.withColumnRenamed("source", "_source")))
    return rows.join(few, rows["source"].eqNullSafe(few["_source"]), "left").drop("_source")
