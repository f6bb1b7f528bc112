"""Joins of time intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.functions.measures import MICROS_PER_DAY

TILE = 30 * MICROS_PER_DAY


def _tile(time: Column) -> Column:
    return F.floor(time / TILE)


def overlaps(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every overlap of an interval of ``left`` with one of ``right`` that has the same ``key``, once.

    Both have ``begin`` and ``end`` in microseconds, the end excluded. Intervals are dealt over tiles of thirty
    days and meet only where both are present, so a key with a long history is spread over tasks; an overlap of
    many tiles counts in its first one. Returns the columns of both, with the overlap as ``begin`` and ``end``.
    """

    def tiled(rows: DataFrame) -> DataFrame:
        return rows.where("begin < end").withColumn("_tile", F.explode(F.sequence(_tile(F.col("begin")), _tile(F.col("end") - 1))))

    other = tiled(right).withColumnsRenamed({"begin": "_begin", "end": "_end"})
    begin, end = F.greatest("begin", "_begin"), F.least("end", "_end")
    met = tiled(left).join(other, [key, "_tile"]).where((begin < end) & (F.col("_tile") == _tile(begin)))
    return met.withColumns({"begin": begin, "end": end}).drop("_begin", "_end", "_tile")
