"""Differences between two snapshots of a table.

Both snapshots are first reduced to hashes of ranges: rows fall into ranges by the
hash of their key, and each range has the sum of its rows' hashes. Only rows of
ranges that differ are compared, so two snapshots with few changes exchange few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.functions.joins import small
from fidelis.session import materialize

RANGES = 1 << 16


def range_hashes(rows: DataFrame, key: str) -> DataFrame:
    """Per range of key hashes: number of rows and two sums over hashes of whole rows.

    The sums do not depend on the order of rows and count repeated ones. They can be stored with a snapshot.
    """
    marked = [F.struct(F.col(c).isNull(), F.col(c)) for c in rows.columns]  # null differs from a missing neighbour
    row = F.xxhash64(*marked)
    return rows.groupBy(F.pmod(F.xxhash64(key), F.lit(RANGES)).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(38,0)")).alias("first"),
        F.sum(F.xxhash64(F.lit(1), *marked).cast("decimal(38,0)")).alias("second"),
    )


def row_differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that the two snapshots do not hold equally often, with ``copies_before`` and ``copies_after``.

    Columns are those of ``before``; nulls are equal, text compares exactly and lists in order.
    """
    after = after.select(*before.columns)
    old, new = range_hashes(before, key), range_hashes(after, key)
    same = old.join(new, old.columns, "left_semi").select("range")
    every = old.select("range").union(new.select("range")).distinct()
    differing = small(materialize(every.join(same, "range", "left_anti").withColumnRenamed("range", "_range")))

    def candidates(rows: DataFrame, is_after: int) -> DataFrame:
        in_range = rows.join(differing, F.pmod(F.xxhash64(key), F.lit(RANGES)) == F.col("_range"), "left_semi")
        return in_range.withColumn("_after", F.lit(is_after))

    both = candidates(before, 0).union(candidates(after, 1))
    counts = both.groupBy(*before.columns).agg(F.count_if(F.col("_after") == 0).alias("copies_before"), F.sum("_after").alias("copies_after"))
    return counts.where("copies_before <> copies_after")


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per key that differs: added, removed or changed, and the sorted names of the columns that changed.

    ``key`` is unique in each snapshot.
    """
    fields = sorted(c for c in before.columns if c != key)
    rows = row_differences(before, after, key)
    sides = rows.groupBy(key).agg(
        F.max(F.when(F.col("copies_before") > 0, F.struct(*fields))).alias("old"),
        F.max(F.when(F.col("copies_after") > 0, F.struct(*fields))).alias("new"),
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in fields]))
    none = F.array().cast("array<string>")
    return sides.select(key, change.alias("change"), F.when(change == "changed", differing).otherwise(none).alias("changed_fields"))
