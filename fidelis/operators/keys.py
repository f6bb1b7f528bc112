"""Which columns identify a record.

A level-wise search over sets of columns: single columns first, then pairs, then
triples. A set that holds a smaller key is never tried, and two records that agree in
a set rule it out. A small part of the records rules out most sets; only the rest are
tried on all records.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.functions.joins import small
from fidelis.session import materialize

FIRST_LOOK = 64  # one in so many records is tried first


def _agreeing(records: DataFrame, open_sets: DataFrame, group: str, sets: list[tuple[str, ...]]) -> DataFrame:
    """Group and number of each open set in which two records agree."""

    def hashes(columns: tuple[str, ...]) -> Column:
        return F.struct(F.xxhash64(*[f"_a_{c}" for c in columns]), F.xxhash64(*[f"_b_{c}" for c in columns]))

    tried = F.array_compact(F.array(*[
        F.when(F.array_contains("open", F.lit(i)), F.struct(F.lit(i).alias("set"), hashes(columns).alias("values")))
        for i, columns in enumerate(sets)
    ]))
    each = records.join(small(open_sets), group).select(group, F.inline(tried))
    return each.groupBy(group, "set", "values").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(group, "set").distinct()


def minimal_keys(records: DataFrame, group: str, columns: list[str], most: int = 3) -> DataFrame:
    """Minimal keys of up to ``most`` columns for each group: group, key_columns (sorted), records.

    Rows equal in all ``columns`` are one record. Nulls equal each other, NaNs too, and 0.0 equals -0.0.
    Values are compared by two 64-bit hashes.
    """
    columns = sorted(columns)
    distinct = records.select(group, *columns).distinct()
    # Null is hashed as a value of its own.
    hashed = [F.xxhash64(F.lit(seed), F.col(c).isNull(), F.col(c)).alias(f"_{name}_{c}") for seed, name in enumerate("ab") for c in columns]
    hashed_rows = materialize(distinct.select(group, *hashed))
    groups = materialize(hashed_rows.groupBy(group).agg(F.count(F.lit(1)).alias("records")))
    looked_at = hashed_rows.where(F.pmod(F.xxhash64(*[f"_a_{c}" for c in columns]), F.lit(FIRST_LOOK)) == 0)

    found = groups.select(group, F.array().cast("array<array<string>>").alias("keys"))
    for size in range(1, most + 1):
        sets = list(combinations(columns, size))
        names = F.array(*[F.array(*map(F.lit, s)) for s in sets])
        numbered = F.sequence(F.lit(0), F.lit(len(sets) - 1))
        without_key = F.filter(numbered, lambda i: ~F.exists("keys", lambda k: F.size(F.array_except(k, F.get(names, i))) == 0))
        open_sets = materialize(found.select(group, without_key.alias("open")))
        for rows in (looked_at, hashed_rows):
            ruled_out = _agreeing(rows, open_sets, group, sets).groupBy(group).agg(F.collect_list("set").alias("_out"))
            left = F.array_except("open", F.coalesce("_out", F.array().cast("array<int>")))
            open_sets = materialize(open_sets.join(ruled_out, group, "left").select(group, left.alias("open")))
        new = F.transform("open", lambda i: F.get(names, i))
        found = materialize(found.join(open_sets, group).select(group, F.concat("keys", new).alias("keys")))
    return found.join(groups, group).select(group, F.explode("keys").alias("key_columns"), "records")
