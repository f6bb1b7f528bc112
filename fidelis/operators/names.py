"""Nearest known names for names that a catalog does not have.

Two names within two single-character edits of each other become equal once at
most two characters are left out of each. All such remainders are hashed and
joined, so only names that nearly agree are compared by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.functions.text import name_key

MOST_EDITS = 2
# Remainders come from so many first characters; of longer names, those that begin alike are compared too.
INDEXED_CHARACTERS = 32


def _without(text: Column, position: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), position - 1), F.substring(text, position + 1, F.length(text)))


def _remainders(name: Column) -> Column:
    """Hashes of the name's beginning with up to two characters left out, each once."""
    start = F.substring(name, 1, INDEXED_CHARACTERS)

    def places(text: Column, first: Column) -> Column:
        return F.when(first <= F.length(text), F.sequence(first, F.length(text))).otherwise(F.array().cast("array<int>"))

    def shorter(i: Column) -> Column:
        once = _without(start, i)
        return F.concat(F.array(F.xxhash64(once)), F.transform(places(once, i), lambda j: F.xxhash64(_without(once, j))))

    return F.array_distinct(F.concat(F.array(F.xxhash64(start)), F.flatten(F.transform(places(start, F.lit(1)), shorter))))


def nearest_names(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Each ``name`` of ``unknown`` with the known names at the smallest distance, if that is two edits at most.

    Case and underscores do not count. Names without a near one get a null
    ``distance`` and no ``suggestions``; null names are left out.
    """
    asked = unknown.where("name IS NOT NULL").select("name", name_key(F.col("name")).alias("key")).distinct()
    names = known.where("name IS NOT NULL").groupBy(name_key(F.col("name")).alias("known_key")).agg(F.array_sort(F.collect_set("name")).alias("names"))
    keys, known_keys = asked.select("key").distinct(), names.select("known_key")

    equal = keys.join(known_keys, F.col("key") == F.col("known_key")).withColumn("distance", F.lit(0))
    others = keys.join(known_keys, F.col("key") == F.col("known_key"), "left_anti")
    # A few names make many remainders, so they are spread over all cores first.
    tasks = 2 * unknown.sparkSession.sparkContext.defaultParallelism
    left = others.repartition(tasks, "key").select("key", F.explode(_remainders(F.col("key"))).alias("remainder"))
    right = known_keys.repartition(tasks, "known_key").select("known_key", F.explode(_remainders(F.col("known_key"))).alias("remainder"))
    # Hundreds of times as many rows as names: too many to send to every task.
    pairs = left.join(right.hint("merge"), "remainder").where(F.abs(F.length("key") - F.length("known_key")) <= MOST_EDITS).select("key", "known_key").distinct()
    # The distance is -1 beyond the limit.
    close = pairs.withColumn("distance", F.levenshtein("key", "known_key", MOST_EDITS)).where("distance >= 0")

    found = equal.unionByName(close).join(names, "known_key").groupBy("key", "distance").agg(F.array_sort(F.flatten(F.collect_list("names"))).alias("names"))
    nearest = found.groupBy("key").agg(F.min_by(F.struct("distance", "names"), "distance").alias("nearest"))
    return asked.join(nearest, "key", "left").select(
        "name", F.col("nearest.distance").alias("distance"), F.coalesce("nearest.names", F.array().cast("array<string>")).alias("suggestions")
    )
