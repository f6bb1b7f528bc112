"""Mix the sources of a corpus to target weights, by words.

Each source gets a budget of words. Its documents are taken in a random order
that depends only on their content, in whole passes while the budget lasts,
and the last pass stops exactly at the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fidelis.llm.columns import join_by_source, words
from fidelis.session import materialize
from fidelis.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
SEED = 17
# Random keys fall into this many equal ranges; sums per range locate the cut,
# so only one range of a source is ever sorted.
RANGE_BITS = 12


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source, from one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh as ``weights``, repeating,
    and share the words of all sources. No source gives more than
    ``most_passes`` times its size; what that leaves over goes to the others
    by weight, again until nobody is above. This is one common level of words
    per weight, found by filling sources in the order in which they fill up.
    Only one row per source passes through the ordering windows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place)).withColumn(
        "cap", F.col("source_size") * F.lit(float(most_passes))
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everyone) - filled) / open_weight).withColumn(
        "place", F.row_number().over(by_level)
    )
    stays_open = F.col("cap") / F.col("weight") > F.col("level")
    common = F.min(F.when(stays_open, F.struct("place", "level"))).over(everyone)["level"]
    return levels.select(
        "source", "source_size", F.coalesce(F.least("cap", common * F.col("weight")), F.col("cap")).alias("target")
    )


def source_cuts(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Where each source's last pass stops.

    ``sizes`` has ``source``, ``mix_key`` (random, ordering the documents) and
    ``size``. Returns per source ``source_size``, ``target``, the number of
    whole ``passes``, and for the last pass the ``cut_key`` with the words
    ``cut_words`` still taken from the document at it.
    """
    spread = F.shiftright(F.col("mix_key"), 63 - RANGE_BITS)
    ranges = materialize(sizes.filter("size > 0").groupBy("source", spread.alias("range")).agg(F.sum("size").alias("words")))
    totals = sizes.select("source").distinct().join(
        ranges.groupBy(F.col("source").alias("_source")).agg(F.sum("words").alias("words")),
        F.col("source").eqNullSafe(F.col("_source")),
        "left",
    )
    targets = source_targets(totals.select("source", F.coalesce("words", F.lit(0)).alias("source_size")), weights, most_passes)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = materialize(
        targets.withColumn("passes", passes).withColumn("rest", budget - F.col("passes") * F.col("source_size"))
    )

    def crossing(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source at which the running sum of words reaches the rest of its budget."""
        before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        run = rows.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        return run.filter("before < rest AND rest <= before + words").withColumn("rest", F.col("rest") - F.col("before"))

    rests = targets.filter("rest > 0").select("source", "rest")
    in_range = crossing(join_by_source(ranges, rests).filter("rest IS NOT NULL"), "range")
    cut_ranges = in_range.select("source", F.col("range").alias("cut_range"), "rest")
    near = join_by_source(sizes.filter("size > 0"), cut_ranges).filter(spread == F.col("cut_range"))
    at_key = near.groupBy("source", "mix_key", "rest").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    cuts = crossing(at_key, "mix_key").select(
        F.col("source").alias("_source"),
        F.col("mix_key").alias("cut_key"),
        # Rows with one key are repeats of one row and share what is left.
        F.floor(F.col("rest") / F.col("rows")).alias("cut_words"),
    )
    return targets.drop("rest").join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_key(seed: int = SEED) -> Column:
    """The random place of a document in its source's order, from 0 to 2**63; the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1)


def last_pass_words() -> Column:
    """Words that the last, partial pass takes from a row with ``size``, ``mix_key`` and its source's cut."""
    return (
        F.when(F.col("mix_key") < F.col("cut_key"), F.col("size"))
        .when(F.col("mix_key") == F.col("cut_key"), F.least("size", "cut_words"))
        .otherwise(F.lit(0))
    ).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Stored ``doc_id``, ``source``, ``mix_key`` and ``size`` in words of every document."""
    return materialize(
        docs.select("doc_id", "source", mix_key().alias("mix_key"), F.size(words(F.col("text"))).cast("long").alias("size"))
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space unchanged."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, 1, n), "")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """The mixed corpus: each document once per pass that takes it, with all its columns.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, any of them null. The
    one document at which a source's budget ends is cut after the last word
    that fits. Texts without words come with whole passes only. The texts are
    not shuffled.
    """
    cuts = source_cuts(document_sizes(docs), weights, most_passes)
    size = F.size(words(F.col("text"))).cast("long")
    rows = docs.select(F.struct("*").alias("doc"), "source", "text", mix_key().alias("mix_key"), size.alias("size"))
    rows = join_by_source(rows, cuts).withColumn("part", last_pass_words())
    takes = F.concat(
        F.array_repeat("size", F.col("passes").cast("int")),
        F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<bigint>")),
    )
    taken = rows.withColumn("take", F.explode(takes))
    text = F.when(F.col("take") < F.col("size"), first_words(F.col("text"), F.col("take").cast("int"))).otherwise(F.col("text"))
    return taken.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def words_taken(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    sizes = document_sizes(docs)
    rows = join_by_source(sizes, source_cuts(sizes, weights, most_passes))
    taken = F.col("passes") * F.col("size") + last_pass_words()
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """``words_taken`` for the documents table."""
    return words_taken(read_table(spark, base_dir, "documents"))
