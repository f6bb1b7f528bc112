"""How far the wording of sources differs, within each language.

Terms are counted once per language and source. Every source then has a price for
each term of its language: its smoothed share in parts per billion, so that terms it
never uses count as well. The divergence of one source from another sums, over all
terms, the squared difference of prices over the other's price (a chi-square distance).

Pairs of sources are compared from their sorted lists of term numbers. The lists are
cut into blocks of terms, and a task merges the lists of two bundles of sources for one
block: it searches the shorter list in the longer by galloping, which prices the terms of
both, and derives the terms of one side and of neither from totals. All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fidelis.session import materialize
from fidelis.sources.tables import read_table

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
PARTS = 1_000_000_000
BLOCK_TERMS = 32_768
BUNDLE = 16  # sources whose lists one side of a task holds, about
HELD_TERMS = 400_000  # counts that a Python worker holds before it passes them on
CHUNK = 1 << 20

# Letters A-Z as a-z; all other ASCII characters separate terms.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of about a megabyte."""
    letters = text.encode().translate(_LETTERS)
    at = 0
    while at < len(letters):
        end = letters.find(b" ", at + CHUNK) if at + CHUNK < len(letters) else -1
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), counter in uses.items():
            n, inside = len(counter), documents[lang, source]
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                       pa.array(list(counter), pa.binary()).cast(pa.string()), pa.array(list(counter.values()), pa.int64()),
                       pa.array([inside[t] for t in counter], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "uses", "documents"])
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            found = set()
            for terms in _terms(text):
                uses[lang, source].update(terms)
                found.update(terms)
            documents[lang, source].update(found)
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from counted()
    yield from counted()


def count_terms(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: ``uses``, the number of times it occurs, and ``documents``, of how many."""
    partial = docs.select("lang", "source", "text").mapInArrow(
        _count, "lang string, source string, term string, uses long, documents long"
    )
    # Dealt by term, which the steps after this one need as well.
    partial = partial.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    return partial


def share(uses: Column, all_uses: Column, terms: Column) -> Column:
    """Price of a term: its share of all uses in parts per billion, with one use added to each term, plus one."""
    return F.call_function("div", ((uses + 1).cast("decimal(28,0)") * PARTS), (all_uses + terms).cast("decimal(28,0)")) + 1


def divergence(mine: Column, other: Column) -> Column:
    return F.call_function("div", (mine - other) * (mine - other), other)


def _gallop(long: np.ndarray, short: np.ndarray) -> np.ndarray:
    """The place in ``long`` where each of ``short`` stands or would stand; both ascend.

    For every run of ids the search starts at the last place found, doubles its
    steps until it has passed them, and ends with binary searches in that stretch.
    """
    out, at = np.empty(len(short), np.int64), 0
    for i in range(0, len(short), 256):
        run, step = short[i : i + 256], 256
        while at + step < len(long) and long[at + step] < run[-1]:
            step *= 2
        out[i : i + 256] = at + np.searchsorted(long[at : at + step + 1], run)
        at = int(out[i + len(run) - 1])
    return out


def _apart(mine, other):
    return (mine - other) * (mine - other) // other


class _Prices:
    """One source's terms in a block: ascending numbers, their prices, and the price of terms it lacks."""

    def __init__(self, name: str, terms: pa.Scalar, unused: int):
        values = terms.values
        self.name, self.unused = name, unused
        self.ids = values.field("id").to_numpy() if values is not None else np.zeros(0, np.int64)
        self.prices = values.field("price").to_numpy() if values is not None else np.zeros(0, np.int64)
        self.distinct, self.times = np.unique(self.prices, return_counts=True)  # few: they follow from counts


def merge(a: _Prices, b: _Prices, n_terms: int) -> tuple[int, int]:
    """Divergence of ``a`` from ``b`` and of ``b`` from ``a`` over the ``n_terms`` terms of a block."""
    short, long = (a, b) if len(a.ids) <= len(b.ids) else (b, a)
    places = _gallop(long.ids, short.ids)
    hits = np.flatnonzero(long.ids[np.minimum(places, len(long.ids) - 1)] == short.ids) if len(long.ids) else places
    at = {id(short): hits, id(long): places[hits]}
    both_a, both_b = a.prices[at[id(a)]], b.prices[at[id(b)]]
    neither = n_terms - len(a.ids) - len(b.ids) + len(hits)

    def from_to(x: _Prices, both_x: np.ndarray, y: _Prices, both_y: np.ndarray) -> int:
        only_x = (_apart(x.distinct, y.unused) * x.times).sum() - _apart(both_x, y.unused).sum()
        only_y = (_apart(x.unused, y.distinct) * y.times).sum() - _apart(x.unused, both_y).sum()
        return int(_apart(both_x, both_y).sum() + only_x + only_y) + neither * _apart(x.unused, y.unused)

    return from_to(a, both_a, b, both_b), from_to(b, both_b, a, both_a)


PAIRS = "lang string, a string, b string, a_from_b long, b_from_a long"


def _merge_bundles(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
    """All pairs between two bundles of sources; within one bundle each pair once."""
    one_bundle = key[2].as_py() == key[3].as_py()
    sides = [
        [_Prices(s.as_py(), t, u.as_py()) for s, t, u in zip(side["source"], side["terms"], side["unused"])] for side in (left, right)
    ]
    n_terms = left["n_terms"][0].as_py() if left.num_rows else 0
    rows = [(a.name, b.name, *merge(a, b, n_terms)) for a in sides[0] for b in sides[1] if not one_bundle or a.name < b.name]
    names, others, there, back = zip(*rows) if rows else ((), (), (), ())
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(rows), pa.string()), "a": pa.array(names, pa.string()), "b": pa.array(others, pa.string()),
        "a_from_b": pa.array(there, pa.int64()), "b_from_a": pa.array(back, pa.int64()),
    })


def _compare_sources(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of every source from every other one of its language."""
    bundles = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / BUNDLE)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / BLOCK_TERMS)).cast("int")
    groups = groups.select(
        "lang", "source", "all_uses", "n_terms", blocks.alias("blocks"), bundles.cast("int").alias("bundles"),
        share(F.lit(0), F.col("all_uses"), F.greatest("n_terms", F.lit(1))).alias("unused"),
    ).withColumn("bundle", F.pmod(F.xxhash64("source"), "bundles").cast("int"))

    priced = kept.join(groups.select("lang", "source", "all_uses", "n_terms", "blocks"), ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"),
        share(F.col("uses"), F.col("all_uses"), F.col("n_terms")).alias("price"),
    )
    numbered = priced.withColumn("id", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")).cast("long"))
    lists = materialize(numbered.groupBy("lang", "block", "source").agg(F.sort_array(F.collect_list(F.struct("id", "price"))).alias("terms")))
    sizes = lists.groupBy("lang", "block").agg(F.max(F.expr("element_at(terms, -1).id")).alias("in_block"))

    # Sources without a term in a block still differ there from those that have some.
    every = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    every = every.join(sizes, ["lang", "block"], "left").join(lists, ["lang", "block", "source"], "left").select(
        "lang", "block", "source", "terms", "unused", F.coalesce("in_block", F.lit(0)).alias("n_terms"), "bundle", "bundles"
    )
    first = every.withColumn("i", F.col("bundle")).withColumn("j", F.explode(F.sequence(F.col("bundle"), F.col("bundles") - 1)))
    again = every.toDF(*every.columns)
    second = again.withColumn("j", F.col("bundle")).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("bundle"))))
    task = ["lang", "block", "i", "j"]
    merged = first.groupBy(*task).cogroup(second.groupBy(*task)).applyInArrow(_merge_bundles, PAIRS)
    # A pair has the same first source in all blocks.
    sums = merged.groupBy("lang", "a", "b").agg(F.sum("a_from_b").alias("there"), F.sum("b_from_a").alias("back"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("there").alias("value")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("back").alias("value")))
    return sums.select("lang", F.inline(both))


def audit_sources(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language, and name the terms that set each source apart.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased; those in fewer than three rows of
    a language are left out. Returns lang, source, part, item, value, rank: in part ``pair``, item is another
    source of the language and value the divergence from it; in part ``term``, item is a term that the source
    uses more than its language does and value what it adds to the divergence, for the highest 200. Ranks
    count from 1, the highest value first, equal values by item.

    Null texts, languages and sources count as empty ones, and repeated rows as rows. A source without terms is
    compared all the same; in a language without terms all divergences are 0. Other columns are ignored.
    """
    names = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    docs = docs.select(*names)
    term = Window.partitionBy("lang", "term")
    counted = count_terms(docs)
    kept = materialize(
        counted.select(
            "lang", "source", "term", "uses", F.sum("documents").over(term).alias("documents"), F.sum("uses").over(term).alias("lang_uses"),
            (F.row_number().over(term.orderBy("source")) == 1).alias("first"),
        ).where(F.col("documents") >= LEAST_DOCUMENTS)
    )
    by_source = kept.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses"), F.count_if("first").alias("firsts"))
    groups = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").na.fill(0, ["all_uses", "firsts"])
    lang = Window.partitionBy("lang")
    groups = materialize(groups.select(
        "lang", "source", "all_uses", F.sum("firsts").over(lang).alias("n_terms"), F.sum("all_uses").over(lang).alias("all_lang_uses")
    ))

    mine = share(F.col("uses"), F.col("all_uses"), F.col("n_terms"))
    whole = share(F.col("lang_uses"), F.col("all_lang_uses"), F.col("n_terms"))
    terms = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), mine.alias("p"), whole.alias("q"))
    terms = terms.where("p > q").select("lang", "source", "item", divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def part(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", rank.alias("rank"))

    return part(_compare_sources(kept, groups), "pair").union(part(terms, "term").where(F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the sources of the documents table."""
    return audit_sources(read_table(spark, base_dir, "documents"))
