"""Remove blocks of lines that an earlier document already holds.

Documents that share lines are paired by line hashes and aligned with a
patience diff, which anchors on lines that occur once in both texts. Blocks
that line up are deleted from the later document.

Each shared line points to the first document that has it, so there are never
more pairs than lines, also where thousands of documents share a text. One rare
line is enough for a pair; frequent lines, such as standard phrases, need company.

An alignment with one document cannot show what others hold, and it leaves blocks
that stand in another order. So every shortest run of lines that is long enough to
be removed is also looked up by its hash, however many documents hold it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm import words
from fidelis.llm.columns import SPACE_RUN
from fidelis.session import materialize
from fidelis.sources.tables import read_table

# A line in at most this many documents is rare: it pairs two documents by itself.
RARE = 20
# Blocks with fewer words stay: they need not be copies.
LEAST_WORDS = 8


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal lines in both texts, ascending in both.

    Equal lines at both ends of a stretch match; between them the longest
    ascending chain of lines that are unique in both texts splits the stretch,
    and every part is treated the same way.
    """
    found, stretches = [], [(0, len(a), 0, len(b))]
    while stretches:
        a0, a1, b0, b1 = stretches.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        count_a, count_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {line: i for i, line in enumerate(a[a0:a1], a0) if count_a[line] == 1 == count_b[line]}
        chain: list[tuple[int, int, tuple | None]] = []  # best ends of chains by length
        for j in range(b0, b1):
            i = where.get(b[j])
            if i is not None:
                k = bisect_left(chain, i, key=lambda link: link[0])
                chain[k : k + 1] = [(i, j, chain[k - 1] if k else None)]
        link = chain[-1] if chain else None
        while link:
            i, j, before = link
            found.append((i, j))
            stretches.append((i + 1, a1, j + 1, b1))
            a1, b1, link = i, j, before
        if chain:
            stretches.append((a0, a1, b0, b1))
    return sorted(found)


def repeated_lines(earlier: list[int], later: list[int], sizes: list[int], least_words: int = LEAST_WORDS) -> list[int]:
    """Lines of ``later`` in aligned blocks of at least ``least_words`` words."""
    blocks = groupby(enumerate(patience_matches(earlier, later)), key=lambda m: (m[1][0] - m[0], m[1][1] - m[0]))
    lines = ([j for _, (_, j) in block] for _, block in blocks)
    return [j for block in lines if sum(sizes[j] for j in block) >= least_words for j in block]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows = zip(*(part[c].to_pylist() for c in ("earlier", "lines", "sizes")))
            removed = [repeated_lines(*row) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_key"], pa.array(removed, pa.list_(pa.int32()))], ["doc_id", "text_key", "removed"]
            )


def _pairs(texts: DataFrame) -> DataFrame:
    """(first, doc_id): later documents with the first holder of lines they share."""
    held = texts.select("doc_id", F.explode(F.array_distinct(F.filter(F.arrays_zip("lines", "sizes"), lambda x: x["sizes"] > 0))).alias("line"))
    held = held.select("doc_id", F.col("line.lines").alias("line"))
    shared = held.groupBy("line").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("docs")).filter("docs > 1")
    links = held.join(shared, "line").filter("first < doc_id").groupBy("first", "doc_id")
    return links.agg(F.min("docs").alias("rarest"), F.count(F.lit(1)).alias("n")).filter((F.col("rarest") <= RARE) | (F.col("n") > 1))


def shortest_runs(sizes: np.ndarray, begins: np.ndarray, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of lines start and stop that reach ``least_words`` words with no line to spare.

    ``sizes`` has the words per line of several texts, ``begins`` where each
    text begins (one more than texts). There is one run from each line on and
    one up to each line, so any block with enough words is covered by runs inside it.
    """
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])
    line = np.arange(len(sizes))
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    stops = np.searchsorted(total, total[:-1] + least_words)
    starts = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    onward, upto = stops <= begins[text + 1], starts >= begins[text]
    runs = np.unique(np.stack([np.r_[line[onward], starts[upto]], np.r_[stops[onward], line[upto] + 1]]), axis=1)
    return runs[0], runs[1]


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            begins = np.concatenate([[0], np.cumsum(part["lines"].value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            lines, sizes = (part[c].flatten().to_numpy(zero_copy_only=False) for c in ("lines", "sizes"))
            starts, stops = shortest_runs(sizes, begins)
            text = np.searchsorted(begins, starts, side="right") - 1
            run = words.span_hashes(lines.view(np.uint64), starts, stops).view(np.int64)
            places = [pa.array(x - begins[text], pa.int32()) for x in (starts, stops - 1)]
            ids = [part[c].take(pa.array(text)) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(run), *places], ["doc_id", "text_key", "run", "first_line", "last_line"])


def _held_earlier(texts: DataFrame) -> DataFrame:
    """Lines in runs that a document with a smaller id holds too: (doc_id, text_key, removed)."""
    runs = texts.select("doc_id", "text_key", "lines", "sizes").mapInArrow(
        _hash_runs, "doc_id long, text_key long, run long, first_line int, last_line int"
    )
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    held = runs.join(shared.select("run", "first"), "run").filter("first < doc_id")
    return held.select("doc_id", "text_key", F.sequence("first_line", "last_line").alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document without blocks of lines that an earlier one holds.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``n_lines``,
    ``n_removed`` and ``kept_text`` (null for a null text). Lines are compared
    with white space at their ends ignored. Whatever is removed stays in the
    document with the smallest id that has it. Rows without an id are left as
    they are, and rows with the same id do not affect each other.
    """
    lines = F.split("text", "\n")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    trimmed = F.transform(lines, lambda x: F.regexp_replace(x, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))
    texts = keyed.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text_key", trimmed.alias("lines"))
    texts = materialize(texts.select(
        "doc_id", "text_key", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"),
        F.transform("lines", lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, SPACE_RUN)))).alias("sizes"),
    ))
    earlier = texts.select(F.col("doc_id").alias("first"), F.col("lines").alias("earlier"))
    pairs = _pairs(texts).select("first", "doc_id").join(texts, "doc_id").join(earlier, "first")
    found = pairs.mapInArrow(_align, "doc_id long, text_key long, removed array<int>").filter("size(removed) > 0").union(_held_earlier(texts))
    removed = found.groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))
    marked = keyed.join(removed.hint("shuffle_hash"), ["doc_id", "text_key"], "left")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("removed", i)), "\n")
    return marked.select(
        "doc_id", F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
    )


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """``remove_repeated_lines`` for the documents table."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))
