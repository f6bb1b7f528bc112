"""Remove passages that an earlier document already holds, word by word.

Every window of 50 consecutive words gets a Rabin-Karp hash. Windows are dealt
out to buckets in which equal ones meet; a window is repeated if a document
with a smaller id has it too. Repeated windows that touch or overlap merge into
the longest possible intervals, whose words are removed.

Windows that follow each other mostly share their smallest 5-word hash. It
names the bucket, so whole runs of windows travel together and an entry costs
little more than its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm import words
from fidelis.sources.tables import read_table

WINDOW = 50
ANCHOR = 5
# Bytes of text whose windows one bucket receives on average.
BUCKET_BYTES = 16 << 20
FEWEST_BUCKETS = 64
# A row without an id counts as later than every other.
LAST = np.iinfo(np.int64).max

RUNS = "bucket int, doc_id binary, text_key binary, start binary, length binary, hashes binary"
SPANS = "doc_id long, text_key long, first long, last long"


def _running_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _later_than_first(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Marks entries whose hash also has an entry of a smaller document."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    first = np.minimum.reduceat(docs[order], starts)
    later = np.empty(len(hashes), np.bool_)
    later[order] = docs[order] > np.repeat(first, np.diff(np.append(starts, len(hashes))))
    return later


def _runs(change: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches of used entries; a new one starts wherever ``change`` says so."""
    begins = np.flatnonzero(use & (change | ~np.concatenate([[False], use[:-1]])))
    last = use & np.concatenate([change[1:] | ~use[1:], [True]])
    return begins, np.flatnonzero(last) + 1


def _window_runs(buckets: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                yield from _runs_of(part, buckets)

    return deal


def _runs_of(part: pa.RecordBatch, buckets: int) -> Iterator[pa.RecordBatch]:
    """The windows of some rows as runs packed by bucket.

    A window that a smaller document of the same rows has too is known to be
    repeated and is reported at once (a row without hashes). Only the smallest
    document's windows go on, so a passage in very many documents sends one
    entry per call, not one per document.
    """
    hashes, begins = words.word_hashes(part["text"])
    counts = np.maximum(np.diff(begins) - WINDOW + 1, 0)
    if not counts.sum():
        return
    position = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    row = np.repeat(np.arange(len(counts)), counts)
    at = begins[row] + position
    windows = words.window_hashes(hashes, WINDOW)[at]
    anchors = _running_minimum(words.window_hashes(hashes, ANCHOR), WINDOW - ANCHOR + 1)[at]
    ids = part["doc_id"].fill_null(LAST).to_numpy(zero_copy_only=False)
    keys = part["text_key"].to_numpy(zero_copy_only=False)
    known = _later_than_first(windows, ids[row])
    new_row = position == 0
    for use, change in ((known, new_row), (~known, new_row | np.concatenate([[True], anchors[1:] != anchors[:-1]]))):
        begin, end = _runs(change, use)
        bucket = (words.mix(anchors[begin]) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        begin, end, bucket = begin[order], end[order], bucket[order]
        edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else []
        for a, b in zip(edges[:-1], edges[1:]):
            first, length = begin[a:b], (end - begin)[a:b]
            entries = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
            packed = [ids[row[first]], keys[row[first]], position[first], length]
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket[a]], pa.int32())]
                + [pa.array([x.astype(np.int64).tobytes()], pa.binary()) for x in packed]
                + [pa.array([None if use is known else windows[entries].tobytes()], pa.binary())],
                ["bucket", "doc_id", "text_key", "start", "length", "hashes"],
            )


def _repeated(bucket: pa.Table) -> pa.Table:
    """Runs of repeated windows among all runs of a bucket, as word ranges."""
    found = []
    sent = pc.is_valid(bucket["hashes"])
    for known, rows in ((True, bucket.filter(pc.invert(sent))), (False, bucket.filter(sent))):
        if not len(rows):
            continue
        ids, keys, start, length = (
            np.frombuffer(b"".join(rows[c].to_pylist()), np.int64) for c in ("doc_id", "text_key", "start", "length")
        )
        if known:
            found.append((ids, keys, start, start + length + WINDOW - 2))
            continue
        run = np.repeat(np.arange(len(ids)), length)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(length) - length, length)
        later = _later_than_first(np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64), ids[run])
        begin, end = _runs(offset == 0, later)
        place = start[run] + offset
        found.append((ids[run[begin]], keys[run[begin]], place[begin], place[end - 1] + WINDOW - 1))
    columns = [np.concatenate(x) for x in zip(*found)]
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_key", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            w = (text.as_py() or b"").split()
            n_words.append(len(w))
            if spans.is_valid:
                ends = np.array([(s["first"], s["last"] + 1) for s in spans.as_py()])
                depth = np.bincount(ends[:, 0], minlength=len(w) + 1) - np.bincount(ends[:, 1], minlength=len(w) + 1)
                w = [w[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0).tolist()]
            n_removed.append(n_words[-1] - len(w))
            kept.append(b" ".join(w))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word ranges (``first`` to ``last``, from 0) that smaller documents hold too, in longest runs per bucket.

    ``docs`` has ``doc_id``, ``text`` as binary and ``text_key``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(FEWEST_BUCKETS, -(-size // BUCKET_BYTES))
    runs = docs.mapInArrow(_window_runs(buckets), RUNS)
    return runs.groupBy("bucket").applyInArrow(_repeated, SPANS)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the words of windows that a smaller document has.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, its words joined by one space. Null texts
    have no words. Rows without an id come after all others; rows that repeat
    an id do not remove each other's words.
    """
    keyed = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_key"))
    spans = repeated_spans(keyed).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    spans = spans.agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    same = (F.coalesce("doc_id", F.lit(int(LAST))) == F.col("_id")) & (F.col("text_key") == F.col("_key"))
    joined = keyed.join(spans.hint("shuffle_hash"), same, "left").select("doc_id", "text", "spans")
    cut = joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text binary")
    return cut.withColumn("kept_text", F.col("kept_text").cast("string"))


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is left."""
    left = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
