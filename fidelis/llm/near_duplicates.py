"""Find groups of near-duplicate documents with circulant MinHash.

Documents are sets of 5-word shingles. All signature values of a document come
from two permutations: one spreads the shingles over a fixed range, the other
ranks the places of that range, and value ``k`` is the smallest rank after
shifting the ranks ``k`` places around. Documents that agree on a band of
values are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm import words
from fidelis.llm.components import smallest_reachable
from fidelis.session import materialize
from fidelis.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
# 32 bands of 4 values: two sets that share 75% of their shingles agree on no
# band with a chance of 5 in a million, less the more they share.
BANDS, BAND_VALUES = 32, 4
PLACES = 1 << 20
# Shingles compared in one task; larger groups are split into pairs of blocks.
BLOCK_SHINGLES = 1_500_000
# Text whose shingles a task holds at once.
SLICE_BYTES = 4 << 20


@lru_cache(maxsize=1)
def _shifted_ranks() -> np.ndarray:
    """Row ``i``: the ranks that place ``i`` has under all shifts, as a view on one permutation."""
    ranks = np.random.default_rng(11).permutation(PLACES).astype(np.int32)
    values = BANDS * BAND_VALUES
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:values]]), values)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text with fewer than five words has one shingle, one without words none.
    """
    hashes, begins = words.word_hashes(texts, fold_case=True)
    windows = words.window_hashes(hashes, SHINGLE_WORDS)
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(windows[a : b - SHINGLE_WORDS + 1])
        else:
            yield words.window_hashes(hashes[a:b], max(b - a, 1)) + np.uint64(b - a)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys per (non-empty) shingle set."""
    ranks = _shifted_ranks()
    values = np.full((len(sets), ranks.shape[1]), PLACES, np.int32)
    for row, shingles in zip(values, sets):
        places = (words.mix(shingles) & np.uint64(PLACES - 1)).astype(np.int64)
        for at in range(0, len(places), 1024):
            np.minimum(row, ranks[places[at : at + 1024]].min(axis=0), out=row)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(sets), axis=0)
    for value in np.moveaxis(values.reshape(len(sets), BANDS, BAND_VALUES), 2, 0):
        keys = words.mix(keys * np.uint64(words.BASE) + value.astype(np.uint64))
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text", SLICE_BYTES):
            sets = list(shingle_sets(part["text"]))
            keys = iter(band_keys([s for s in sets if len(s)]).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text", SLICE_BYTES):
            sets = pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], sets], ["node", "shingles"])


def linked_in_group(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Enough links between similar sets to connect whatever is connected.

    Walks from set to set, each time comparing one set with all that nothing
    has reached yet, so a group of copies costs little more than one pass.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(tokens) + 1, np.bool_)
    reached = np.zeros(len(sets), np.bool_)
    links, waiting, live_tokens, live_owner = [], [], tokens, owner
    for seed in range(len(sets)):
        if reached[seed]:
            continue
        reached[seed] = True
        waiting.append(seed)
        while waiting:
            one = waiting.pop()
            live = ~reached
            if np.count_nonzero(live) == 0:
                return links
            if 2 * sizes[live].sum() < len(live_tokens):
                keep = live[live_owner]
                live_tokens, live_owner = live_tokens[keep], live_owner[keep]
            mine = tokens[bounds[one] : bounds[one + 1]]
            marked[mine] = True
            shared = np.bincount(live_owner[marked[live_tokens]], minlength=len(sets))
            marked[mine] = False
            near = live & (100 * shared >= LEAST_PERCENT * (sizes[one] + sizes - shared))
            found = np.flatnonzero(near).tolist()
            links += [(one, other) for other in found]
            reached[found] = True
            waiting += found
    return links


def _confirm(group: pa.Table) -> pa.Table:
    nodes = group["node"].to_pylist()
    links = linked_in_group([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()])
    ends = [pa.array([nodes[link[end]] for link in links], pa.int64()) for end in (0, 1)]
    return pa.Table.from_arrays(ends, ["u", "v"])


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """Rows (pivot, node, block, other): documents to compare, one group per (pivot, block, other).

    Each bucket of a band names its smallest document as pivot. Two documents
    of a bucket share its pivot, so comparing within pivots misses no pair of
    a bucket, and there are never more rows than bucket entries.
    """
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    pivots = members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("docs")).filter("docs > 1")
    groups = materialize(members.join(pivots, "bucket").select("pivot", "node", "n_shingles").distinct())
    blocks = groups.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = groups.join(blocks, "pivot").select("pivot", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    return spread.select("pivot", "node", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document.

    ``docs`` needs ``doc_id`` and ``text``. Documents are linked if they share
    at least 75% of the union of their shingles; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document with that
    id. Texts without words link with nothing. A row without an id is left
    out of linking: its component is null and it is kept. Rows that repeat an
    id are one document.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketched = materialize(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_id binary, bands array<bigint>"))
    # Documents with one and the same set are compared once.
    first = F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")
    nodes = sketched.filter("doc_id IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id").agg(first)
    nodes = materialize(nodes.select("set_id", F.col("first.doc_id").alias("node"), "first.n_shingles", "first.bands"))

    groups = materialize(_candidate_groups(nodes))
    wanted = groups.select(F.col("node").alias("doc_id")).distinct()
    sets = texts.join(wanted.hint("shuffle_hash"), "doc_id", "left_semi").mapInArrow(_full_sets, "node long, shingles binary")
    links = groups.join(sets, "node").groupBy("pivot", "block", "other").applyInArrow(_confirm, "u long, v long")

    linked = nodes.select("set_id", "node").join(smallest_reachable(links), "node", "left")
    component = linked.select("set_id", F.coalesce("component", "node").alias("component_id"))
    found = sketched.drop("bands").join(component, "set_id", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn("kept", kept)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; rows without an id all stay."""
    groups = materialize(near_duplicate_groups(docs))
    kept = groups.filter("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id")).distinct()
    chosen = docs.join(kept.hint("shuffle_hash"), docs["doc_id"] == kept["_id"], "left_semi")
    if not groups.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").isEmpty():
        chosen = chosen.dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.filter("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """``near_duplicate_groups`` for the documents table."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
