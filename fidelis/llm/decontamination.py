"""Find passages of benchmark items in documents.

Windows as long as an item get a SimHash of their words. An index over blocks
of the fingerprints' bits returns every item within a given Hamming distance,
and the candidates are compared exactly: the weight of shared 5-word shingles
over that of all shingles of both, where shingles that many items share weigh less.

A window that shares no shingle with any item cannot match, so only windows
around shared shingles are hashed; this loses nothing and spares most texts.

A text shorter than an item is a single window. It is compared with all longer
items that share a shingle with it, without fingerprints. An item of fewer than
five words is a single shingle, which a text has or has not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm import words
from fidelis.llm.columns import BROADCAST_ROWS, SPACE_RUN
from fidelis.session import materialize
from fidelis.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.75
RADIUS = 15
BITS = 64
LENGTH_BITS = 32  # for the length of an item beside the place of a shingle
# Items are sent to the tasks in blocks of about this many bytes of text.
ITEM_BYTES = 16 << 20

MATCHES = "doc_id long, text_key long, item_id long, first_word long, last_word long, similarity double"


def _bits_so_far(hashes: np.ndarray) -> np.ndarray:
    """For every place in a text, how many words before it have each bit of their hash set."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def fingerprints(so_far: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` words at ``starts``: each bit as most of their words have it."""
    most = 2 * (so_far[starts + size] - so_far[starts]) > size
    return np.packbits(most, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Finds all fingerprints within ``radius`` bits.

    The bits are cut into ``radius + 1`` blocks. Two fingerprints that differ
    in at most ``radius`` bits agree on one block at least, so looking up each
    block and checking what it returns misses none.
    """

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        edges = np.linspace(0, BITS, radius + 2).astype(int)
        self.prints, self.radius = prints, radius
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.orders = [np.argsort(self._block(prints, k), kind="stable") for k in range(len(self.blocks))]

    def _block(self, prints: np.ndarray, k: int) -> np.ndarray:
        shift, mask = self.blocks[k]
        return (prints >> shift) & mask

    def within(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, stored fingerprint) within the radius, each once."""
        pairs = []
        for k, order in enumerate(self.orders):
            stored, asked = self._block(self.prints, k)[order], self._block(queries, k)
            low, high = np.searchsorted(stored, asked), np.searchsorted(stored, asked, side="right")
            query = np.repeat(np.arange(len(queries)), high - low)
            hit = order[np.arange(len(query)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            near = np.bitwise_count(queries[query] ^ self.prints[hit]) <= self.radius
            pairs.append(query[near] * len(self.prints) + hit[near])
        pairs = np.unique(np.concatenate(pairs))
        return pairs // len(self.prints), pairs % len(self.prints)


@dataclass
class Items:
    """Benchmark items prepared for search: shingle sets with weights, and an index per item length."""

    ids: list[int]
    shingles: list[np.ndarray]
    known: np.ndarray
    weights: np.ndarray
    rare_weight: float
    sizes_of: np.ndarray  # (place of a shingle in known) << LENGTH_BITS | length of an item that has it, sorted
    by_size: dict[int, tuple[np.ndarray, HammingIndex]]
    sizes: np.ndarray
    holders: np.ndarray  # (place of a shingle in known) << LENGTH_BITS | place of an item that has it, sorted
    own_weights: np.ndarray
    short: dict[int, dict[int, list[int]]]  # by number of words and hash, the items of fewer than five words

    @classmethod
    def of(cls, table: pa.Table, counts: pa.Table | None = None, total: int | None = None, radius: int = RADIUS) -> Items:
        """Prepare a block of items.

        ``counts`` says in how many of all ``total`` items each shingle of the block stands (shingle, held);
        without it, the block is the whole benchmark.
        """
        hashes, begins = words.word_hashes(table["text"], fold_case=True)
        ids, sets, sizes, prints, short = [], [], [], {}, {}
        for item, a, b in zip(table["item_id"].to_pylist(), begins, begins[1:]):
            if b - a >= SHINGLE_WORDS:
                mark = fingerprints(_bits_so_far(hashes[a:b]), np.zeros(1, int), int(b - a))[0]
                prints.setdefault(int(b - a), []).append((len(ids), mark))
                ids.append(item)
                sizes.append(int(b - a))
                sets.append(np.unique(words.window_hashes(hashes[a:b], SHINGLE_WORDS)))
            elif b > a:
                whole = int(words.window_hashes(hashes[a:b], int(b - a))[0])
                short.setdefault(int(b - a), {}).setdefault(whole, []).append(item)
        known, held = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        if counts is not None:
            shingles = counts["shingle"].to_numpy().view(np.uint64)
            held = counts["held"].to_numpy()[np.argsort(shingles)]
        total = len(ids) if total is None else total
        index = {n: (np.array([i for i, _ in x]), HammingIndex(np.array([p for _, p in x], np.uint64), radius)) for n, x in prints.items()}
        holders = [np.searchsorted(known, own) << LENGTH_BITS | size for own, size in zip(sets, sizes)]
        sizes_of = np.unique(np.concatenate([*holders, np.zeros(0, np.int64)]))
        weights = np.log1p(total / held)
        places = [np.searchsorted(known, own) for own in sets]
        holders = np.sort(np.concatenate([*(at << LENGTH_BITS | i for i, at in enumerate(places)), np.zeros(0, np.int64)]))
        own_weights = np.array([weights[at].sum() for at in places])
        return cls(ids, sets, known, weights, float(np.log1p(total)), sizes_of, index, np.array(sizes), holders, own_weights, short)

    def hits_by_size(self, hits: np.ndarray, shingles: np.ndarray) -> dict[int, np.ndarray]:
        """Places of known shingles by the length of the items that have them."""
        known = np.searchsorted(self.known, shingles[hits])
        low, high = np.searchsorted(self.sizes_of, known << LENGTH_BITS), np.searchsorted(self.sizes_of, (known + 1) << LENGTH_BITS)
        hit = np.repeat(hits, high - low)
        size = self.sizes_of[np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - high, high - low)] & ((1 << LENGTH_BITS) - 1)
        return {int(n): hit[size == n] for n in np.unique(size)}

    def weight(self, shingles: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return float(np.where(self.known[at] == shingles, self.weights[at], self.rare_weight).sum())

    def similarity(self, item: int, window: np.ndarray) -> float:
        window, own = np.unique(window), self.shingles[item]
        shared = self.weight(np.intersect1d(own, window, assume_unique=True))
        # Rounded, so that sums of floats do not push a similarity of exactly the threshold below it.
        return round(shared / (self.weight(own) + self.weight(window) - shared), 12)

    def longer_alike(self, n_words: int, window: np.ndarray) -> list[int]:
        """Items of more than ``n_words`` words that are similar enough to a whole text with these shingles."""
        window = np.unique(window)
        known = np.minimum(np.searchsorted(self.known, window), len(self.known) - 1)
        known = known[self.known[known] == window]
        low, high = np.searchsorted(self.holders, known << LENGTH_BITS), np.searchsorted(self.holders, (known + 1) << LENGTH_BITS)
        item = self.holders[np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - high, high - low)] & ((1 << LENGTH_BITS) - 1)
        shared = np.bincount(item, np.repeat(self.weights[known], high - low), len(self.ids))
        alike = shared >= (LEAST_SIMILARITY - 1e-9) * (self.own_weights + self.weight(window) - shared)
        return np.flatnonzero(alike & (self.sizes > n_words)).tolist()

    def search_short(self, hashes: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, first and last word of the first place of each short item in each text."""
        for size, items in self.short.items():
            windows = words.window_hashes(hashes, size)
            at = np.flatnonzero(np.isin(windows, np.array(list(items), np.uint64)))
            text = np.searchsorted(begins, at, side="right") - 1
            inside = at + size <= begins[text + 1]
            at, text = at[inside], text[inside]
            _, first = np.unique(np.stack([text.astype(np.uint64), windows[at]]), axis=1, return_index=True)
            for i, start in zip(text[first].tolist(), at[first].tolist()):
                for item in items[int(windows[start])]:
                    yield i, item, start - int(begins[i]), start - int(begins[i]) + size - 1

    def search(self, hashes: np.ndarray, shingles: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """The most similar window of a text for each item it matches: (similarity, first word, last word).

        ``hits`` are the places of shingles that some item has.
        """
        found: dict[int, tuple[float, int, int]] = {}
        so_far = _bits_so_far(hashes)
        for size, near_hits in self.hits_by_size(hits, shingles).items():
            items, index = self.by_size[size]
            last = len(hashes) - size
            if last < 0:
                continue
            near = np.zeros(last + 2, np.int64)
            np.add.at(near, np.clip(near_hits - size + SHINGLE_WORDS, 0, last + 1), 1)
            np.add.at(near, np.minimum(near_hits + 1, last + 1), -1)
            starts = np.flatnonzero(np.cumsum(near)[:-1] > 0)
            for at in range(0, len(starts), 4096):
                part = starts[at : at + 4096]
                for query, hit in zip(*index.within(fingerprints(so_far, part, size))):
                    item, start = int(items[hit]), int(part[query])
                    score = self.similarity(item, shingles[start : start + size - SHINGLE_WORDS + 1])
                    if score >= LEAST_SIMILARITY and score > found.get(item, (0,))[0]:
                        found[item] = (score, start, start + size - 1)
        if len(hashes) < max(self.by_size):
            for item in self.longer_alike(len(hashes), shingles):
                score = self.similarity(item, shingles)
                if score >= LEAST_SIMILARITY:
                    found[item] = (score, 0, len(hashes) - 1)
        return found


def _search(items: Items):
    # One bit per shingle hash tells most shingles of a text apart from all items' at once.
    slots = 1 << max(16, 6 + len(items.known).bit_length())
    seen = np.zeros(slots, np.bool_)
    seen[items.known % np.uint64(slots)] = True

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                hashes, begins = words.word_hashes(part["text"], fold_case=True)
                shingles = words.window_hashes(hashes, SHINGLE_WORDS)
                maybe = np.flatnonzero(seen[shingles % np.uint64(slots)])
                hits = maybe[np.isin(shingles[maybe], items.known)]
                text = np.searchsorted(begins, hits, side="right") - 1
                inside = hits + SHINGLE_WORDS <= begins[text + 1]
                hits, text = hits[inside], text[inside]
                rows = [
                    (part["doc_id"][i].as_py(), part["text_key"][i].as_py(), item, first, last, 1.0)
                    for i, item, first, last in items.search_short(hashes, begins)
                ]
                for i in np.unique(text).tolist():
                    a, b = begins[i], begins[i + 1]
                    found = items.search(hashes[a:b], shingles[a : b - SHINGLE_WORDS + 1], hits[text == i] - a)
                    key = part["doc_id"][i].as_py(), part["text_key"][i].as_py()
                    rows += [(*key, items.ids[item], first, last, score) for item, (score, first, last) in found.items()]
                columns = list(zip(*rows)) or [[]] * 6
                kinds = [pa.int64()] * 5 + [pa.float64()]
                names = ["doc_id", "text_key", "item_id", "first_word", "last_word", "similarity"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return search


def _shingles_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, begins = words.word_hashes(batch["text"], fold_case=True)
        sets = [np.unique(words.window_hashes(hashes[a:b], SHINGLE_WORDS)) for a, b in zip(begins, begins[1:])]
        block = np.repeat(batch["block"].to_numpy(), [len(x) for x in sets])
        shingles = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(shingles)], ["block", "shingle"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, or something at least 75% similar.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. One row per document and item with the word range of the most
    similar window, plus ``text_key``, a hash of the document's text. A-Z
    count as a-z. An item of fewer than five words must stand in the text as it is; one without words matches nothing. A large benchmark is searched in blocks of items, each over all documents.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_key"))
    items = materialize(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    # Weights follow from the whole benchmark, however it is cut.
    held = items.mapInArrow(_shingles_of_items, "block long, shingle long").groupBy("shingle").agg(
        F.count(F.lit(1)).alias("held"), F.collect_set("block").alias("blocks")
    )
    held = materialize(held) if blocks > 1 else None
    total = items.filter(F.size(F.array_remove(F.split(F.col("text").cast("string"), SPACE_RUN), "")) >= SHINGLE_WORDS).count() if blocks > 1 else None
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for block in range(blocks):
        counts = held.filter(F.array_contains("blocks", F.lit(block).cast("long"))).select("shingle", "held").toArrow() if blocks > 1 else None
        prepared = Items.of(items.filter(F.col("block") == block).select("item_id", "text").toArrow(), counts, total)
        if prepared.ids or prepared.short:
            found = found.union(texts.mapInArrow(_search(prepared), MATCHES))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Ordinary prose holds phrases of fewer than five words by chance, so they drop no document.
    """
    long_enough = F.col("last_word") - F.col("first_word") + 1 >= SHINGLE_WORDS
    found = materialize(find_benchmark_passages(docs, benchmark).filter(long_enough).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    small = F.broadcast(found) if found.count() <= BROADCAST_ROWS else found
    same = docs["doc_id"].eqNullSafe(small["_id"]) & (F.xxhash64(docs["text"]) == small["_key"])
    return docs.join(small, same, "left_anti")


def document_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    docs, benchmark = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark).drop("text_key")
