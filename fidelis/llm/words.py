"""Word and shingle hashes of whole Arrow columns of text, without a loop over words.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D).
Its hash is a polynomial over its bytes; the polynomials of all words of a
block come from one running product, so the cost is a few array operations
per byte. Work is done in blocks of about a megabyte, cut between words, so
memory stays small next to the text however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random value per byte, 0 for white space; A-Z as a-z where case is folded."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[list(SPACES)] = 0
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and where each row's words begin (one more than rows)."""
    raw, offsets = text_buffer(texts)
    values = _byte_values(fold_case)
    hashes, begins = [], []
    at = 0
    while at < len(raw):
        end = min(at + BLOCK, len(raw))
        while end < len(raw):  # to the next gap between words
            gap = np.flatnonzero(values[raw[end : end + BLOCK]] == 0)
            end = end + int(gap[0]) if len(gap) else min(end + BLOCK, len(raw))
            if len(gap):
                break
        part = values[raw[at:end]]
        inside = part != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first[rows] = inside[rows]  # a text starts a word of its own
        starts = np.flatnonzero(first)
        if len(starts):
            size = max(2 * BLOCK, 1 << (len(part) - 1).bit_length())
            sums = np.add.reduceat(part * _powers(BASE, size)[: len(part)], starts)
            hashes.append(mix(sums * _powers(INVERSE, size)[starts]))
            begins.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets).astype(np.int64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` consecutive words (fewer words: none).

    The hash of a window is the sum of its word hashes times falling powers of
    a base, taken from prefix sums, so it costs the same for any window size.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    powers = _powers(BASE, 1 << len(words).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[: len(words)], dtype=np.uint64)])
    back = _powers(INVERSE, 1 << len(words).bit_length())[: len(words) - size + 1]
    return mix((total[size:] - total[:-size]) * back)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Like ``window_hashes``, for the stretches from ``starts`` up to but without ``stops``, of any lengths."""
    powers = _powers(BASE, 1 << len(hashes).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[: len(hashes)], dtype=np.uint64)])
    return mix((total[stops] - total[starts]) * _powers(INVERSE, 1 << len(hashes).bit_length())[starts])


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes`` (one row at least)."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
