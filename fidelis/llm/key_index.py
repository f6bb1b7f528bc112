"""A minimal perfect hash from 64-bit keys to the numbers 0 to n-1."""

from __future__ import annotations

import numpy as np

from fidelis.llm.words import mix

SPREAD = 1.6  # places per key on each level


class KeyIndex:
    """Maps each of ``n`` different keys to its own number below ``n`` in constant time.

    Level by level, keys that have a place to themselves set its bit and the
    others go on. A key's number is the count of set bits before its own, so
    nothing but about three bits per key is stored. Keys that were never added
    get some number or -1; callers tell them apart by a stored fingerprint.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, sizes = [], []
        while len(keys):
            size = 64 * int(np.ceil(SPREAD * len(keys) / 64))
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[place]]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        return cls(bits, np.array(sizes, np.int64))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 where no level has a bit for it."""
        out, offset = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes.tolist()):
            open_ = np.flatnonzero(out < 0)
            place = self._place(keys[open_], level, size) + offset
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = (self.before[place >> 6] + below)[hit]
            offset += size
        return out
