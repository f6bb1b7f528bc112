"""Benchmark passages against comparing every window with every item."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fidelis.llm import decontamination as dc
from tests.llm.rows import SCHEMA, documents, frame, words


def weighted(items):
    held = {}
    for s in items.values():
        for g in s:
            held[g] = held.get(g, 0) + 1
    return lambda grams: sum(np.log1p(len(items) / held.get(g, 1)) for g in grams)


def grams(w):
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def test_index_returns_all_within_the_radius():
    rnd = np.random.default_rng(3)
    stored = rnd.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rnd.choice(63, rnd.integers(0, 25), replace=False)) for _ in range(300)], np.uint64)
    queries = stored ^ flips
    got = set(zip(*(x.tolist() for x in dc.HammingIndex(stored).within(queries))))
    assert got == {(i, j) for i in range(300) for j in range(300) if bin(int(queries[i] ^ stored[j])).count("1") <= dc.RADIUS}


@pytest.mark.parametrize("item_bytes", [dc.ITEM_BYTES, 2500])
def test_finds_copies_and_near_copies(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(dc, "ITEM_BYTES", item_bytes)  # one block of items, or several
    rnd = random.Random(5)
    texts = {k: [f"q{rnd.randrange(400)}" for _ in range(rnd.choice([3, 5, 16, 38, 60, 150]))] for k in range(40)}
    texts |= {50: "which of the following is right".split() + texts[1] * 2, 51: []}
    rows = documents(15)
    for i in range(250):
        w = [f"own{rnd.randrange(500)}" for _ in range(rnd.randrange(80))]
        item = [x.upper() if rnd.random() < 0.97 else "changed" for x in texts[rnd.randrange(40)]]
        cut = rnd.choice([0, 0, 1, len(item) // 2])
        at = rnd.randrange(len(w) + 1)
        rows.append((1000 + i, " ".join(w[:at] + item[cut:] + w[at:]), "en", "a", ""))
        rows.append((2000 + i, " ".join(texts[i % 40][rnd.randrange(1 + len(texts[i % 40]) // 3) :]), "en", "a", ""))
    bench = spark.createDataFrame([(k, " ".join(w) or None) for k, w in texts.items()], "item_id long, text string")
    items = {k: grams(w) for k, w in texts.items() if len(w) >= 5}
    weight, want = weighted(items), {}
    for r in rows:
        w = words((r[1] or "").lower())
        for k, own in items.items():
            n = len(texts[k])
            near = {i for i in range(max(len(w) - n + 1, 1)) if own & grams(w[i : i + n])} if own & grams(w) else ()
            best = max((weight(own & g) / weight(own | g) for g in (grams(w[i : i + n]) for i in near)), default=0)
            if round(best, 12) >= 0.75:
                want[r[0], k] = best
    long_ones = {d for d, _ in want}
    short = {k: w for k, w in texts.items() if 0 < len(w) < 5}
    for r in rows:
        w = words((r[1] or "").lower())
        want |= {(r[0], k): 1.0 for k, own in short.items() if any(w[i : i + len(own)] == own for i in range(len(w)))}
    assert short and len(long_ones) < len({d for d, _ in want})
    docs = frame(spark, rows)
    found = dc.find_benchmark_passages(docs, bench)
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert len(want) > 60 and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    clean = dc.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert clean.count() == len(rows) - len(long_ones)


def test_a_text_shorter_than_the_item_matches(spark):
    item = [f"word{i}" for i in range(59)]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "another item of some length")], "item_id long, text string")
    docs = frame(spark, [(k, " ".join(item[:-k]), "en", "a", "") for k in (1, 13, 14, 50)])
    got = {r.doc_id: (r.item_id, r.first_word, r.last_word) for r in dc.find_benchmark_passages(docs, bench).collect()}
    assert got == {1: (1, 0, 57), 13: (1, 0, 45)}


def test_empty_tables(spark):
    docs, none = frame(spark, documents(3)), spark.createDataFrame([], "item_id long, text string")
    assert dc.find_benchmark_passages(docs, none).count() == 0
    assert dc.drop_contaminated(docs, none).count() == docs.count()
    bench = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert dc.find_benchmark_passages(spark.createDataFrame([], SCHEMA), bench).count() == 0
