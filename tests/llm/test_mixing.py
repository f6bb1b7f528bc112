"""Mixing weights against a plain model: targets, exact budgets, whole passes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fidelis.llm import mixing
from tests.llm.rows import SCHEMA, documents, frame, words


def targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Share out by weight, cap, and share the excess again until no source is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        rest = total - sum(capped.values())
        free = [s for s in order if s not in capped]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: most * sizes[s] for s in above}


def test_targets_and_budgets(spark):
    rows = documents()
    got = mixing.words_taken(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(words(r[1]))
    want, taken = targets(sizes), Counter()
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 3 for s in sizes)
    again = mixing.words_taken(frame(spark, rows[::-1])).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_mixed_corpus_holds_the_words_taken(spark):
    rows = documents()
    docs = frame(spark, rows)
    plan = {r.doc_id: r.taken for r in mixing.words_taken(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    texts, taken = {r[0]: r[1] or "" for r in rows}, Counter()
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text or "")
        taken[r.doc_id] += len(words(r.text))
    repeats = Counter(r[0] for r in rows)
    assert all(taken[d] == plan[d] * repeats[d] for d in plan)


def test_empty_table_and_texts_without_words(spark):
    assert mixing.words_taken(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, "en", "a", ""), (2, " ", "en", None, "")], SCHEMA)
    assert [(r.target, r.taken) for r in mixing.words_taken(blank).collect()] == [(0.0, 0), (0.0, 0)]
    assert mixing.mix_documents(blank.withColumn("n", F.lit(1))).count() == 0
