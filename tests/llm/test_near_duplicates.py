"""Near-duplicate groups against comparing all pairs of full shingle sets."""

import random

from fidelis.llm import near_duplicates as nd
from tests.llm.rows import SCHEMA, documents, frame, words


def shingles(text):
    w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def components(texts):
    sets = {d: shingles(t) for d, t in texts.items()}
    low = {d: d for d in sets}
    changed = True
    pairs = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            if (low[a], low[b]) != (m, m):
                low[a] = low[b] = m
                changed = True
    return low, sets


def edited_copies(seed):
    rnd = random.Random(seed)
    rows = []
    for group in range(8):
        base = [f"w{rnd.randrange(900)}" for _ in range(rnd.choice([6, 40, 150]))]
        for _ in range(rnd.choice([2, 12, 30])):
            w = [x if rnd.random() > rnd.choice([0, 0.01, 0.04]) else f"W{rnd.randrange(900)}" for x in base]
            rows.append((1000 + len(rows), " ".join(w), "en", "a", ""))
    return rows


def test_matches_all_pairs(spark, monkeypatch):
    rows = documents(30) + edited_copies(4)
    want, sets = components({r[0]: r[1] for r in rows if r[0] is not None})
    for block in (nd.BLOCK_SHINGLES, 700):
        monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
        got = nd.near_duplicate_groups(frame(spark, rows)).collect()
        assert len(got) == len(rows)
        for r in got:
            if r.doc_id is None:
                assert r.component_id is None and r.kept
            else:
                assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_one_document_of_each_group_stays(spark):
    rows = documents(10) + edited_copies(5)
    docs = frame(spark, rows)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    want, _ = components({r[0]: r[1] for r in rows if r[0] is not None})
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert kept.filter("doc_id IS NULL").count() == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nd.near_duplicate_groups(empty).count() == 0
    assert nd.drop_near_duplicates(empty).count() == 0
