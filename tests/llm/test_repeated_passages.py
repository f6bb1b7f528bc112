"""Removed passages against a plain search of all windows."""

import random

from fidelis.llm import repeated_passages as rp
from tests.llm.rows import SCHEMA, documents, frame, words


def brute(rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        w = words(r[1])
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), r[0])
    out = []
    for r in rows:
        w, gone = words(r[1]), set()
        for i in range(len(w) - 49):
            holder = first[tuple(w[i : i + 50])]
            if holder is not None and (r[0] is None or holder < r[0]):
                gone |= set(range(i, i + 50))
        out.append((r[0] is None, r[0] or 0, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def test_matches_plain_search(spark):
    rnd = random.Random(6)
    passages = [[f"p{k}x{i % 40}" for i in range(n)] for k, n in enumerate([49, 50, 51, 130, 400])]
    rows = documents(20)
    for i in range(70):
        w = []
        for _ in range(rnd.randrange(4)):
            p = rnd.choice(passages)
            a = rnd.choice([0, 0, 3])
            w += [f"own{rnd.randrange(1000)}" for _ in range(rnd.randrange(30))] + p[a:]
        rows.append((1000 - i, " ".join(w), "en", "a", ""))
    rows += [(None, " ".join(passages[3]), "en", "a", ""), (2000, " ".join(passages[4] * 3), "en", "a", "")]
    for parts in (1, 12):  # equal windows in one call, or in different ones
        got = rp.remove_repeated_passages(frame(spark, rows).repartition(parts)).collect()
        assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in got) == brute(rows)


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
