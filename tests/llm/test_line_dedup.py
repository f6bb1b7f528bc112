"""Line blocks removed, against comparing and aligning every pair of documents that share a line."""

import random
from collections import Counter, defaultdict
from itertools import groupby

from fidelis.llm import line_dedup as ld
from tests.llm.rows import SCHEMA, documents, frame, words


def brute(rows):
    """Lines in blocks of enough words that any earlier document holds, and what aligning each such pair removes."""
    lines = {r[0]: [x.strip(" \t\r\v\f") for x in r[1].split("\n")] for r in rows if r[0] is not None and r[1] is not None}
    sizes = {d: [len(words(x)) for x in mine] for d, mine in lines.items()}
    holders = defaultdict(set)
    for d, mine in lines.items():
        for line in mine:
            holders[line].add(d)
    held, aligned = defaultdict(set), defaultdict(set)
    for d, mine in lines.items():
        for other in {o for line in mine if line for o in holders[line] if o < d}:
            aligned[d] |= set(ld.repeated_lines(lines[other], mine, sizes[d]))
            for shift in range(-len(mine) + 1, len(lines[other])):
                same = [j for j in range(len(mine)) if 0 <= j + shift < len(lines[other]) and mine[j] == lines[other][j + shift]]
                for _, block in groupby(enumerate(same), key=lambda x: x[1] - x[0]):
                    block = [j for _, j in block]
                    if sum(sizes[d][j] for j in block) >= ld.LEAST_WORDS:
                        held[d] |= set(block)
    return held, aligned


def test_patience_alignment():
    assert ld.patience_matches(list("abcxyz"), list("xyzabc")) in ([(0, 3), (1, 4), (2, 5)], [(3, 0), (4, 1), (5, 2)])
    assert ld.patience_matches(list("abcde"), list("aXcYe")) == [(0, 0), (2, 2), (4, 4)]
    rnd = random.Random(1)
    for _ in range(300):
        a, b = ([rnd.choice("abcdefgh") for _ in range(rnd.randrange(12))] for _ in "ab")
        got = ld.patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in got)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(got, got[1:]))


def test_removes_copied_blocks_only(spark):
    rnd = random.Random(8)
    stock = [" ".join(f"l{k}w{i}" for i in range(rnd.choice([2, 6, 15]))) for k in range(60)]
    rows = documents(15)
    for i in range(120):
        text = ["a standard line that very many documents hold word for word"] * (i % 2)
        for _ in range(rnd.randrange(4)):
            a = rnd.randrange(60)
            text += [f"own line {rnd.random()}", *stock[a : a + rnd.randrange(6)], rnd.choice(["", "  "])]
        rows.append((1000 - i, "\n".join(text), "en", "a", ""))
    unique = [r for i, r in enumerate(rows) if r not in rows[:i]]
    removed, aligned = brute(rows)
    assert all(aligned[d] <= removed[d] for d in aligned)
    got = ld.remove_repeated_lines(frame(spark, rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    texts = {r[0]: r[1] for r in unique}
    assert sum(map(len, removed.values())) > 50
    for r in got:
        gone = removed.get(r.doc_id, set())
        text = texts[r.doc_id]
        assert r.n_removed == len(gone)
        assert r.kept_text == (None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))


def test_a_long_line_goes_however_many_documents_hold_it(spark):
    frequent, rare = (f"this {kind} line is the same in every document that holds it" for kind in ("frequent", "rare"))
    rows = [(i, f"own {i}\n{frequent if i < 30 else rare}", "en", "a", "") for i in range(33)]
    got = {r.doc_id: r.n_removed for r in ld.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {i: int(i not in (0, 30)) for i in range(33)}


def test_a_block_goes_whose_lines_stand_scattered_in_earlier_documents(spark):
    texts = ["one short line here\nown a", "own b\nanother five word line here", *["one short line here\nanother five word line here\nown " + x for x in "cd"]]
    got = ld.remove_repeated_lines(frame(spark, [(i, x, "en", "a", "") for i, x in enumerate(texts)])).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: 0, 1: 0, 2: 0, 3: 2}


def test_empty_table(spark):
    assert ld.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
