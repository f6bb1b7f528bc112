"""The manifest against a plain-Python hash tree over the same rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from fidelis.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, up string, tree int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The last node, and for each first node the siblings (before, after) on its way there."""
    ways = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            start = i - i % 8
            for o in owners[i]:
                ways[o].append((nodes[start:i], nodes[i + 1 : start + 8]))
        owners = [sum(owners[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return (nodes or [None])[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        mine = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[0], r[3], r[2], r[4], r[1])))
        hashes = [leaf(r[0], r[3], r[2], r[4], r[1]) for r in mine]
        trees[lang] = (mine, hashes, *climb(hashes))
    root, top_ways = climb([trees[lang][2] for lang in langs])
    out = []
    for lang, top_way in zip(langs, top_ways):
        mine, hashes, subroot, ways = trees[lang]
        for r, h, way in zip(mine, hashes, ways):
            text = r[1]
            if text is not None and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded, proof = leaf(r[0], r[3], r[2], r[4], text), []
            for before, after in way + top_way:
                folded = digest(*before, folded, *after)
                proof += before + after
            out.append((r[0], h, subroot, root, digest(*proof), folded, folded == root))
    return out


def made_up(n: int) -> list[tuple]:
    rows = [(i, f"Text {i % 7} É", ["de", "en", "en", "en", "ü", None][i % 6], "s", i, "x", 1) for i in range(n)]
    return rows + [(n, None, "en", None, None, None, None), (n + 3, "", "one row only", "s", 0, None, 2)]


@pytest.mark.parametrize("rows", [
    made_up(700) + [made_up(20)[8]] * 3 + [(None, "No Id", "en", "s", 1, "", 0), (9, "Same id", "de", "s", 1, "", 0)],
    [(5, "Alone", "en", "s", 1, "", 0)],
    [(i, "One Language", "en", "s", 1, "", 0) for i in range(9)],
    [(i, "Each its own", str(i), "s", 1, "", 0) for i in range(9)],
    [],
])
def test_every_row_equals_a_tree_built_in_python(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = F.when(third, F.translate("text", manifest.UPPER, manifest.LOWER)).otherwise(F.col("text"))
    got = manifest.verify_documents(docs, changed).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows)))


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in docs.collect()]
    got = manifest.document_manifest(spark, sf0001).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))
    assert {r.verified for r in got} == {True, False}
