"""The audit of sources against its SQL, on made-up rows and whole tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pytest

from fidelis.llm import source_divergence as S
from tests.llm import rows as made_up

SQL = Path(S.__file__).with_suffix(".sql").read_text()


def by_sql(path: str) -> list[tuple]:
    return duckdb.sql(SQL.replace("FROM documents", f"FROM '{path}'")).fetchall()


@pytest.mark.parametrize("small_blocks", [False, True])
def test_made_up_rows_equal_the_sql(spark, tmp_path, monkeypatch, small_blocks):
    rows = made_up.documents() + [(900 + i, "? 1 2", "none", f"s{i}", "") for i in range(2)] + [(910, "", "en", "quiet", "")]
    if small_blocks:  # many blocks, bundles and flushes
        for name, value in (("BLOCK_TERMS", 7), ("BUNDLE", 2), ("HELD_TERMS", 10), ("CHUNK", 5)):
            monkeypatch.setattr(S, name, value)
    docs = made_up.frame(spark, rows)
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    got = S.audit_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(by_sql(f"{tmp_path}/documents.parquet"))
    assert {r.value for r in got if r.lang == "none"} == {0}


def test_whole_tables_equal_the_sql(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        got = S.document_source_divergence(spark, folder).collect()
        assert sorted(map(tuple, got)) == sorted(by_sql(f"{folder}/documents.parquet"))


def test_no_rows(spark):
    assert S.audit_sources(made_up.frame(spark, [])).count() == 0


def test_galloping_finds_every_place():
    rnd = np.random.default_rng(5)
    for size in (0, 1, 300, 5000):
        long, short = np.unique(rnd.integers(0, 9000, size)), np.unique(rnd.integers(0, 9000, 700))
        assert (S._gallop(long, short) == np.searchsorted(long, short)).all()
