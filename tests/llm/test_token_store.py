"""Round trip of the token store, against encoding whole texts, and keyed access."""

import gc
import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fidelis.llm import token_store as ts
from fidelis.llm.key_index import KeyIndex
from tests.llm.rows import SCHEMA, documents, frame

FILE = os.path.join(os.environ["TOKENIZER_DIR"], ts.TOKENIZER)


def ids_of(text):
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids + [2]


def test_perfect_hash_numbers_every_key():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.random.default_rng(n).choice(1 << 62, n, replace=False).astype(np.uint64)
        assert sorted(KeyIndex.build(keys).number(keys).tolist()) == list(range(n))


def test_words_encode_as_in_whole_texts():
    # Made up to break apart in odd places.
    texts = [
        "Don't STOP, we'll re-do it... 3.14,15.", "áb ́c é,", "x y z\x1cw", "<|endoftext|> it's <|startoftext|>x,",
        "İstanbul ΣΑΣ ß.", "''s 's, .,.,", "日本語。 テスト", "\x00\x7f ok", "Ünïcode,Words.And more..", "re, ll. ve.",
    ]
    encoder = ts.Encoder(open(FILE, encoding="utf-8").read())
    assert encoder.simple
    for _ in range(2):  # new words, then remembered ones
        got = [np.frombuffer(b, encoder.dtype).tolist() for b in encoder.encode([t.encode() for t in texts])]
        assert got == [ids_of(t)[:-1] for t in texts]


def test_a_full_memory_changes_nothing(monkeypatch):
    monkeypatch.setattr(ts, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(ts, "REMEMBERED_LETTERS", 2)
    monkeypatch.setattr(ts, "TEXT_BYTES", 40)
    texts = [f"Été{i % 5}% word{chr(97 + i % 9)}, the end... {i % 3} æß ÷× naïve)" for i in range(60)]
    encoder = ts.Encoder(open(FILE, encoding="utf-8").read())
    got = [encoder.encode([t.encode()])[0] for t in texts]
    assert [np.frombuffer(b, encoder.dtype).tolist() for b in got] == [ids_of(t)[:-1] for t in texts]
    long = " ".join(texts)
    parts = list(encoder.encode_long(long.encode()))
    assert len(parts) > 20 and np.frombuffer(b"".join(parts), encoder.dtype).tolist() == ids_of(long)[:-1]


def test_round_trip_in_order(spark):
    rows = documents(30)
    shards = ts.write_token_store(frame(spark, rows), FILE)
    got = sorted(ts.read_token_store(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id is not None and r.doc_id for r in got] == sorted((r[0] is not None and r[0] for r in rows))
    texts, start = {r[0]: r[1] for r in rows}, 0
    for r in got:
        ids = ids_of(texts[r.doc_id])
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    for line in shards.filter("last_id IS NOT NULL").collect():
        shard = ts.Shard(line.path)
        assert shard.ids_of(line.last_id).tolist() == ids_of(texts[line.last_id])
        assert shard.ids_of(10**12) is None


def test_empty_table(spark):
    assert ts.read_token_store(ts.write_token_store(spark.createDataFrame([], SCHEMA), FILE)).count() == 0


def remembered(batches):
    for _ in batches:
        held = [len(x.recent) + len(x.older) for x in gc.get_objects() if type(x) is ts.Memory]
        yield pa.RecordBatch.from_pydict({"words": [sum(held)]})


def test_workers_remember_no_words_after_their_tasks(spark):
    ts.write_token_store(frame(spark, documents(30)), FILE)
    workers = spark.range(0, 64, 1, 32).mapInArrow(remembered, "words long").collect()
    assert len(workers) == 32 and {r.words for r in workers} == {0}
