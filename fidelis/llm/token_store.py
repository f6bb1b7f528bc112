"""Store a tokenized corpus as raw id files with constant-time access by document.

A store is a folder of shards in ascending order of document id. A shard is
two files: ``<name>.ids`` holds nothing but token ids, little-endian and two or
four bytes wide, and ``<name>.index.npz`` (readable by numpy) finds a document's
ids in it. The index is a minimal perfect hash from document ids to entries;
each entry has a fingerprint that rejects ids the shard does not hold, and the
row of the document. Rows say where ids begin. A table lists the shards.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fidelis.llm.key_index import KeyIndex
from fidelis.llm.words import mix, slices
from fidelis.session import materialize, shared_dir
from fidelis.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Words, and letters without their endings, whose ids a task remembers; at most twice as many.
REMEMBERED_WORDS = 400_000
REMEMBERED_LETTERS = 250_000
TEXT_BYTES = 4 << 20  # texts encoded together, and parts of longer ones
SHARDS = "place int, path string, first_id long, last_id long, n_docs long, n_ids long"
READ_BYTES = 16 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


class Memory:
    """Values by key. When it is full, keys not used since it was last full are forgotten."""

    def __init__(self, size: int):
        self.size, self.recent, self.older = size, {}, {}

    def missing(self, keys: set) -> list:
        """Those of ``keys`` without a value; all others are then in ``recent``."""
        unknown = []
        for key in keys - self.recent.keys():
            if key in self.older:
                self.recent[key] = self.older[key]
            else:
                unknown.append(key)
        return unknown

    def forget(self) -> None:
        if len(self.recent) > self.size:
            self.recent, self.older = {}, self.recent


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class Encoder:
    """Encodes texts word by word with a tokenizer that drops white space, remembering words.

    Most new words are letters with punctuation after them. Where the tokenizer encodes the two apart and
    without case, as a sample shows at the start, letters and endings are remembered apart as well.

    What it remembers can take hundreds of megabytes, and Python workers outlive their tasks. So each task
    makes its own encoder; only the tokenizer stays with the worker.
    """

    ACCENTED = "\u00DF-\u00F6\u00F8-\u00FF"
    LETTERS_AND_END = re.compile(rf"([a-z{ACCENTED}]+)([!-&(-/:-@\[-`{{-~]*)(?= |$)|[^ ]+")

    def __init__(self, definition: str):
        self.tokenizer = _tokenizer(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words, self.letters, self.ends = Memory(REMEMBERED_WORDS), Memory(REMEMBERED_LETTERS), Memory(REMEMBERED_LETTERS)
        # How the model spells letters beyond ASCII.
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda x: [(x,)]
        self.spelling = {c: "".join(part[0] for part in spell(chr(c))) for c in range(0xDF, 0x100)}
        sample = ["Water", "sT", "re", "Llama", "\u00C9t\u00E9", "\u00FF\u00DF"]
        self.simple = all(
            self._ids([w + end])[0] == b"".join([*self._letter_ids([w.lower()]), *self._ids([end])])
            for w in sample for end in ("", ".", ",", ".,", "%%%", ")&#")
        )

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def _letter_ids(self, words: list[str]) -> list[bytes]:
        tokenize, spelling = self.tokenizer.model.tokenize, self.spelling
        ids = [[t.id for t in tokenize(w if w.isascii() else w.translate(spelling))] for w in words]
        data = np.fromiter(chain.from_iterable(ids), self.dtype).tobytes()
        stops = [n * self.dtype.itemsize for n in accumulate(map(len, ids))]
        return [data[a:b] for a, b in zip([0, *stops], stops)]

    def _learn(self, new: list[bytes]) -> None:
        if not new:
            return
        parts = self.LETTERS_AND_END.findall(b" ".join(new).decode().lower()) if self.simple else [("", "")] * len(new)
        for memory, found, ids in ((self.letters, {p[0] for p in parts}, self._letter_ids), (self.ends, {p[1] for p in parts}, self._ids)):
            unknown = memory.missing(found)
            memory.recent.update(zip(unknown, ids(unknown), strict=True))
        letters, ends = self.letters.recent, self.ends.recent
        self.words.recent.update({w: letters[a] + ends[b] for w, (a, b) in zip(new, parts, strict=True) if a})
        rest = [w for w, (a, _) in zip(new, parts) if not a]
        self.words.recent.update(zip(rest, self._ids([w.decode() for w in rest]), strict=True))
        self.letters.forget()
        self.ends.forget()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``."""
        split = [t.split() for t in texts]
        self._learn(self.words.missing(set(chain.from_iterable(split))))
        known = self.words.recent
        encoded = [b"".join([known[w] for w in words]) for words in split]
        self.words.forget()
        return encoded

    def encode_long(self, text: bytes) -> Iterator[bytes]:
        """The ids of one text of any length, in parts cut at white space."""
        at = 0
        while at < len(text):
            gap = SPACE.search(text, at + TEXT_BYTES)
            end = gap.start() if gap else len(text)
            yield self.encode([text[at:end]])[0]
            at = end


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _write_shards(folder: str, definition: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the rows of one task, already in order, to one shard; yield its line of the shard table."""
        encoder, place = Encoder(definition), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        name = f"{folder}/{place:06d}-{uuid.uuid4().hex}"  # each attempt has its own files
        ids, lengths, out = [], [], None
        for batch in batches:
            if batch.num_rows and out is None:
                system, path = _open(name)
                out = system.open_output_stream(f"{path}.ids")
            for part in slices(batch, "text", TEXT_BYTES):
                texts = [t or b"" for t in part["text"].to_pylist()]
                parts = ([p] for p in encoder.encode(texts)) if len(texts) > 1 else [encoder.encode_long(texts[0])]
                for encoded in parts:
                    lengths.append(sum(map(out.write, encoded)) // encoder.dtype.itemsize + 1)
                    out.write(end)
            ids.append(batch["doc_id"])
        if out is None:
            return
        out.close()
        ids = pa.chunked_array(ids).combine_chunks()
        system, path = _open(name)
        with system.open_output_stream(f"{path}.index.npz") as f:
            f.write(_index(ids, np.array(lengths, np.int64), encoder.dtype.itemsize))
        line = [place, name, pc.min(ids).as_py(), pc.max(ids).as_py(), len(ids), sum(lengths)]
        yield pa.RecordBatch.from_pylist([dict(zip(("place", "path", "first_id", "last_id", "n_docs", "n_ids"), line))],
                                         schema=pa.schema([("place", pa.int32()), ("path", pa.string()), ("first_id", pa.int64()),
                                                           ("last_id", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    return write


def _index(ids: pa.Array, lengths: np.ndarray, width: int) -> bytes:
    keys, first = np.unique(ids.drop_null().to_numpy(zero_copy_only=False), return_index=True)
    keys = keys.astype(np.int64).view(np.uint64)
    index = KeyIndex.build(keys)
    number = index.number(keys)
    prints, rows = np.empty(len(keys), np.uint32), np.empty(len(keys), np.int64)
    prints[number] = (mix(~keys) >> np.uint64(32)).astype(np.uint32)
    rows[number] = first + ids.null_count  # rows without an id come first
    out = io.BytesIO()
    np.savez(
        out, width=width, bits=index.bits, sizes=index.sizes, prints=prints, rows=rows, n_null=ids.null_count,
        ids=ids.fill_null(0).to_numpy(zero_copy_only=False), begins=np.concatenate([[0], np.cumsum(lengths)]),
    )
    return out.getvalue()


class Shard:
    """Reads one shard; ``find`` and ``ids_of`` take constant time per document."""

    def __init__(self, path: str):
        self.system, self.path = _open(path)
        with self.system.open_input_file(f"{self.path}.index.npz") as f:
            index = np.load(io.BytesIO(f.read()))
            self.doc_ids, self.begins, self.n_null = index["ids"], index["begins"], int(index["n_null"])
            self.prints, self.rows, self.dtype = index["prints"], index["rows"], np.dtype(f"<u{int(index['width'])}")
            self.keys = KeyIndex(index["bits"], index["sizes"])

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """The row of each document id, the first if it repeats; -1 for ids that are not here."""
        keys = doc_ids.astype(np.int64).view(np.uint64)
        number = self.keys.number(keys)
        known = number >= 0
        known[known] = self.prints[number[known]] == (mix(~keys[known]) >> np.uint64(32)).astype(np.uint32)
        return np.where(known, self.rows[np.where(known, number, 0)] if len(self.rows) else -1, -1)

    def payloads(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The token ids of ascending rows; neighbours are read from the file together."""
        width = self.dtype.itemsize
        with self.system.open_input_file(f"{self.path}.ids") as f:
            held_from = held_to = 0
            held = b""
            for row in rows.tolist():
                a, b = int(self.begins[row]) * width, int(self.begins[row + 1]) * width
                if not held_from <= a <= b <= held_to:
                    f.seek(a)
                    held = f.read(max(b - a, READ_BYTES))
                    held_from, held_to = a, a + len(held)
                yield np.frombuffer(held, self.dtype, (b - a) // width, a - held_from)

    def ids_of(self, doc_id: int) -> np.ndarray | None:
        """The token ids of one document, or None if the shard lacks it."""
        row = self.find(np.array([doc_id]))
        return next(self.payloads(row)) if row[0] >= 0 else None


def write_token_store(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into a new store; return its shard table.

    Each text is followed by ``end_id``; a null text is empty. Rows without an
    id come first and are found by scanning only. The store lies in a new
    folder of the session's shared folder. The tokenizer must drop white space
    (the vocabulary ends words itself). ``start`` counts the ids in all shards before.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/fidelis/tokens/{uuid.uuid4().hex}"
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_key"))
    # Equal ids, also missing ones, are still dealt over several shards by their text.
    ordered = texts.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
    shards = materialize(ordered.mapInArrow(_write_shards(folder, definition, end_id), SHARDS))
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            shard = Shard(path)
            ids = shard.doc_ids
            named = np.arange(len(ids)) >= shard.n_null
            rows = np.arange(len(ids))
            again = np.concatenate([[False], ids[1:] == ids[:-1]]) & named
            once = named & ~again
            rows[once] = shard.find(ids[once])
            sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in shard.payloads(rows)]
            begins, ends = shard.begins[rows], shard.begins[rows + 1]
            columns = [pa.array(ids, pa.int64(), mask=~named), start + begins, ends - begins, sums]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_store(shards: DataFrame) -> DataFrame:
    """Per document of a store: place of its first id in the whole corpus, count and CRC-32 of its ids."""
    each = shards.select("path", "start").repartition(max(1, shards.count()), "path")
    return each.mapInArrow(_read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the documents table as token ids and read it back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_token_store(write_token_store(read_table(spark, base_dir, "documents"), tokenizer))
