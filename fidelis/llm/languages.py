"""Label the languages of documents, span by span.

Each word gets a score per language from its letter triples. The script of a
word narrows the languages down first. A Viterbi pass then finds the best
sequence of languages for all words, where every change of language costs a
penalty, so stray words do not break a passage and real changes show as spans.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm import words
from fidelis.sources.tables import read_table

TRIPLES = 1 << 15
SWITCH_PENALTY = 12.0
# About this many documents per language are enough to learn from.
LEARN_FROM = 20_000
LEAST_SCRIPT_SHARE = 0.01
UNKNOWN = "und"
# First code points of blocks of scripts; a script reaches to the next line.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0780: "other", 0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "other", 0x0B80: "tamil", 0x0C00: "other",
    0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin",
    0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other",
    0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0x20000: "han", 0x32000: "other",
}
NAMES = sorted(set(SCRIPTS.values()))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)), np.bool_, sys.maxunicode + 1)


def _script(points: np.ndarray) -> np.ndarray:
    block = np.searchsorted(np.array(list(SCRIPTS)), points, side="right") - 1
    return np.array([NAMES.index(n) for n in SCRIPTS.values()])[block]


@dataclass
class WordFeatures:
    """Letter triples of all words of some texts: per letter its triple, per word its first letter, per text its first word."""

    triples: np.ndarray
    letters: np.ndarray  # begins of words among the letters
    texts: np.ndarray  # begins of texts among the words, and the end
    scripts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> WordFeatures:
        # A gap before every text keeps words of different texts apart.
        joined = " " + " ".join(texts) + " "
        lowered = joined.lower()
        if len(lowered) != len(joined):  # a few characters grow when lower-cased
            texts = [t.lower() for t in texts]
            lowered = " " + " ".join(texts) + " "
        points = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        letter = _letters()[points]
        points = np.where(letter, points, np.uint64(0))
        mixed = points[:-2] * np.uint64(0x9E3779B1) + points[1:-1] * np.uint64(0x85EBCA77) + points[2:] * np.uint64(0xC2B2AE3D)
        spots = np.flatnonzero(letter[1:-1])
        triples = ((mixed[spots] * np.uint64(words.BASE)) >> np.uint64(49)).astype(np.int64)
        begin = spots[~letter[spots]]
        text_at = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        return cls(triples, np.searchsorted(spots, begin), np.searchsorted(begin, text_at), _script(points[begin + 1]))

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.letters, axis=0) if len(self.letters) else values[:0]


@dataclass
class LanguageModel:
    """Log-probabilities of letter triples (triple x language) and the scripts each language uses."""

    languages: list[str]
    log_p: np.ndarray
    uses: np.ndarray  # script x language

    def word_scores(self, found: WordFeatures) -> np.ndarray:
        scores = found.per_word(self.log_p[found.triples])
        allowed = self.uses[found.scripts]
        # A word in a script that no language uses says nothing.
        return np.where(allowed, scores, np.where(allowed.any(axis=1, keepdims=True), -1e4, 0)).astype(np.float32)


def best_sequence(scores: np.ndarray, begins: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, for all texts at once, one word of each text per step."""
    lengths = np.diff(begins)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = begins[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    stays = np.ones(scores.shape, np.bool_)
    leader = np.zeros(len(scores), np.int16)
    out = np.zeros(len(scores), np.int16)
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for step, n in enumerate(active.tolist()):
        at, held = begin[:n] + step, total[:n]
        if step:
            leader[at] = best = held.argmax(axis=1)
            change = (held[np.arange(n), best] - penalty)[:, None]
            stays[at] = held >= change
            np.maximum(held, change, out=held)
        held += scores[at]
        held -= held.max(axis=1, keepdims=True)  # keeps long texts precise
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at, now = begin[: active[step]] + step, state[: active[step]]
        out[at] = now
        state[: active[step]] = np.where(stays[at, now], now, leader[at])
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter triples and scripts of the words of each language among the rows of a task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in words.slices(batch, "text"):
            texts, langs = part["text"].cast(pa.string()).to_pylist(), part["lang"].to_pylist()
            for lang in set(langs):
                found = WordFeatures.of([t for t, name in zip(texts, langs) if name == lang])
                new = np.concatenate([np.bincount(found.triples, minlength=TRIPLES), np.bincount(found.scripts, minlength=len(NAMES))])
                counts[lang] = counts.get(lang, 0) + new
    if counts:
        place = [np.flatnonzero(c) for c in counts.values()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array(list(counts), object), [len(p) for p in place]), pa.string()),
                pa.array(np.concatenate(place), pa.int64()),
                pa.array(np.concatenate([c[p] for c, p in zip(counts.values(), place)]), pa.int64()),
            ],
            ["lang", "feature", "n"],
        )


def learn_languages(labelled: DataFrame, learn_from: int = LEARN_FROM) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``, of which rows with a null are passed over.

    About ``learn_from`` documents of each language are used, chosen by a hash
    of their id. The model has ``TRIPLES`` numbers per language, whatever the
    size of the corpus; it is what the driver receives.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"), "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sorted(sizes.items()):
        share = F.when(F.col("lang") == lang, min(1.0, learn_from / n)).otherwise(share)
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    counted = chosen.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    counts = np.zeros((TRIPLES + len(NAMES), len(languages)))
    table = counted.toArrow()
    column = {name: i for i, name in enumerate(languages)}
    counts[table["feature"].to_numpy(), [column[x] for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    triples, scripts = counts[:TRIPLES] + 0.5, counts[TRIPLES:]
    log_p = np.log(triples / triples.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, log_p, scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def _label(model: LanguageModel, penalty: float):
    span = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                langs, scores, spans = [], [], []
                found = WordFeatures.of([t or "" for t in part["text"].cast(pa.string()).to_pylist()])
                best = best_sequence(model.word_scores(found), found.texts, penalty) if model.languages else np.zeros(0, np.int16)
                sizes = np.diff(np.append(found.letters, len(found.triples)))
                for a, b in zip(found.texts[:-1].tolist(), found.texts[1:].tolist()):
                    if a == b or not model.languages:
                        langs, scores, spans = [*langs, UNKNOWN], [*scores, 0.0], [*spans, []]
                        continue
                    mine = best[a:b]
                    letters = np.bincount(mine, sizes[a:b], len(model.languages))
                    cuts = [0, *(np.flatnonzero(mine[1:] != mine[:-1]) + 1).tolist(), b - a]
                    langs.append(model.languages[int(letters.argmax())])
                    scores.append(float(letters.max() / letters.sum()))
                    spans.append([{"first_word": i, "last_word": j - 1, "lang": model.languages[mine[i]]} for i, j in zip(cuts, cuts[1:])])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    return label


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Languages of every document (``doc_id``, ``text``).

    ``spans`` lists runs of words (runs of letters, counted from 0) in one
    language; ``lang_pred`` is the language with the most letters and ``score``
    its share of them. A text without a letter, or null, is ``und`` with score 0.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    spans = "array<struct<first_word:int,last_word:int,lang:string>>"
    return texts.mapInArrow(_label(model, penalty), f"doc_id long, lang_pred string, score double, spans {spans}")


def held_out() -> Column:
    """A third of all documents, by a checksum of their id, that the model never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from the labelled documents that are not held out, and label all."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_languages(docs.filter(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
