"""Language labels: held-out accuracy, the best sequence against trying all, mixed and odd texts."""

from itertools import product

import numpy as np

from fidelis.llm import languages as lg
from fidelis.sources.tables import read_table


def test_best_sequence_is_the_best_of_all():
    rnd = np.random.default_rng(2)
    for lengths in ([3, 0, 6, 1], [0], [5, 5], []):
        begins = np.concatenate([[0], np.cumsum(lengths)]).astype(int)
        scores = rnd.normal(0, 3, (begins[-1], 3)).astype(np.float32)
        got = lg.best_sequence(scores, begins, 2.0)
        for a, b in zip(begins[:-1], begins[1:]):
            def value(s, a=a):
                return sum(scores[a + i, x] for i, x in enumerate(s)) - 2.0 * sum(x != y for x, y in zip(s, s[1:]))
            if a < b:
                assert value(got[a:b]) >= max(map(value, product(range(3), repeat=b - a))) - 1e-4


def test_held_out_accuracy(spark, sf001):
    rows = lg.document_languages(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    held = rows.filter("held_out").collect()
    assert len(held) > 200 and sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)


def test_spans_scripts_and_odd_texts(spark):
    # Made-up labels: a few phrases per language are enough here.
    learn = {"en": "the thing that she thought was with this", "de": "der schöne und das ich nicht auch schon", "ru": "это что она была как все"}
    rows = [(i, t, lang) for i, (lang, t) in enumerate(learn.items())] + [(9, None, "xx"), (10, "no label", None)]
    schema = "doc_id long, text string, lang string"
    model = lg.learn_languages(spark.createDataFrame(rows, schema))
    assert sorted(model.languages) == ["de", "en", "ru"]
    mixed = " ".join([learn["en"]] * 3 + [learn["de"]] * 3)
    texts = {1: mixed, 2: None, 3: "12 !? 3", 4: "", 5: "она", 6: "λόγος", 7: "İ " * 10, None: "the thing"}
    docs = spark.createDataFrame([(i, t, "lie") for i, t in texts.items()], schema)
    got = {r.doc_id: r for r in lg.label_languages(docs, model).collect()}
    assert [(s.first_word, s.last_word, s.lang) for s in got[1].spans] == [(0, 23, "en"), (24, 47, "de")]
    assert all((got[i].lang_pred, got[i].score, got[i].spans) == ("und", 0.0, []) for i in (2, 3, 4))
    assert got[5].lang_pred == "ru" and got[6].lang_pred in model.languages and got[None].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert lg.label_languages(docs, lg.learn_languages(docs)).first().lang_pred == "und"
    assert lg.label_languages(docs.limit(0), lg.learn_languages(docs)).count() == 0
