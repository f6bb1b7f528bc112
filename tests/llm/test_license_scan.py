"""Licence names against plain Python, and licence texts with words changed."""

import random
import re

from fidelis.llm import license_scan as ls
from tests.llm.rows import SCHEMA, documents, frame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_blocks(w, templates, share):
    """Labels whose template has enough of its words in one stretch of twice its length."""
    found = set()
    for label, text in templates.items():
        t, size = set(words(text)), len(words(text))
        for i in range(0, max(len(w), 1), size):
            if len(t & set(w[i : i + 2 * size])) >= share * len(t) - 1e-9:
                found.add(label)
    return found


def test_names_and_texts(spark):
    rnd = random.Random(3)
    names = ["MIT License", "the mit\n license.", "CC-BY 4.0", "GNU General (Public) License", "ApacheKLicense", "cc by cc by", "xmit license"]
    rows = documents(20)
    for i in range(60):
        w = [rnd.choice(["free", "copy", "any", "zebra", "of", "über"]) for _ in range(rnd.choice([0, 40, 300]))]
        notice = rnd.choice([*ls.TEMPLATES.values(), ""]).split()
        notice = [x if rnd.random() > rnd.choice([0, 0.1, 0.3]) else "other" for x in notice]
        at = rnd.randrange(len(w) + 1)
        rows.append((1000 + i, " ".join(w[:at] + notice + w[at:] + [rnd.choice(names)]), "en", "a", ""))
    texts = {r[0]: r[1] for r in rows}
    got = ls.license_labels(ls.scan_licenses(frame(spark, rows))).collect()
    assert len(got) == len(rows)
    assert any(r.labels != r.base_labels for r in got)
    for r in got:
        w = words(texts[r.doc_id])
        places = [(i, label) for p, label in ls.PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        base = {label for _, label in places}
        assert (r.n_words, r.n_base) == (len(w), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted(base))
        assert r.labels == ",".join(sorted(base | brute_blocks(w, ls.TEMPLATES, ls.LEAST_SHARE))), r.doc_id
        assert 0 <= r.score <= 1


def test_empty_table(spark):
    assert ls.license_labels(ls.scan_licenses(spark.createDataFrame([], SCHEMA))).count() == 0
