"""Small documents made up for the tests, odd ones among them, and the words rule in plain Python."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """Random texts from a small vocabulary, copies, and rows with nulls, no words or odd characters."""
    rnd = random.Random(seed)
    vocabulary = ["the", "über", "law", "İx", "a#b", "42", "Zo", "été", "n", "kite", "ox"]
    rows = []
    for i in range(n):
        text = "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", "\n", "\t ", "\r\n"]) for _ in range(rnd.choice([3, 30, 90, 200])))
        rows.append((i, text, rnd.choice(["en", None]), rnd.choice(["a", "a", "b", "ü", None]), "x"))
    long_text = " ".join(rnd.choice(vocabulary) + str(rnd.randrange(50)) for _ in range(30_000))
    rows += [(n, None, None, None, None), (n + 1, "", "en", "a", ""), (n + 2, " \n\t", "en", "c", ""), (n + 3, long_text, "en", "b", "")]
    rows += [(n + 4 + k, rows[3][1], "en", "a", "") for k in range(5)]
    rows += [rows[5], rows[5], (None, "no id but some words here", "en", "b", "")]
    return rows


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
