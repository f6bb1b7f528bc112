"""Find licence names and licence texts in documents.

Names are short phrases that must stand word for word. Licence texts are found
by set similarity: a block of a document matches a template if it holds at
least a given share of the template's different words. Templates keep their
words in order of how rare they are in the corpus, so that a few rare words
decide which templates a document can match at all.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.llm.columns import let
from fidelis.sources.tables import read_table

# Licence names and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# The usual notices of common licences, by label.
TEMPLATES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
LEAST_SHARE = 0.8
MATCH = "array<struct<label:string,first_word:int,last_word:int,share:double>>"


def _words(text: Column) -> Column:
    """Runs of a-z, 0-9 and non-ASCII characters, after lower-casing; null text has none."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def template_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def rarest_first(docs: DataFrame, templates: dict[str, str]) -> list[str]:
    """All words of the templates, those in the fewest documents first.

    The result is as long as the templates, whatever the size of the corpus.
    """
    vocabulary = sorted({w for text in templates.values() for w in template_words(text)})
    held = docs.select(F.explode(F.array_intersect(_texts(vocabulary), _words(F.col("text")))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _phrase_places(w: Column, phrases: dict[str, str]) -> Column:
    """Every place of a phrase as (start word, label); long texts without one cost a plain text search."""
    joined = F.concat(F.lit(" "), F.array_join(w, " "), F.lit(" "))

    def places(text: Column) -> Column:
        return F.concat(*[_places_of(w, text, phrase, label) for phrase, label in phrases.items()])

    return let(joined, places)


def _places_of(w: Column, text: Column, phrase: str, label: str) -> Column:
    parts = phrase.split(" ")

    def stands_at(i: Column) -> Column:
        return reduce(and_, [F.get(w, i + k).eqNullSafe(F.lit(part)) for k, part in enumerate(parts)])

    at = F.filter(F.sequence(F.lit(0), F.size(w) - 1), stands_at)
    hits = F.transform(at, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))
    return F.when(text.contains(f" {phrase} "), hits).otherwise(F.array().cast("array<struct<at:bigint,label:string>>"))


def _template_blocks(w: Column, label: str, template: list[str], ordered: list[str], least_share: float) -> Column:
    """Blocks of a document that hold ``least_share`` of the different words of one template.

    Blocks are twice as long as the template and start every template length,
    so each stretch of the template's length lies whole in one of them. A
    match needs ``need`` of the ``ordered`` words, so it holds one of the
    ``len(ordered) - need + 1`` rarest; documents without any are passed over.
    """
    length, n = len(template), len(ordered)
    need = math.ceil(least_share * n - 1e-9)
    rarest = _texts(ordered[: n - need + 1])

    def block(i: Column) -> Column:
        inside = F.slice(w, i + 1, 2 * length)

        def judged(shared: Column) -> Column:
            # Words before the rarest shared one are missing, which bounds what can still be shared.
            possible = n - F.array_position(_texts(ordered), F.get(shared, F.lit(0))) + 1
            held = F.when((F.size(shared) == 0) | (possible < need), 0).otherwise(F.size(F.array_intersect(_texts(ordered), inside)))
            return F.struct(
                F.lit(label).alias("label"), i.cast("int").alias("first_word"),
                (i + F.size(inside) - 1).cast("int").alias("last_word"), (held / n).alias("share"),
            )

        return let(F.array_intersect(rarest, inside), judged)

    # The last block may be shorter, but never too short to hold enough words.
    starts = F.sequence(F.lit(0), F.size(w) - need, F.lit(length))
    blocks = F.filter(F.transform(starts, block), lambda b: b["share"] * n > need - 0.5)
    may_match = (F.size(w) >= need) & F.arrays_overlap(w, rarest)
    return F.when(may_match, blocks.cast(MATCH)).otherwise(F.array().cast(MATCH))


def _all_blocks(w: Column, templates: dict[str, str], order: list[str], least_share: float) -> Column:
    rank = {word: i for i, word in enumerate(order)}
    found = [F.array().cast(MATCH)]
    for label, text in templates.items():
        template = template_words(text)
        found.append(_template_blocks(w, label, template, sorted(set(template), key=rank.__getitem__), least_share))
    return F.concat(*found)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """Licence names and texts of every document.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty. Returns per
    row ``n_words``, the ``places`` of names (start word and label) and the
    ``blocks`` that match a template (label, first and last word, share).
    Overlapping blocks around one licence text are all listed.
    """
    order = rarest_first(docs, templates) if templates else []
    found = let(
        _words(F.col("text")),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _phrase_places(w, phrases).alias("places"),
            _all_blocks(w, templates, order, least_share).alias("blocks"),
        ),
    )
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def license_labels(found: DataFrame) -> DataFrame:
    """One line per document from ``scan_licenses``: counts, first and last name, labels.

    ``score`` is 1 where a licence is named, else the best share of a template.
    """
    starts, named = F.col("places.at"), F.array_sort(F.array_distinct(F.col("places.label")))
    every = F.array_sort(F.array_union(F.col("places.label"), F.col("blocks.label")))
    best = F.coalesce(F.array_max("blocks.share"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(named, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"), F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """``license_labels`` for the documents table."""
    return license_labels(scan_licenses(read_table(spark, base_dir, "documents")))
