"""Text helpers for comparing metric formulas and names.

Formulas are compared as text, never evaluated. Normalization is a chain of
native string expressions; the similarity ratio is the gestalt
(Ratcliff/Obershelp) ratio of Python's ``difflib`` with its defaults, run in an
Arrow-batched pandas UDF. Callers apply the UDF to *distinct* normalized pairs
and join the ratios back, so repeated formulas are compared once.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Unicode white space as Python's str.isspace() sees it (Java's (?U)\s plus the
# four ASCII separators U+001C..U+001F).
_WS = r"(?U)[\s\x{1C}-\x{1F}]"

# Aggregate calls whose "name (" spelling is tightened to "name(".
TIGHTENED_CALLS = ("sum", "count", "avg")


def normalize_formula(c: Column) -> Column:
    """Normalized formula text for comparison.

    In order: null or empty gives empty; trim white space at both ends;
    lower-case; collapse white-space runs to one space; ``sum (``,
    ``count (`` and ``avg (`` lose the space; `` = `` becomes ``=``; single
    quotes become double quotes.
    """
    x = F.coalesce(c, F.lit(""))
    x = F.regexp_replace(x, f"^{_WS}+|{_WS}+$", "")
    x = F.lower(x)
    x = F.regexp_replace(x, f"{_WS}+", " ")
    for name in TIGHTENED_CALLS:
        x = F.replace(x, F.lit(f"{name} ("), F.lit(f"{name}("))
    x = F.replace(x, F.lit(" = "), F.lit("="))
    x = F.replace(x, F.lit("'"), F.lit('"'))
    return x


def name_key(c: Column) -> Column:
    """Name compared ignoring case and underscores (other characters kept)."""
    return F.replace(F.lower(c), F.lit("_"), F.lit(""))


@pandas_udf(DoubleType())
def gestalt_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised over Arrow batches: ratio of each (a, b) pair; both empty gives 1.

    The matcher indexes its second text, so rows sorted by ``b`` index each text once.
    """
    matcher = difflib.SequenceMatcher(None, "", "")
    ratios = []
    for first, second in zip(a.fillna(""), b.fillna("")):
        if second != matcher.b:
            matcher.set_seq2(second)
        matcher.set_seq1(first)
        ratios.append(matcher.ratio())
    return pd.Series(ratios, dtype="float64")
