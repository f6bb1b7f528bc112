"""Writing JSON interchange documents from DataFrames.

A document is made of sections (arrays of entries, or maps keyed by name) and
a few scalar fields. Every section is written in parallel as its own
JSON-lines dataset. The whole document is written as text parts: joined in
path order they are one valid JSON document, however many entries it has, and
no task sees more than its own share of them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.sources.tables import finished_attempt, write_json_once, write_snapshot

KEEP_NULLS = {"ignoreNullFields": "false"}


def _entries(stored: DataFrame, keyed_by: str | None) -> DataFrame:
    """JSON text of every entry (``value``) and something unique to it (``at``).

    A map has one entry per key, the greatest where a key repeats, and none for a null key.
    """
    columns = [c for c in stored.columns if c != "_entry"]
    if keyed_by is None:
        return stored.select(F.col("_entry").alias("at"), F.to_json(F.struct(*columns), KEEP_NULLS).alias("value"))
    one = stored.filter(F.col(keyed_by).isNotNull()).groupBy(F.col(keyed_by).alias("at")).agg(F.max(F.struct(*columns)).alias("entry"))
    braced = F.to_json(F.create_map("at", "entry"), KEEP_NULLS)
    return one.select("at", F.substr(braced, F.lit(2), F.length(braced) - 2).alias("value"))


def write_document(
    sections: dict[str, tuple[DataFrame, str | None]],
    scalars: dict[str, object],
    out_dir: str,
) -> dict[str, int]:
    """Write each section as JSON lines, and the whole document as text parts.

    ``sections`` maps a section name to (entries, key column or None for an
    array). The document is the files ``document/attempt=*/piece=*/part-*``,
    joined in that order. Returns the entry count of each section.
    """
    counts, pieces = {}, []
    between = "{" + "".join(f"{json.dumps(k)}: {json.dumps(v, ensure_ascii=False)}, " for k, v in scalars.items())
    fixed = []
    for number, (name, (df, key)) in enumerate(sections.items()):
        stored = write_snapshot(df.withColumn("_entry", F.monotonically_increasing_id()), f"{out_dir}/sections/{name}")
        counts[name] = stored.count()
        write_json_once(stored.drop("_entry"), f"{out_dir}/jsonl/{name}")
        fixed.append((_piece(number, 0), f"{between}{json.dumps(name)}: {'{' if key else '['}"))
        between = "}, " if key else "], "
        # The first entry stands alone, so that all others can follow a comma in any order.
        entries = _entries(stored, key)
        first = entries.agg(F.min("at")).first()[0]
        pieces.append(entries.filter(F.col("at") == first).select(F.lit(_piece(number, 1)).alias("piece"), "value"))
        rest = entries.filter(F.col("at") != first)
        pieces.append(rest.select(F.lit(_piece(number, 2)).alias("piece"), F.concat(F.lit(", "), "value").alias("value")))
    fixed.append((_piece(len(sections), 0), between.replace(", ", "}") if sections else between.rstrip(", ") + "}"))
    whole = df.sparkSession.createDataFrame(fixed, "piece string, value string")
    for piece in pieces:
        whole = whole.unionByName(piece)
    if finished_attempt(df.sparkSession, f"{out_dir}/document") is None:
        whole.write.partitionBy("piece").text(f"{out_dir}/document/attempt={uuid.uuid4().hex}")
    return counts


def _piece(section: int, place: int) -> str:
    return f"{section:03d}-{place}"
