"""A tamper-evident manifest of a dataset: one hash tree per language, joined under one root.

Every document is a leaf. Neighbouring nodes are hashed together in runs of
eight until one node is left per language; those nodes, in order of language,
are hashed together in the same way to the root. All levels are stored as rows
that name the run above them, so a recursive query can climb from any leaf to
the root: it shows which siblings prove the leaf, and which root a changed
document would give.

Node hashes are SHA-256 over the hexadecimal text of the nodes below, joined.
Rows keep them as bytes; the nodes of a run lie in one value, 32 bytes each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fidelis.functions.ids import dense_numbers
from fidelis.llm.columns import small
from fidelis.session import materialize
from fidelis.sources.tables import read_table

FAN = 8  # nodes hashed together
WIDTH = 32  # bytes of a hash
TOP = -1  # the tree over the languages
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def leaf_hash(*values: Column) -> Column:
    """Hash of a record. Each value is its byte count, a colon and its text, or ``-`` for null,
    so that no two different records are hashed over the same bytes."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_text(node: Column) -> Column:
    return F.lower(F.hex(node))


def joined_hash(nodes: Column) -> Column:
    """The node above a run of nodes."""
    return F.unhex(F.sha2(as_text(nodes), 256))


def _others(nodes: Column, place: Column) -> tuple[Column, Column]:
    """The nodes of a run before and after one place."""
    return F.substring(nodes, F.lit(1), place * WIDTH), F.substring(nodes, (place + 1) * WIDTH + 1, F.lit(FAN * WIDTH))


def _run_of(tree: Column, level: int, place: Column) -> Column:
    """Key of the run that holds a node."""
    run = F.floor(place / FAN).cast("long")
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), run.alias("run"))


def build_levels(nodes: DataFrame, most: int) -> DataFrame:
    """Hash the nodes of each tree together, level by level, and store the runs of all levels.

    ``nodes``: tree, place (0 to size - 1), size (nodes of the tree, ``most`` at most), hash. A run has its key,
    its nodes, and in ``up`` and ``at`` the run and the place in it where the node above stands; these are null
    for the last run of a tree. A tree of one node has no runs. Each level has an eighth of the rows below it.
    """
    runs, level = None, 0
    while runs is None or most > 1:
        members = F.sort_array(F.collect_list(F.struct("place", F.hex("hash").alias("hash"))))["hash"]
        grouped = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("run"))
        built = grouped.agg(F.unhex(F.array_join(members, "")).alias("nodes"), F.ceil(F.max("size") / FAN).alias("size"))
        if level == 0:
            built = materialize(built)
        more = built.select(
            _run_of(F.col("tree"), level, F.col("run") * FAN).alias("key"), "nodes",
            F.when(F.col("size") > 1, _run_of(F.col("tree"), level + 1, F.col("run"))).alias("up"),
            F.when(F.col("size") > 1, F.col("run") % FAN).cast("int").alias("at"),
        )
        runs = more if runs is None else runs.union(more)
        nodes = built.select("tree", F.col("run").alias("place"), "size", joined_hash(F.col("nodes")).alias("hash"))
        most, level = -(-most // FAN), level + 1
    return materialize(runs) if level > 1 else runs


# From each run of leaves up to the root. ``found`` holds, for each leaf of the run, the hash that the leaf
# gives at the height reached; ``proof`` the siblings met on the way, which the leaves of a run share.
CLIMB = """
WITH RECURSIVE climb (tree, nodes, leaves, found, proof, up, at) AS (
    SELECT tree, nodes, leaves, found, proof, up, at FROM {start}
  UNION ALL
    SELECT c.tree, c.nodes, c.leaves,
           transform(c.found, f -> unhex(sha2(lower(hex(concat(
               substring(r.nodes, 1, c.at * 32), f, substring(r.nodes, (c.at + 1) * 32 + 1)))), 256))),
           concat(c.proof, substring(r.nodes, 1, c.at * 32), substring(r.nodes, (c.at + 1) * 32 + 1)),
           r.up, r.at
    FROM climb c JOIN {runs} r ON c.up = r.key
)
SELECT tree, nodes, leaves, found, proof FROM climb WHERE up IS NULL LIMIT ALL
"""


def verify_documents(docs: DataFrame, changed_text: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check each document, with ``changed_text`` as its text, against it.

    Returns per row: doc_id, leaf, subroot (the node of its language), root, proof_sha256 (hash of all
    siblings from the leaf to the root), folded_root (the root that follows from the text given and the
    stored siblings) and verified (whether that is the stored root).

    Rows of a language are ordered by doc_id, null first, then by their hash, so repeated rows and ids
    are leaves of their own and reruns agree. Null languages form a language. A null value differs from an
    empty one. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(*LEAF_COLUMNS)
    values = [F.col(c) for c in LEAF_COLUMNS[:-1]]
    # Stored, so that texts are read and hashed once.
    hashed = materialize(docs.select(
        "doc_id", "lang", leaf_hash(*values, F.col("text")).alias("hash"), leaf_hash(*values, changed_text).alias("changed")
    ))
    leaves = dense_numbers(hashed, ["lang", "doc_id", "hash"], 0, "number")
    langs = leaves.groupBy(F.col("lang").alias("_lang")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    # One row per language; their first numbers follow the order of languages.
    langs = small(materialize(langs.withColumn("tree", F.row_number().over(Window.orderBy("first")).cast("long") - 1)))
    n_langs, most = langs.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves = leaves.join(langs, F.col("lang").eqNullSafe(F.col("_lang"))).withColumn("place", F.col("number") - F.col("first"))

    runs = build_levels(leaves.select("tree", "place", "size", "hash"), most)
    lone = leaves.where("size = 1").select("tree", F.col("hash").alias("subroot"))
    subroots = materialize(runs.where("up IS NULL").select("key.tree", joined_hash(F.col("nodes")).alias("subroot")).union(lone))
    top = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("place"), F.lit(n_langs).alias("size"), F.col("subroot").alias("hash"))
    top_runs = build_levels(top, n_langs)
    root = top_runs.where("up IS NULL").select(joined_hash(F.col("nodes")).alias("root"))
    if n_langs <= 1:
        root = subroots.select(F.col("subroot").alias("root"))
    # The last run of a language goes on in the tree over the languages.
    into_top = F.when(F.lit(n_langs > 1), _run_of(F.lit(TOP), 0, F.col("tree")))
    at_top = F.when(F.lit(n_langs > 1), (F.col("tree") % FAN).cast("int"))
    runs = runs.withColumn("tree", F.col("key.tree")).select(
        "key", "nodes", F.coalesce("up", into_top).alias("up"), F.coalesce("at", at_top).alias("at")
    ).union(top_runs)

    record = F.struct((F.col("place") % FAN).cast("int").alias("at"), "doc_id", "hash", "changed")
    bottom = leaves.groupBy("tree", "size", F.floor(F.col("place") / FAN).alias("run")).agg(
        F.sort_array(F.collect_list(record)).alias("leaves")
    )
    bottom = bottom.withColumn("nodes", F.unhex(F.array_join(F.transform("leaves", lambda x: F.hex(x["hash"])), "")))

    def fold(leaf: Column) -> Column:
        before, after = _others(F.col("nodes"), leaf["at"])
        return F.when(F.col("size") == 1, leaf["changed"]).otherwise(joined_hash(F.concat(before, leaf["changed"], after)))

    height_left = F.col("size") > FAN
    start = bottom.select(
        "tree", "nodes", F.transform("leaves", lambda x: F.struct(x["doc_id"].alias("doc_id"), x["hash"].alias("hash"))).alias("leaves"),
        F.transform("leaves", fold).alias("found"), F.unhex(F.lit("")).alias("proof"),
        F.when(height_left, _run_of(F.col("tree"), 1, F.col("run"))).otherwise(into_top).alias("up"),
        F.when(height_left, (F.col("run") % FAN).cast("int")).otherwise(at_top).alias("at"),
    )
    climbed = docs.sparkSession.sql(CLIMB, start=start, runs=runs)

    each = climbed.join(small(subroots), "tree").crossJoin(F.broadcast(root))  # one row
    each = each.select("nodes", "proof", "subroot", "root", F.posexplode(F.arrays_zip("leaves", "found")).alias("at", "leaf"))
    before, after = _others(F.col("nodes"), F.col("at"))
    return each.select(
        F.col("leaf.leaves.doc_id").alias("doc_id"),
        as_text(F.col("leaf.leaves.hash")).alias("leaf"),
        as_text(F.col("subroot")).alias("subroot"),
        as_text(F.col("root")).alias("root"),
        F.sha2(as_text(F.concat(before, after, "proof")), 256).alias("proof_sha256"),
        as_text(F.col("leaf.found")).alias("folded_root"),
        (F.col("leaf.found") == F.col("root")).alias("verified"),
    )


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the documents table, checked with the letters A-Z of about every third text lower-cased."""
    every_third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = F.when(every_third, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return verify_documents(read_table(spark, base_dir, "documents"), changed)
