"""The metric catalog: lookups, search, constraint checks, bulk changes and cascades.

Catalog tables are plain Parquet snapshots. Changes are applied as set
operations over whole tables (joins, anti joins, ordered aggregates) and
written as new snapshots; nothing is updated row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fidelis.functions.ids import dense_numbers

SOURCE_TYPES = ("snowflake", "tableau", "database", "api", "file", "other")
DEFINITION_TYPES = ("metric", "dimension", "relationship")
TRUST_LEVEL_NAMES = ("verified", "high", "medium", "low", "untrusted")
TRUST_SCORE_COLUMNS = (
    "overall_score", "completeness_score", "accuracy_score", "consistency_score",
    "timeliness_score", "validity_score", "uniqueness_score",
)

# Fields of a metric that a change request may set, and the defaults of a new metric.
METRIC_FIELDS = ("display_name", "description", "formula", "data_type", "category", "owner", "tags", "is_active")


def metric_defaults(name: Column) -> dict[str, Column]:
    return {
        "display_name": name,
        "description": F.lit(""),
        "formula": F.lit(""),
        "data_type": F.lit("numeric"),
        "category": F.lit(""),
        "owner": F.lit(""),
        "tags": F.array().cast("array<string>"),
        "is_active": F.lit(True),
    }


def search_metrics(metrics: DataFrame, term: str) -> DataFrame:
    """Metrics whose name, description or a tag contains ``term``, ignoring case."""
    t = F.lower(F.lit(term))
    hit = (
        F.coalesce(F.contains(F.lower(F.col("name")), t), F.lit(False))
        | F.coalesce(F.contains(F.lower(F.col("description")), t), F.lit(False))
        | F.coalesce(F.exists(F.col("tags"), lambda x: F.contains(F.lower(x), t)), F.lit(False))
    )
    return metrics.where(hit).select("metric_id", "name")


def enriched_definitions(definitions: DataFrame, metrics: DataFrame, systems: DataFrame) -> DataFrame:
    """Every definition with its metric and system names (null when unknown)."""
    m = metrics.select(F.col("metric_id").alias("_m"), F.col("name").alias("metric_name"))
    s = systems.select(F.col("system_id").alias("_s"), F.col("name").alias("system_name"))
    return (
        definitions.join(m, F.col("metric_id") == F.col("_m"), "left")
        .join(s, F.col("source_id") == F.col("_s"), "left")
        .select("definition_id", "metric_id", "metric_name", "source_id", "system_name", "local_name")
    )


def metric_source_counts(metrics: DataFrame, definitions: DataFrame, systems: DataFrame) -> DataFrame:
    """Definitions per metric (0 if none), listing each system's name and stored flag."""
    s = systems.select(F.col("system_id").alias("_s"), F.col("name").alias("_name"))
    d = definitions.join(s, F.col("source_id") == F.col("_s"), "left").groupBy(F.col("metric_id").alias("_m")).agg(
        F.count(F.lit(1)).alias("source_count"),
        F.array_sort(F.collect_list(F.struct(F.col("_name"), F.col("source_id"), F.col("is_consistent")))).alias("_l"),
    )
    j = metrics.select("metric_id").join(d, F.col("metric_id") == F.col("_m"), "left")
    empty = F.array().cast("array<struct<name:string,is_consistent:boolean>>")
    return j.select(
        "metric_id",
        F.coalesce(F.col("source_count"), F.lit(0)).cast("long").alias("source_count"),
        F.coalesce(
            F.transform("_l", lambda x: F.struct(x["_name"].alias("name"), x["is_consistent"].alias("is_consistent"))),
            empty,
        ).alias("sources"),
    )


def _violations(df: DataFrame, table: str, id_col: str, rule: str, cond: Column) -> DataFrame:
    return df.where(F.coalesce(cond, F.lit(False))).select(
        F.lit(table).alias("table_name"), F.col(id_col).cast("long").alias("row_id"), F.lit(rule).alias("rule")
    )


def _shared_key(df: DataFrame, id_col: str, keys: list[str], table: str, rule: str) -> DataFrame:
    """Rows whose (non-null) key is shared with another row.

    Keys are counted with a partial aggregate and the shared ones joined back,
    so a key held by many rows is never gathered into one task.
    """
    nonnull = df
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    shared = nonnull.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).drop("_c")
    rows = nonnull.join(shared, keys, "left_semi")
    return rows.select(F.lit(table).alias("table_name"), F.col(id_col).cast("long").alias("row_id"), F.lit(rule).alias("rule"))


def _missing_ref(df: DataFrame, id_col: str, fk: str, parent: DataFrame, pk: str, table: str, rule: str) -> DataFrame:
    p = parent.select(F.col(pk).alias("_pk")).distinct()
    orphans = df.join(p, F.col(fk) == F.col("_pk"), "left_anti")
    return orphans.select(F.lit(table).alias("table_name"), F.col(id_col).cast("long").alias("row_id"), F.lit(rule).alias("rule"))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def constraint_violations(
    systems: DataFrame, metrics: DataFrame, definitions: DataFrame, runs: DataFrame, trust: DataFrame
) -> DataFrame:
    """Rows breaking unique keys, references, allowed choices or 0-100 bounds.

    Nulls pass every rule except references (a null reference is missing).
    Unique keys use a windowed count per key, which Spark plans as one
    shuffle on the key.
    """
    def out_of_bounds(c: str) -> Column:
        return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 100))

    parts = [
        _violations(systems, "data_systems", "system_id", "source_type_choice", ~F.col("source_type").isin(*SOURCE_TYPES)),
        _shared_key(metrics, "metric_id", ["name"], "metric_catalog", "name_unique"),
        _missing_ref(definitions, "definition_id", "metric_id", metrics, "metric_id", "metric_definitions", "metric_reference"),
        _missing_ref(definitions, "definition_id", "source_id", systems, "system_id", "metric_definitions", "source_reference"),
        _violations(definitions, "metric_definitions", "definition_id", "type_choice", ~F.col("definition_type").isin(*DEFINITION_TYPES)),
        _shared_key(definitions, "definition_id", ["metric_id", "source_id"], "metric_definitions", "pair_unique"),
        _missing_ref(runs, "run_id", "source_id", systems, "system_id", "quality_runs", "source_reference"),
        _violations(runs, "quality_runs", "run_id", "score_bounds", out_of_bounds("quality_score")),
        _missing_ref(trust, "score_id", "source_id", systems, "system_id", "trust_history", "source_reference"),
        _violations(
            trust, "trust_history", "score_id", "score_bounds",
            _any([out_of_bounds(c) for c in TRUST_SCORE_COLUMNS]),
        ),
        _violations(trust, "trust_history", "score_id", "level_choice", ~F.col("trust_level").isin(*TRUST_LEVEL_NAMES)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(
    systems: DataFrame, definitions: DataFrame, flows: DataFrame, runs: DataFrame, trust: DataFrame, retired: Column
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Remove retired systems and every row that references them.

    Returns, per table, (rows kept, rows before). Dependents are removed with
    anti joins against the retired ids, so no row is compared with another.
    """
    gone = systems.where(F.coalesce(retired, F.lit(False))).select(F.col("system_id").alias("_gone"))
    kept_systems = systems.join(gone, F.col("system_id") == F.col("_gone"), "left_anti")

    def drop_refs(df: DataFrame, cols: list[str]) -> DataFrame:
        out = df
        for c in cols:
            out = out.join(gone, F.col(c) == F.col("_gone"), "left_anti")
        return out

    return {
        "data_systems": (kept_systems, systems),
        "metric_definitions": (drop_refs(definitions, ["source_id"]), definitions),
        "flow_requests": (drop_refs(flows, ["from_id", "to_id"]), flows),
        "quality_runs": (drop_refs(runs, ["source_id"]), runs),
        "trust_history": (drop_refs(trust, ["source_id"]), trust),
    }


def apply_metric_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Final catalog after applying change requests in (changed_at, change_id) order.

    Names are independent, so the ordered fold per name reduces to ordered
    aggregates (each a partial ``max_by``/``min_by``; a name with millions of
    changes still aggregates on the map side):

    * only changes after the name's last delete matter;
    * without a delete the existing row (if any) is the start; otherwise the
      name is absent and the first later change (upsert or insert) creates it;
    * each field ends as the last non-null value among the creating change and
      later upserts, else the existing value, else the default.

    Existing metrics keep their id; created ones (also names deleted and
    created again) get new ids above the largest existing id, numbered in
    name order, so reruns give the same catalog.
    """
    order = F.struct(F.col("changed_at"), F.col("change_id"))
    is_delete = F.col("op") == "delete"
    last_delete = changes.groupBy("metric_name").agg(F.max(F.when(is_delete, order)).alias("_last_del"))
    after = changes.join(last_delete, "metric_name").where(
        F.col("_last_del").isNull() | (order > F.col("_last_del"))
    )
    existing = catalog.select(F.col("name").alias("_ename"), F.col("metric_id").alias("_eid"))
    after = after.join(existing, F.col("metric_name") == F.col("_ename"), "left")
    starts_absent = F.col("_last_del").isNotNull() | F.col("_eid").isNull()
    # The change that creates the metric when the name starts absent.
    creator = after.where(starts_absent).groupBy("metric_name").agg(F.min(order).alias("_create"))
    a2 = after.join(creator, "metric_name", "left")
    counts = F.when(
        starts_absent,
        F.col("_create").isNotNull() & ((order == F.col("_create")) | ((order > F.col("_create")) & (F.col("op") == "upsert"))),
    ).otherwise(F.col("op") == "upsert")
    relevant = a2.where(counts)

    def last_given(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)

    per_name = relevant.groupBy("metric_name").agg(
        *[last_given(c) for c in METRIC_FIELDS],
        F.first(starts_absent).alias("_created"),
    )
    status = last_delete.join(per_name, "metric_name", "left")
    cat = catalog.select(F.col("name").alias("_cname"), *[F.col(c).alias(f"_c_{c}") for c in ("metric_id",) + METRIC_FIELDS])
    j = status.join(cat, F.col("metric_name") == F.col("_cname"), "full_outer")
    name = F.coalesce(F.col("metric_name"), F.col("_cname"))
    deleted_untouched = F.col("_last_del").isNotNull() & F.col("_created").isNull()
    touched = F.col("metric_name").isNotNull()
    created = F.coalesce(F.col("_created"), F.lit(False))
    survives = (
        (~touched & F.col("_cname").isNotNull())
        | (touched & ~deleted_untouched & (created | F.col("_cname").isNotNull()))
    )
    defaults = metric_defaults(name)
    cols = {}
    for c in METRIC_FIELDS:
        keep = F.col(f"_c_{c}")
        cols[c] = F.when(created, F.coalesce(F.col(c), defaults[c])).otherwise(F.coalesce(F.col(c), keep))
    result = j.where(survives).select(
        name.alias("name"),
        F.when(created, F.lit(None).cast("long")).otherwise(F.col("_c_metric_id")).alias("metric_id"),
        *[v.alias(c) for c, v in cols.items()],
    )
    # One scalar: new ids start above every existing id.
    max_id = catalog.agg(F.max("metric_id")).first()[0] or 0
    kept = result.where(F.col("metric_id").isNotNull())
    new = dense_numbers(result.where(F.col("metric_id").isNull()), ["name"], int(max_id) + 1, "_new_id")
    new = new.withColumn("metric_id", F.col("_new_id")).drop("_new_id")
    return kept.unionByName(new).select("metric_id", "name", *METRIC_FIELDS)
