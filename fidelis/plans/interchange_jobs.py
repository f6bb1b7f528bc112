"""Import and export of semantic interchange and dictionary documents.

Uploaded documents apply in (received_at, doc_id) order and their elements in
document order. Because every effect is keyed (metrics by name, systems by
name, definitions by (metric, system)), "apply one after another" reduces to
ordered aggregates per key: the first occurrence creates, the last one wins.
No document is applied in a driver-side loop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.functions.ids import dense_numbers
from fidelis.operators import lineage as L
from fidelis.operators.names import nearest_names
from fidelis.session import job_dir, materialize, output_dir
from fidelis.sources import interchange as X
from fidelis.sources.documents import write_document
from fidelis.sources.tables import read_table, table_fingerprint, write_snapshot

OSI_VERSION = "1.0"
EXPORT_ORGANIZATION = "Data Governance Office"
EXPORT_DESCRIPTION = "Semantic model export"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _source_ref(c: Column) -> Column:
    return F.concat(F.lit("source_"), c.cast("string"))


# Bumped whenever the stored document sections change shape or meaning.
SHRED_LAYOUT = "semantic-documents-1"


class Shredded:
    """Semantic-model documents shredded into one table per section, stored once.

    Bodies are parsed once per state of the document table; every import and
    report reads the stored sections.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        key = table_fingerprint(spark, base_dir, ["semantic_docs"])
        out = job_dir(spark, "semantic_documents", SHRED_LAYOUT, key)
        parsed = X.semantic_models(_t(spark, base_dir, "semantic_docs")).drop("body")
        models = write_snapshot(parsed, f"{out}/parsed")
        self.documents = write_snapshot(models.select("doc_id", "received_at", "valid"), f"{out}/documents")
        self.corrupt = write_snapshot(X.corrupt_documents(models), f"{out}/corrupt_documents")
        self.sources = write_snapshot(X.sources(models), f"{out}/data_sources")
        self.metrics = write_snapshot(X.metrics(models), f"{out}/metrics")
        self.mappings = write_snapshot(X.mappings(models), f"{out}/semantic_mappings")
        self.lineage = write_snapshot(X.lineage(models), f"{out}/lineage")


def read_semantic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per mapping of every valid semantic-model document, with defaults filled.

    The data_sources, metrics and lineage sections and the list of corrupt
    documents are stored as their own tables alongside.
    """
    docs = Shredded(spark, base_dir)
    return docs.mappings.select(
        "doc_id", "position", "metric_id", "source_id", "definition_type", "local_name", "local_formula",
        "filters", "mapping_keys", "is_consistent",
    )


def new_systems(doc_sources: DataFrame, systems: DataFrame) -> DataFrame:
    """Systems named in documents but unknown to the catalog; the first naming document creates."""
    named = doc_sources.where(F.col("name").isNotNull())
    known = systems.select(F.col("name").alias("_known")).distinct()
    unknown = named.join(known, F.col("name") == F.col("_known"), "left_anti")
    first = unknown.groupBy("name").agg(
        F.min_by(F.struct("type", "description", "doc_id"), X.doc_order()).alias("f")
    )
    return first.select(
        "name",
        F.coalesce(F.col("f.type"), F.lit("other")).alias("source_type"),
        F.coalesce(F.col("f.description"), F.lit("")).alias("description"),
        F.col("f.doc_id").alias("doc_id"),
    )


def import_new_systems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create catalog systems for unknown names in uploaded documents; write a new snapshot."""
    systems = _t(spark, base_dir, "data_systems")
    created = new_systems(Shredded(spark, base_dir).sources, systems)
    max_id = systems.agg(F.max("system_id")).first()[0] or 0
    numbered = dense_numbers(created, ["name"], int(max_id) + 1, "system_id")
    now = F.current_timestamp()
    rows = numbered.select(
        "system_id", "name", "source_type", F.lit("").alias("connector"), "description",
        F.lit(True).alias("is_active"), now.alias("created_at"), now.alias("updated_at"),
    )
    out_dir = output_dir(spark, "import_new_systems", base_dir, ["semantic_docs", "data_systems"])
    write_snapshot(systems.unionByName(rows.select(*systems.columns)), f"{out_dir}/data_systems")
    return created


def _resolved_mappings(docs: Shredded, systems: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mappings with their resolved system id and whether their metric is known by then."""
    maps = docs.mappings
    doc_sources = (
        docs.sources
        .groupBy(F.col("doc_id").alias("_sd"), F.col("id").alias("_sid"))
        .agg(F.max_by("name", "position").alias("_sname"))
    )
    by_name = systems.groupBy(F.col("name").alias("_cname")).agg(
        F.min_by("system_id", F.struct("created_at", "system_id")).alias("system_id")
    )
    met = docs.metrics.where(F.col("id").isNotNull())
    first_seen = met.groupBy(F.col("id").alias("_mid")).agg(F.min(F.struct("received_at", "doc_id")).alias("_first"))
    in_catalog = catalog.select(F.col("name").alias("_cat")).distinct()
    j = (
        maps.join(doc_sources, (F.col("doc_id") == F.col("_sd")) & (F.col("source_id") == F.col("_sid")), "left")
        .join(by_name, F.col("_sname") == F.col("_cname"), "left")
        .join(first_seen, F.col("metric_id") == F.col("_mid"), "left")
        .join(in_catalog, F.col("metric_id") == F.col("_cat"), "left")
    )
    known = F.col("_cat").isNotNull() | (
        F.col("_first").isNotNull() & (F.col("_first") <= F.struct(F.col("received_at"), F.col("doc_id")))
    )
    error = (
        F.when(F.col("system_id").isNull(), F.format_string("mapping %d: source %s does not resolve to a catalog system", F.col("position"), F.coalesce(F.col("source_id"), F.lit("(none)"))))
        .when(~known, F.format_string("mapping %d: metric %s is not known", F.col("position"), F.coalesce(F.col("metric_id"), F.lit("(none)"))))
    )
    return j.withColumn("error", error)


def import_semantic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import semantic-model documents: per-document counts, plus new catalog and definitions snapshots."""
    docs = Shredded(spark, base_dir)
    systems = _t(spark, base_dir, "data_systems")
    catalog = _t(spark, base_dir, "metric_catalog")
    met = docs.metrics.where(F.col("id").isNotNull())
    in_catalog = catalog.select(F.col("name").alias("_cat")).distinct()
    first_entry = met.groupBy(F.col("id").alias("_fid")).agg(F.min(X.doc_order()).alias("_first"))
    flagged = (
        met.join(in_catalog, F.col("id") == F.col("_cat"), "left")
        .join(first_entry, F.col("id") == F.col("_fid"))
        .withColumn("created", F.col("_cat").isNull() & (X.doc_order() == F.col("_first")))
    )
    metric_counts = flagged.groupBy(F.col("doc_id").alias("_md")).agg(
        F.count_if("created").alias("metrics_created"),
        F.count_if(~F.col("created")).alias("metrics_updated"),
    )
    resolved = _resolved_mappings(docs, systems, catalog)
    map_counts = resolved.groupBy(F.col("doc_id").alias("_pd")).agg(
        F.count_if(F.col("error").isNull()).alias("mappings_written"),
        F.count_if(F.col("error").isNotNull()).alias("error_count"),
    )
    per_doc = (
        docs.documents.select("doc_id", "valid")
        .join(metric_counts, F.col("doc_id") == F.col("_md"), "left")
        .join(map_counts, F.col("doc_id") == F.col("_pd"), "left")
    )

    def counted(c: str) -> Column:
        return F.when(F.col("valid"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("int").alias(c)

    result = per_doc.select(
        "doc_id",
        F.col("valid").alias("accepted"),
        counted("metrics_created"),
        counted("metrics_updated"),
        F.lit(0).cast("int").alias("sources_created"),
        counted("mappings_written"),
        counted("error_count"),
    )
    out_dir = output_dir(spark, "import_semantic_documents", base_dir, ["semantic_docs", "data_systems", "metric_catalog", "metric_definitions"])
    errors = resolved.where(F.col("error").isNotNull()).select("doc_id", "position", "error").unionByName(
        docs.corrupt.select("doc_id", F.lit(None).cast("int").alias("position"), F.col("reason").alias("error"))
    )
    write_snapshot(errors, f"{out_dir}/errors")
    new_catalog = write_snapshot(_upserted_catalog(catalog, met), f"{out_dir}/metric_catalog")
    write_snapshot(
        _upserted_definitions(_t(spark, base_dir, "metric_definitions"), resolved, new_catalog),
        f"{out_dir}/metric_definitions",
    )
    return result


def _upserted_catalog(catalog: DataFrame, met: DataFrame) -> DataFrame:
    """Catalog after metric upserts: the last entry per name wins, absent fields take defaults."""
    last = met.groupBy(F.col("id").alias("name")).agg(F.max_by(F.struct("*"), X.doc_order()).alias("e"))
    e = F.col
    incoming = last.select(
        "name",
        F.coalesce(e("e.display_name"), e("name")).alias("display_name"),
        F.coalesce(e("e.description"), F.lit("")).alias("description"),
        F.coalesce(e("e.canonical_formula"), F.lit("")).alias("formula"),
        F.coalesce(e("e.data_type"), F.lit("numeric")).alias("data_type"),
        F.coalesce(e("e.category"), F.lit("")).alias("category"),
        F.coalesce(e("e.owner"), F.lit("")).alias("owner"),
        F.coalesce(e("e.tags"), F.array().cast("array<string>")).alias("tags"),
    )
    cols = ["display_name", "description", "formula", "data_type", "category", "owner", "tags"]
    cur = catalog.select(
        F.col("name").alias("_n"), "metric_id", "is_active", "created_at", "updated_at",
        *[F.col(c).alias(f"_{c}") for c in cols],
    )
    j = cur.join(incoming, F.col("_n") == F.col("name"), "full_outer")
    merged = j.select(
        "metric_id",
        F.coalesce("name", "_n").alias("name"),
        *[F.coalesce(F.col(c), F.col(f"_{c}")).alias(c) for c in cols],
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.coalesce(F.col("created_at"), F.current_timestamp()).alias("created_at"),
        F.when(F.col("name").isNotNull(), F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    max_id = catalog.agg(F.max("metric_id")).first()[0] or 0
    new = dense_numbers(merged.where(F.col("metric_id").isNull()), ["name"], int(max_id) + 1, "_id")
    new = new.withColumn("metric_id", F.col("_id")).drop("_id")
    return merged.where(F.col("metric_id").isNotNull()).unionByName(new).select(*catalog.columns)


def _upserted_definitions(defs: DataFrame, resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Definitions after mapping upserts keyed by (metric, system); the last mapping wins."""
    ok = resolved.where(F.col("error").isNull())
    ids = catalog.select(F.col("name").alias("_mn"), F.col("metric_id").alias("_metric"))
    keyed = ok.join(ids, F.col("metric_id") == F.col("_mn")).select(
        F.col("_metric").alias("metric_id"), F.col("system_id").alias("source_id"), "received_at", "doc_id",
        "position", "definition_type", "local_name", "local_formula", "local_description", "filters",
        "is_consistent", "consistency_notes",
        F.transform(
            F.map_entries("column_mapping"),
            lambda kv: F.struct(kv["key"].alias("canonical_column"), kv["value"].alias("local_column")),
        ).alias("column_mapping"),
    )
    last = keyed.groupBy("metric_id", "source_id").agg(F.max_by(F.struct("*"), X.doc_order()).alias("m"))
    fields = ["definition_type", "local_name", "local_formula", "local_description", "column_mapping", "filters", "is_consistent", "consistency_notes"]
    incoming = last.select("metric_id", "source_id", *[F.col(f"m.{c}").alias(c) for c in fields])
    cur = defs.select(
        F.col("metric_id").alias("_m"), F.col("source_id").alias("_s"), "definition_id", "last_verified", "created_at", "updated_at",
        *[F.col(c).alias(f"_{c}") for c in fields],
    )
    j = cur.join(incoming, (F.col("_m") == F.col("metric_id")) & (F.col("_s") == F.col("source_id")), "full_outer")
    upd = F.col("metric_id").isNotNull()
    merged = j.select(
        "definition_id",
        F.coalesce("metric_id", "_m").alias("metric_id"),
        F.coalesce("source_id", "_s").alias("source_id"),
        *[F.when(upd, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in fields],
        "last_verified",
        F.coalesce("created_at", F.current_timestamp()).alias("created_at"),
        F.when(upd, F.current_timestamp()).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    max_id = defs.agg(F.max("definition_id")).first()[0] or 0
    new = dense_numbers(merged.where(F.col("definition_id").isNull()), ["metric_id", "source_id"], int(max_id) + 1, "_id")
    new = new.withColumn("definition_id", F.col("_id")).drop("_id")
    return merged.where(F.col("definition_id").isNotNull()).unionByName(new).select(*defs.columns)


def semantic_model_sections(
    metrics: DataFrame, systems: DataFrame, definitions: DataFrame, flow_requests: DataFrame
) -> dict[str, DataFrame]:
    """The four sections of a version 1.0 semantic interchange document."""
    active_sys = systems.where(F.col("is_active"))
    active_met = metrics.where(F.col("is_active"))
    data_sources = active_sys.select(
        _source_ref(F.col("system_id")).alias("id"), "name", F.col("source_type").alias("type"), "description", "is_active"
    )
    metric_entries = active_met.select(
        F.col("name").alias("id"), "display_name", "description", "data_type",
        F.col("formula").alias("canonical_formula"), "category", "owner", "tags",
    )
    am = active_met.select(F.col("metric_id").alias("_m"), F.col("name").alias("_mname"))
    asys = active_sys.select(F.col("system_id").alias("_s"), F.col("name").alias("_sname"))
    mapping_entries = (
        definitions.join(am, F.col("metric_id") == F.col("_m")).join(asys, F.col("source_id") == F.col("_s"))
        .select(
            F.col("_mname").alias("metric_id"), _source_ref(F.col("source_id")).alias("source_id"),
            F.col("_sname").alias("source_name"), "definition_type", "local_name", "local_formula",
            "local_description",
            F.map_from_entries(
                F.transform(
                    X.last_per_key(F.col("column_mapping"), "canonical_column"), lambda x: F.struct(x["canonical_column"], x["local_column"])
                )
            ).alias("column_mapping"),
            "filters", "is_consistent", "consistency_notes",
        )
    )
    names = systems.select(F.col("system_id").alias("_id"), F.col("name").alias("_nm"))
    fn = names.select(F.col("_id").alias("_fid"), F.col("_nm").alias("from_name"))
    tn = names.select(F.col("_id").alias("_tid"), F.col("_nm").alias("to_name"))
    lineage_entries = (
        L.current_flows(flow_requests).join(fn, F.col("from_id") == F.col("_fid"), "left").join(tn, F.col("to_id") == F.col("_tid"), "left")
        .select(
            _source_ref(F.col("from_id")).alias("from_source"), _source_ref(F.col("to_id")).alias("to_source"),
            "from_name", "to_name", "flow_type", "description", "schedule", "is_active",
        )
    )
    return {
        "data_sources": data_sources,
        "metrics": metric_entries,
        "semantic_mappings": mapping_entries,
        "lineage": lineage_entries,
    }


def export_semantic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the semantic interchange document; return the entry count of each section."""
    sections = semantic_model_sections(
        _t(spark, base_dir, "metric_catalog"), _t(spark, base_dir, "data_systems"),
        _t(spark, base_dir, "metric_definitions"), _t(spark, base_dir, "flow_requests"),
    )
    out_dir = output_dir(spark, "export_semantic_model", base_dir, ["metric_catalog", "data_systems", "metric_definitions", "flow_requests"])
    counts = write_document(
        {k: (v, None) for k, v in sections.items()},
        {
            "osi_version": OSI_VERSION,
            "generated_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
            "organization": EXPORT_ORGANIZATION,
            "description": EXPORT_DESCRIPTION,
        },
        out_dir,
    )
    return spark.createDataFrame(list(counts.items()), "section string, entries bigint")


def import_dictionary_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load dictionary documents; the last accepted entry per name wins; rejections are stored."""
    entries, parsed = X.dictionary_entries(_t(spark, base_dir, "semantic_docs"))
    accepted = entries.where(F.col("reason").isNull())
    fields = ["description", "calculation", "data_type", "business_owner", "technical_owner", "source_systems", "update_frequency", "tags", "doc_id"]
    final = accepted.groupBy("name").agg(F.max_by(F.struct(*fields), X.doc_order()).alias("e"))
    out_dir = output_dir(spark, "import_dictionary_documents", base_dir, ["semantic_docs"])
    rejected = entries.where(F.col("reason").isNotNull()).select("doc_id", "position", "name", "reason").unionByName(
        X.corrupt_documents(parsed).select(
            "doc_id", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("name"), "reason"
        )
    )
    write_snapshot(rejected, f"{out_dir}/rejected")
    return final.select("name", *[F.col(f"e.{c}").alias(c) for c in fields])


def suggest_metric_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest governed metrics for every metric name in requests, documents and definitions that the catalog lacks."""
    governed = read_table(spark, base_dir, "metric_catalog").select("name")
    used = (
        read_table(spark, base_dir, "metric_changes").select(F.col("metric_name").alias("name"))
        .union(read_semantic_documents(spark, base_dir).select("metric_id"))
        .union(read_table(spark, base_dir, "metric_definitions").select("local_name"))
    )
    unknown = materialize(used.distinct().join(governed, "name", "left_anti"))
    return nearest_names(unknown, governed).withColumnRenamed("name", "unknown_name")
