"""Semantic interchange documents: shredding uploaded JSON into tables.

A semantic-model document (version "1.0") holds four arrays:
``data_sources``, ``metrics``, ``semantic_mappings`` and ``lineage``. A
dictionary document maps metric names to dictionary entries. Bodies are read
in two stages: the top level with every section kept as JSON text (a body is
corrupt only when it is not a valid JSON object), then each element of a
section with its own schema, so one odd element never hides a document.
Absent fields take their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
_PARSE = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT}

TOP_SCHEMA = (
    "osi_version string, generated_at string, organization string, description string, "
    "data_sources string, metrics string, semantic_mappings string, "
    f"lineage string, {CORRUPT} string"
)
SOURCE_SCHEMA = "id string, name string, type string, description string, is_active boolean"
METRIC_SCHEMA = (
    "id string, display_name string, description string, data_type string, canonical_formula string, "
    "category string, owner string, tags array<string>"
)
MAPPING_SCHEMA = (
    "metric_id string, source_id string, source_name string, definition_type string, local_name string, "
    "local_formula string, local_description string, column_mapping map<string,string>, "
    "filters array<string>, is_consistent boolean, consistency_notes string"
)
LINEAGE_SCHEMA = (
    "from_source string, to_source string, from_name string, to_name string, flow_type string, "
    "description string, schedule string, is_active boolean"
)
DICTIONARY_TOP_SCHEMA = f"metrics string, {CORRUPT} string"
DICTIONARY_ENTRY_SCHEMA = (
    "name string, description string, calculation string, data_type string, business_owner string, "
    "technical_owner string, source_systems array<string>, update_frequency string, tags array<string>"
)
DICTIONARY_REQUIRED = (
    "name", "description", "calculation", "data_type", "business_owner", "technical_owner",
    "source_systems", "update_frequency",
)


def is_one_json_value(text: Column) -> Column:
    """Whether the whole text is one valid JSON value: as the only item of an array, nothing may follow it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def parse_top(docs: DataFrame, schema: str = TOP_SCHEMA) -> DataFrame:
    """Adds ``doc`` (parsed top level) and ``valid`` (the body is a JSON object)."""
    parsed = docs.withColumn("doc", F.from_json(F.col("body"), schema, _PARSE))
    valid = F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT}").isNull() & is_one_json_value(F.col("body"))
    return parsed.withColumn("valid", valid)


def semantic_models(docs: DataFrame) -> DataFrame:
    """Semantic-model documents with their parsed top level and validity."""
    return parse_top(docs.where(F.col("doc_kind") == "semantic_model"))


def _elements(models: DataFrame, section: str, schema: str) -> DataFrame:
    """One row per element of a section of the valid documents, with its 0-based position."""
    return models.where("valid").select(
        "doc_id",
        "received_at",
        F.posexplode(F.from_json(F.col(f"doc.{section}"), "array<string>")).alias("position", "_json"),
    ).select("doc_id", "received_at", F.col("position").cast("int"), F.from_json("_json", schema).alias("e"))


def sources(models: DataFrame) -> DataFrame:
    e = _elements(models, "data_sources", SOURCE_SCHEMA)
    return e.select("doc_id", "received_at", "position", "e.*")


def metrics(models: DataFrame) -> DataFrame:
    e = _elements(models, "metrics", METRIC_SCHEMA)
    return e.select("doc_id", "received_at", "position", "e.*")


def last_per_key(entries: Column, key: str) -> Column:
    """Entries of an object whose key does not come again later: of a repeated key, the last value counts."""
    return F.filter(entries, lambda e, i: ~F.array_contains(F.slice(entries[key], i + 2, F.size(entries)), e[key]))


def mappings(models: DataFrame) -> DataFrame:
    """One row per mapping element with documented defaults for absent fields."""
    e = _elements(models, "semantic_mappings", MAPPING_SCHEMA)
    x = F.col
    return e.select(
        "doc_id",
        "received_at",
        "position",
        x("e.metric_id").alias("metric_id"),
        x("e.source_id").alias("source_id"),
        x("e.source_name").alias("source_name"),
        F.coalesce(x("e.definition_type"), F.lit("metric")).alias("definition_type"),
        F.coalesce(x("e.local_name"), F.lit("")).alias("local_name"),
        F.coalesce(x("e.local_formula"), F.lit("")).alias("local_formula"),
        F.coalesce(x("e.local_description"), F.lit("")).alias("local_description"),
        F.coalesce(x("e.filters"), F.array().cast("array<string>")).alias("filters"),
        F.coalesce(x("e.is_consistent"), F.lit(True)).alias("is_consistent"),
        F.coalesce(x("e.consistency_notes"), F.lit("")).alias("consistency_notes"),
        F.coalesce(
            F.map_from_entries(last_per_key(F.map_entries("e.column_mapping"), "key")), F.create_map().cast("map<string,string>")
        ).alias("column_mapping"),
    ).withColumn("mapping_keys", F.array_sort(F.map_keys("column_mapping")))


def lineage(models: DataFrame) -> DataFrame:
    e = _elements(models, "lineage", LINEAGE_SCHEMA)
    return e.select("doc_id", "received_at", "position", "e.*")


def corrupt_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body is not a valid JSON object, with the reason."""
    return docs.where(~F.col("valid")).select(
        "doc_id", "doc_kind", F.lit("body is not a valid JSON object").alias("reason")
    )


def doc_order(prefix: str = "") -> Column:
    """Application order of documents and of elements inside them."""
    return F.struct(F.col(f"{prefix}received_at"), F.col(f"{prefix}doc_id"), F.col(f"{prefix}position"))


def dictionary_entries(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of valid dictionary documents (in document order, with a rejection reason) and the parsed documents."""
    parsed = parse_top(docs.where(F.col("doc_kind") == "dictionary"), DICTIONARY_TOP_SCHEMA)
    entries = parsed.where("valid").select(
        "doc_id",
        "received_at",
        F.posexplode(F.map_values(F.from_json(F.col("doc.metrics"), "map<string,string>"))).alias("position", "_json"),
    ).select(
        "doc_id", "received_at", F.col("position").cast("int"),
        F.from_json("_json", DICTIONARY_ENTRY_SCHEMA).alias("e"),
    )
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"e.{c}").isNull(), F.lit(c)) for c in DICTIONARY_REQUIRED])
    )
    return entries.select(
        "doc_id", "received_at", "position", "e.*",
        F.when(F.size(missing) > 0, F.concat(F.lit("missing fields: "), F.array_join(missing, ", "))).alias("reason"),
    ).withColumn("tags", F.coalesce(F.col("tags"), F.array().cast("array<string>"))), parsed
