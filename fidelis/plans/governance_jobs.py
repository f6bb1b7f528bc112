"""Jobs over governance records: policies, data assets, definition requests and reconciliation on request.

Registrations and requests apply in time order. As each has a key, the last
one per key decides, so every job is an aggregate per key and no loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fidelis.functions.ids import dense_numbers
from fidelis.operators import catalog as C
from fidelis.operators import lineage as L
from fidelis.plans.catalog_jobs import CASCADE_TABLES
from fidelis.plans.validation_jobs import policy_gate
from fidelis.session import materialize, output_dir
from fidelis.sources.documents import write_document
from fidelis.sources.tables import append_history, read_history, read_table, write_snapshot

ARRIVED_FROM = "2024-12-01T00:00:00Z"
# A measured value this close to a policy's threshold equals it.
SAME_WITHIN = 1e-6
# Classifications of data assets from the least to the most strict.
LEVELS = ("public", "internal", "confidential", "restricted")


def last_registered(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """The last row of each key by ``order``; rows without a key are left out."""
    last = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct("*"), F.struct(*order)).alias("last"))
    return last.select("last.*")


def register_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policies in force: the last registration of each name, a missing level being a warning."""
    return last_registered(read_table(spark, base_dir, "policies"), "name", "created_at", "policy_id").select(
        F.col("name").alias("policy_name"), "description", "rules",
        F.coalesce("enforcement_level", F.lit("warning")).alias("enforcement_level"), "created_at",
    )


def enforce_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every policy in force against every system: the measures that break it and the action due."""
    measured = policy_gate(spark, base_dir).groupBy("source_id").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "value"))).alias("measured")
    )

    def outcome(rule: Column) -> Column:
        value = F.try_element_at("measured", rule["measure"])
        limit = F.when(~F.isnan(rule["threshold"]), rule["threshold"])
        equal = (value == limit) | (F.abs(value - limit) <= SAME_WITHIN)
        sign = rule["comparison"]
        holds = (
            F.when(sign == ">", (value > limit) & ~equal).when(sign == ">=", (value > limit) | equal)
            .when(sign == "<", (value < limit) & ~equal).when(sign == "<=", (value < limit) | equal).when(sign == "=", equal)
        )
        return F.struct(rule["measure"].alias("measure"), holds.alias("holds"))

    # The result itself has a row for every policy and system.
    checked = register_policies(spark, base_dir).crossJoin(measured).withColumn(
        "outcomes", F.coalesce(F.transform("rules", outcome), F.array())
    )
    failed = F.transform(F.filter("outcomes", lambda o: ~o["holds"]), lambda o: o["measure"])
    known = F.size(F.filter("outcomes", lambda o: o["holds"].isNotNull()))
    result = checked.select(
        "policy_name", "source_id", known.alias("checked_rules"), (F.size("outcomes") - known).alias("unchecked_rules"),
        F.array_sort(F.array_distinct(failed)).alias("failed_measures"), "enforcement_level",
    ).withColumn("compliant", F.size("failed_measures") == 0)
    return result.withColumn("action", F.when(F.col("compliant"), "none").otherwise(F.col("enforcement_level"))).drop("enforcement_level")


def build_asset_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every asset that is registered or named in lineage, with its last registration.

    The registered assets are written as the assets section of a dictionary document.
    """
    entries = last_registered(read_table(spark, base_dir, "data_assets"), "name", "registered_at", "registration_id").drop("registration_id")
    out_dir = output_dir(spark, "asset_dictionary", base_dir, ["data_assets"])
    write_document({"assets": (entries, "name")}, {}, out_dir)
    edges = read_table(spark, base_dir, "asset_edges")
    linked = edges.select(F.explode(F.array("source_asset", "target_asset")).alias("name")).distinct().filter("name IS NOT NULL")
    both = entries.withColumn("registered", F.lit(True)).join(linked.withColumn("in_lineage", F.lit(True)), "name", "full_outer")
    return both.fillna(False, ["registered", "in_lineage"]).select(
        "name", "registered", "in_lineage", "asset_type", "description", "source_system", "columns", "owner",
        "classification", "retention_period", "registered_at",
    )


def classification_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets that receive data, directly or not, from assets classified more strictly than they are."""
    assets = last_registered(read_table(spark, base_dir, "data_assets"), "name", "registered_at", "registration_id")
    level = F.array_position(F.lit(list(LEVELS)), F.lower(F.trim("classification"))).cast("int")
    own = materialize(assets.select("name", level.alias("own")).filter("own > 0"))
    edges = read_table(spark, base_dir, "asset_edges")
    highest = L.highest_upstream(edges, "source_asset", "target_asset", own.select("name", F.col("own").alias("level")))
    name_of = {c: F.try_element_at(F.lit(list(LEVELS)), F.col(c)) for c in ("own", "level")}
    return highest.join(own, "name", "left").select(
        "name", name_of["own"].alias("own_level"), name_of["level"].alias("inherited_level"), "hops"
    )


def reconciliation_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that changed a metric's status, with the findings gained and resolved since its run before."""
    finding = F.transform("divergences", lambda d: F.struct(d["divergence_type"], d["source_a_id"], d["source_b_id"]))
    runs = read_table(spark, base_dir, "reconciliation_runs").withColumn("found", F.array_distinct(F.coalesce(finding, F.array())))
    before = F.lag(F.struct("run_id", "status", "consistency_score", "found")).over(Window.partitionBy("metric_id").orderBy("run_at", "run_id"))
    changed = runs.withColumn("before", before).filter("before IS NOT NULL AND NOT (status <=> before.status)")
    return changed.select(
        "run_id", "metric_id", "run_at", "status", "consistency_score",
        F.col("before.run_id").alias("previous_run_id"), F.col("before.status").alias("previous_status"),
        F.col("before.consistency_score").alias("previous_score"),
        (F.col("consistency_score") - F.col("before.consistency_score")).alias("score_change"),
        F.size(F.array_except("found", "before.found")).alias("new_findings"),
        F.size(F.array_except("before.found", "found")).alias("resolved_findings"),
    )


def append_lineage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the edges that arrived since December 2024 to the stored lineage; report their dependencies.

    The batch is stored once: a repeated run over the same edges finds it there.
    """
    edges = read_table(spark, base_dir, "asset_edges")
    arrived = F.col("recorded_at") >= F.lit(ARRIVED_FROM).cast("timestamp")
    table = f"{output_dir(spark, 'lineage_edges', base_dir, ['asset_edges'], ARRIVED_FROM)}/asset_edges"
    append_history(edges.filter(~F.coalesce(arrived, F.lit(False))), table, "stored", "batch=0")
    append_history(edges.filter(arrived), table, "arrived", "batch=1")
    lineage = read_history(spark, table)
    batch = lineage.filter("run = 'arrived'").groupBy("source_asset", "target_asset").agg(F.count(F.lit(1)).alias("appended_edges"))
    totals = L.edge_transformations(lineage).select(
        F.col("source_asset").alias("_s"), F.col("target_asset").alias("_t"), F.col("edge_count").alias("total_edges"), "transformation"
    )
    same = F.col("source_asset").eqNullSafe(F.col("_s")) & F.col("target_asset").eqNullSafe(F.col("_t"))
    return batch.join(totals, same).select(
        "source_asset", "target_asset", "appended_edges", "total_edges",
        (F.col("appended_edges") == F.col("total_edges")).alias("is_new"), "transformation",
    )


def apply_definition_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create or update one definition per metric and system from bulk requests.

    The definitions are written as a new snapshot, and rejected requests with
    their reason beside it. Fields that a request leaves out take their
    defaults, also on update.
    """
    definitions = read_table(spark, base_dir, "metric_definitions")
    metrics = read_table(spark, base_dir, "metric_catalog").select(F.col("metric_id").alias("_metric")).distinct()
    systems = read_table(spark, base_dir, "data_systems").select(F.col("system_id").alias("_system")).distinct()
    reason = (
        F.when(F.coalesce(F.length("local_name"), F.lit(0)) == 0, "no local name")
        .when(F.col("_metric").isNull(), "unknown metric")
        .when(F.col("_system").isNull(), "unknown system")
    )
    requests = (
        read_table(spark, base_dir, "catalog_changes").filter("target = 'definition'")
        .join(metrics, F.col("metric_id") == F.col("_metric"), "left")
        .join(systems, F.col("system_id") == F.col("_system"), "left")
        .withColumn("reason", reason)
    )
    out_dir = output_dir(spark, "definition_changes", base_dir, ["metric_definitions", "catalog_changes", "metric_catalog", "data_systems"])
    write_snapshot(requests.filter("reason IS NOT NULL").select("change_id", "metric_id", "system_id", "reason"), f"{out_dir}/rejected")

    defaults = {"definition_type": "metric", "local_name": "", "local_formula": "", "local_description": ""}
    given = F.struct(*[F.coalesce(c, F.lit(d)).alias(c) for c, d in defaults.items()])
    wanted = requests.filter("reason IS NULL").groupBy(F.col("metric_id").alias("_m"), F.col("system_id").alias("_s")).agg(
        F.max_by(given, F.struct("changed_at", "change_id")).alias("new")
    )
    current = definitions.groupBy("metric_id", "source_id").agg(F.min_by(F.struct("*"), "definition_id").alias("old"))
    both = current.join(wanted, (F.col("metric_id") == F.col("_m")) & (F.col("source_id") == F.col("_s")), "full_outer")
    types = {f.name: f.dataType for f in definitions.schema}
    fresh = {
        "metric_id": F.col("_m"), "source_id": F.col("_s"), "is_consistent": F.lit(True), "filters": F.array(),
        "column_mapping": F.array(), "created_at": F.current_timestamp(), "updated_at": F.current_timestamp(),
    }
    columns = []
    for c in definitions.columns:
        kept = F.when(F.col("old").isNull(), fresh.get(c, F.lit(None)).cast(types[c])).otherwise(F.col(f"old.{c}"))
        if c in defaults:
            kept = F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(kept)
        elif c == "updated_at":
            kept = F.when(F.col("new").isNotNull(), F.current_timestamp()).otherwise(kept)
        columns.append(kept.alias(c))
    merged = both.select(*columns)
    largest = definitions.agg(F.max("definition_id")).first()[0] or 0
    added = dense_numbers(merged.filter("definition_id IS NULL").drop("definition_id"), ["metric_id", "source_id"], int(largest) + 1, "definition_id")
    stored = write_snapshot(merged.filter("definition_id IS NOT NULL").unionByName(added), f"{out_dir}/metric_definitions")
    return stored.select(
        "metric_id", "source_id", "definition_id", "definition_type", "local_name", "local_formula", "local_description", "is_consistent"
    )


def apply_system_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create, update and delete systems from bulk requests; a deleted system takes what depends on it along.

    The catalog and the tables that refer to systems are written as new
    snapshots, and rejected requests with their reason beside them. Requests
    apply in time order, which comes down to one aggregate per system: its
    first deletion, and the last value given for each field before that.
    """
    tables = {name: read_table(spark, base_dir, name) for name in CASCADE_TABLES}
    systems = tables["data_systems"]
    changes = read_table(spark, base_dir, "catalog_changes").filter("target = 'system'")
    at = F.struct("changed_at", "change_id")
    deleted = changes.filter("op = 'delete'").groupBy(F.col("system_id").alias("_gone")).agg(F.min(at).alias("gone_at"))
    known = systems.select(F.col("system_id").alias("_known"))
    op = F.col("op")
    reason = (
        F.when(op.isNull() | ~op.isin("create", "update", "delete"), "unknown operation")
        .when((op != "create") & F.col("_known").isNull(), "unknown system")
        .when((op != "create") & (at > F.col("gone_at")), "system already deleted")
        .when((op == "create") & F.col("name").isNull(), "no name")
        .when((op != "delete") & (F.length(F.trim("name")) == 0), "empty name")
        .when((op != "delete") & ~F.col("source_type").isin(*C.SOURCE_TYPES), "unknown source type")
    )
    requests = materialize(
        changes.join(known, F.col("system_id") == F.col("_known"), "left")
        .join(deleted, F.col("system_id") == F.col("_gone"), "left")
        .withColumn("reason", reason)
    )
    out_dir = output_dir(spark, "system_changes", base_dir, [*CASCADE_TABLES, "catalog_changes"])
    write_snapshot(requests.filter("reason IS NOT NULL").select("change_id", "op", "system_id", "reason"), f"{out_dir}/rejected")
    accepted = requests.filter("reason IS NULL")

    retired = accepted.filter("op = 'delete'").select(F.col("system_id").alias("_retired")).distinct()
    flagged = systems.join(retired, F.col("system_id") == F.col("_retired"), "left")
    cascade = C.cascade_delete(flagged, *[tables[t] for t in CASCADE_TABLES[1:]], F.col("_retired").isNotNull())
    for name in CASCADE_TABLES[1:]:
        write_snapshot(cascade[name][0], f"{out_dir}/{name}")

    fields = ["name", "source_type", "connector", "description", "is_active"]
    last_given = [F.max_by(c, F.when(F.col(c).isNotNull(), at)).alias(f"_{c}") for c in fields]
    updates = accepted.filter("op = 'update'").groupBy(F.col("system_id").alias("_updated")).agg(
        *last_given, F.max("changed_at").alias("_updated_at")
    )
    kept = cascade["data_systems"][0].join(updates, F.col("system_id") == F.col("_updated"), "left").select(
        F.lit("catalog").alias("origin"), F.col("system_id").alias("origin_id"),
        *[F.coalesce(f"_{c}", c).alias(c) if c in (*fields, "updated_at") else F.col(c) for c in systems.columns],
    )
    created = accepted.filter("op = 'create'").select(
        F.lit("request").alias("origin"), F.col("change_id").alias("origin_id"), "name",
        F.coalesce("source_type", F.lit("other")).alias("source_type"),
        F.coalesce("connector", F.lit("")).alias("connector"), F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
        F.col("changed_at").alias("created_at"), F.col("changed_at").alias("updated_at"),
    )
    largest = systems.agg(F.max("system_id")).first()[0] or 0
    numbered = dense_numbers(created, ["origin_id"], int(largest) + 1, "system_id")
    stored = write_snapshot(kept.unionByName(numbered, allowMissingColumns=True), f"{out_dir}/data_systems")
    return stored.select("origin", "origin_id", "system_id", *fields)
