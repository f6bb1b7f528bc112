"""Reconciliation of metric definitions across systems.

Every governed metric has a canonical definition (name, formula) and one
definition per system that implements it. Reconciliation finds where the
systems diverge from the standard and from each other:

* canonical findings, per definition: ``formula`` (local formula far from the
  canonical one) and ``naming`` (local name differs ignoring case and
  underscores);
* pairwise findings, per pair of definitions of one metric: ``formula``,
  ``filter`` (different filter sets) and ``column_mapping`` (different
  canonical column sets).

The whole definitions table is processed in one plan: definitions are ranked
per metric by (system name, system id), pairs come from a self-join on the
metric (never across metrics), and formula similarity is computed once per
distinct normalized pair. Per-metric results (status, score, advice, run
records) are aggregates over the finding log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fidelis.functions.text import gestalt_ratio, name_key, normalize_formula

GOVERNANCE_STANDARD = "Governance Standard"

# Similarity below which formulas diverge, and below which the finding is critical.
SIMILARITY_THRESHOLD = 0.85
CRITICAL_SIMILARITY = 0.5

# Advice kinds in the order they are listed.
ADVICE_ORDER = ("critical", "formula", "naming", "filter", "column_mapping")
ADVICE_MESSAGES = {
    "critical": "Resolve the critical divergences first: these systems compute a different number.",
    "formula": "Align local formulas with the governed canonical formula.",
    "naming": "Rename local metrics to the governed name.",
    "filter": "Agree on one set of filters for this metric across systems.",
    "column_mapping": "Map the same canonical columns in every system.",
    "all_clear": "All definitions agree with the governance standard and with each other.",
    "single_source": "Only one system defines this metric; add definitions to compare systems.",
    "no_definitions": "No system defines this metric yet.",
}


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def prepare(definitions: DataFrame, metrics: DataFrame, systems: DataFrame) -> DataFrame:
    """Definitions with metric and system attributes, position and normalized formulas.

    ``pos`` is the 1-based rank of the definition within its metric by
    (system name, system id), names in binary order, unknown systems first;
    ``k`` is the metric's definition count.
    """
    m = metrics.select(
        F.col("metric_id").alias("_mid"),
        F.col("name").alias("metric_name"),
        F.col("formula").alias("canonical_formula"),
        F.col("is_active").alias("metric_active"),
    )
    s = systems.select(F.col("system_id").alias("_sid"), F.col("name").alias("system_name"))
    d = (
        definitions.join(m, F.col("metric_id") == F.col("_mid"), "left")
        .join(s, F.col("source_id") == F.col("_sid"), "left")
        .drop("_mid", "_sid")
    )
    w = Window.partitionBy("metric_id").orderBy(F.col("system_name").asc_nulls_first(), F.col("source_id"))
    return d.select(
        "*",
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy("metric_id")).alias("k"),
        normalize_formula(F.col("local_formula")).alias("norm_local"),
        normalize_formula(F.col("canonical_formula")).alias("norm_canonical"),
    )


def with_similarity(
    df: DataFrame, a: str, b: str, out: str = "similarity", eligible: Column | None = None
) -> DataFrame:
    """Attach the gestalt ratio of columns ``a`` (first) and ``b`` (second).

    Equal strings score 1 without the UDF; other pairs are deduplicated and
    scored once each, then joined back on the pair. With ``eligible``, only
    those rows are scored and the rest get null.
    """
    scope = df if eligible is None else df.where(eligible)
    # The UDF is the costly step: spread the distinct pairs over every core of
    # the cluster (a fixed partition count that adaptive execution keeps,
    # unlike a small shuffle it would merge into one task).
    slots = max(2 * df.sparkSession.sparkContext.defaultParallelism, 1)
    pairs = (
        scope.where(F.col(a) != F.col(b))
        .select(F.col(a).alias("_sa"), F.col(b).alias("_sb"))
        .distinct()
        .repartition(slots, "_sa", "_sb")
        .sortWithinPartitions("_sb")
        .withColumn("_sim", gestalt_ratio(F.col("_sa"), F.col("_sb")))
    )
    joined = df.join(pairs, (F.col(a) == F.col("_sa")) & (F.col(b) == F.col("_sb")), "left")
    sim = F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(F.col("_sim"))
    if eligible is not None:
        sim = F.when(eligible, sim)
    return joined.withColumn(out, sim).drop("_sa", "_sb", "_sim")


def formula_severity(sim: Column) -> Column:
    return F.when(sim < CRITICAL_SIMILARITY, "critical").otherwise("high")


def formula_similarity(prep: DataFrame) -> DataFrame:
    """Ratio of normalized canonical (first) and local (second) formula, per definition."""
    return with_similarity(prep, "norm_canonical", "norm_local").select("definition_id", "metric_id", "similarity")


def canonical_formula_findings(prep: DataFrame) -> DataFrame:
    """Definitions whose local formula diverges from the canonical one."""
    eligible = prep.where(non_empty(F.col("canonical_formula")) & non_empty(F.col("local_formula")))
    scored = with_similarity(eligible, "norm_canonical", "norm_local")
    return scored.where(F.col("similarity") < SIMILARITY_THRESHOLD).select(
        "*",
        F.lit("formula").alias("divergence_type"),
        formula_severity(F.col("similarity")).alias("severity"),
    )


def computing_other_metrics(prep: DataFrame, metrics: DataFrame) -> DataFrame:
    """Definitions whose formula differs from their metric's but equals that of others of ``metrics``, listed by id.

    ``flagged`` tells whether the formula is unlike its metric's enough to count as divergent.
    """
    formulas = metrics.groupBy(normalize_formula(F.col("formula")).alias("_formula")).agg(F.array_sort(F.collect_set("metric_id")).alias("computes_metric_ids"))
    other = prep.where((F.col("norm_local") != F.col("norm_canonical")) & (F.col("norm_local") != "") & (F.col("norm_canonical") != ""))
    found = with_similarity(other.join(formulas, F.col("norm_local") == F.col("_formula")), "norm_canonical", "norm_local")
    return found.select("definition_id", "metric_id", "source_id", "computes_metric_ids", (F.col("similarity") < SIMILARITY_THRESHOLD).alias("flagged"))


def naming_findings(prep: DataFrame) -> DataFrame:
    """Definitions whose local name differs from the metric name, ignoring case and underscores."""
    differs = ~F.coalesce(name_key(F.col("local_name")) == name_key(F.col("metric_name")), F.lit(False))
    return prep.where(differs).select(
        "*",
        F.lit(None).cast("double").alias("similarity"),
        F.lit("naming").alias("divergence_type"),
        F.lit("medium").alias("severity"),
    )


def definition_pairs(prep: DataFrame) -> DataFrame:
    """Every unordered pair of definitions of one metric, a before b, with ``seq``.

    The self-join is on the metric only, so pairs never cross metrics; a
    metric with k definitions yields k(k-1)/2 pairs. ``seq`` numbers pairs by
    a's then b's position in closed form, without another window.
    """
    cols = [
        "definition_id", "source_id", "pos", "local_formula", "norm_local", "filters",
        "column_mapping", "system_name",
    ]
    a = prep.select("metric_id", "k", "metric_active", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = prep.select(F.col("metric_id").alias("_bm"), *[F.col(c).alias(f"b_{c}") for c in cols])
    pairs = a.join(b, (F.col("metric_id") == F.col("_bm")) & (F.col("a_pos") < F.col("b_pos"))).drop("_bm")
    i = F.col("a_pos").cast("long")
    j = F.col("b_pos").cast("long")
    k = F.col("k").cast("long")
    seq = (i - 1) * k - ((i - 1) * i) / 2 + (j - i)
    return pairs.withColumn("seq", seq.cast("long"))


def _set(c: Column) -> Column:
    return F.array_sort(F.array_distinct(c))


def _keys(c: Column) -> Column:
    return _set(F.transform(c, lambda x: x["canonical_column"]))


def divergence_log(prep: DataFrame) -> DataFrame:
    """All findings of the given definitions, ordered and numbered per metric.

    Order within a metric: per definition by position, its formula then
    naming finding; then per pair by (a, b) position, its formula, filter and
    column-mapping finding. One pass over the definitions and one self-join
    produce every finding: each row carries an array of optional findings
    that ``inline`` turns into rows.
    """
    canon_ok = non_empty(F.col("canonical_formula")) & non_empty(F.col("local_formula"))
    canon = with_similarity(prep, "norm_canonical", "norm_local", eligible=canon_ok)
    sim = F.col("similarity")
    naming = ~F.coalesce(name_key(F.col("local_name")) == name_key(F.col("metric_name")), F.lit(False))
    system = F.coalesce(F.col("system_name"), F.lit("unknown system"))
    canon_items = F.array_compact(
        F.array(
            F.when(
                sim < SIMILARITY_THRESHOLD,
                F.struct(
                    F.lit("formula").alias("divergence_type"),
                    formula_severity(sim).alias("severity"),
                    F.lit(0).alias("_kind"),
                    sim.alias("similarity"),
                    F.lit(None).cast("array<string>").alias("difference"),
                    F.lit(None).cast("array<string>").alias("only_in_a"),
                    F.lit(None).cast("array<string>").alias("only_in_b"),
                    F.format_string(
                        "%s formula differs from the governance standard (similarity %.2f)", system, sim
                    ).alias("detail"),
                    F.format_string(
                        "Align the %s formula with the canonical formula of %s", system, F.col("metric_name")
                    ).alias("recommendation"),
                ),
            ),
            F.when(
                naming,
                F.struct(
                    F.lit("naming").alias("divergence_type"),
                    F.lit("medium").alias("severity"),
                    F.lit(1).alias("_kind"),
                    F.lit(None).cast("double").alias("similarity"),
                    F.lit(None).cast("array<string>").alias("difference"),
                    F.lit(None).cast("array<string>").alias("only_in_a"),
                    F.lit(None).cast("array<string>").alias("only_in_b"),
                    F.format_string(
                        "%s calls the metric '%s' instead of '%s'", system, F.col("local_name"), F.col("metric_name")
                    ).alias("detail"),
                    F.format_string(
                        "Rename '%s' in %s to '%s'", F.col("local_name"), system, F.col("metric_name")
                    ).alias("recommendation"),
                ),
            ),
        )
    )
    canonical = canon.select(
        "metric_id",
        F.lit(None).cast("long").alias("definition_a"),
        F.col("definition_id").alias("definition_b"),
        F.lit(None).cast("long").alias("source_a_id"),
        F.col("source_id").alias("source_b_id"),
        F.lit(0).alias("_stage"),
        F.col("pos").cast("long").alias("_p1"),
        F.inline(canon_items),
    )

    pairs = definition_pairs(prep)
    pair_ok = non_empty(F.col("a_local_formula")) & non_empty(F.col("b_local_formula"))
    pairs = with_similarity(pairs, "a_norm_local", "b_norm_local", eligible=pair_ok)
    a = F.coalesce(F.col("a_system_name"), F.lit("unknown system"))
    b = F.coalesce(F.col("b_system_name"), F.lit("unknown system"))
    fa, fb = _set(F.col("a_filters")), _set(F.col("b_filters"))
    filter_diff = F.array_sort(F.array_union(F.array_except(fa, fb), F.array_except(fb, fa)))
    ka, kb = _keys(F.col("a_column_mapping")), _keys(F.col("b_column_mapping"))
    pair_items = F.array_compact(
        F.array(
            F.when(
                sim < SIMILARITY_THRESHOLD,
                F.struct(
                    F.lit("formula").alias("divergence_type"),
                    formula_severity(sim).alias("severity"),
                    F.lit(0).alias("_kind"),
                    sim.alias("similarity"),
                    F.lit(None).cast("array<string>").alias("difference"),
                    F.lit(None).cast("array<string>").alias("only_in_a"),
                    F.lit(None).cast("array<string>").alias("only_in_b"),
                    F.format_string("%s and %s use different formulas (similarity %.2f)", a, b, sim).alias("detail"),
                    F.format_string("Agree on one formula between %s and %s", a, b).alias("recommendation"),
                ),
            ),
            F.when(
                (F.size(fa) > 0) & (F.size(fb) > 0) & (fa != fb),
                F.struct(
                    F.lit("filter").alias("divergence_type"),
                    F.lit("high").alias("severity"),
                    F.lit(1).alias("_kind"),
                    F.lit(None).cast("double").alias("similarity"),
                    filter_diff.alias("difference"),
                    F.lit(None).cast("array<string>").alias("only_in_a"),
                    F.lit(None).cast("array<string>").alias("only_in_b"),
                    F.format_string(
                        "%s and %s apply different filters: %s", a, b, F.array_join(filter_diff, ", ")
                    ).alias("detail"),
                    F.format_string("Standardize the filters of %s and %s", a, b).alias("recommendation"),
                ),
            ),
            F.when(
                (F.size(F.col("a_column_mapping")) > 0) & (F.size(F.col("b_column_mapping")) > 0) & (ka != kb),
                F.struct(
                    F.lit("column_mapping").alias("divergence_type"),
                    F.lit("medium").alias("severity"),
                    F.lit(2).alias("_kind"),
                    F.lit(None).cast("double").alias("similarity"),
                    F.lit(None).cast("array<string>").alias("difference"),
                    F.array_sort(F.array_except(ka, kb)).alias("only_in_a"),
                    F.array_sort(F.array_except(kb, ka)).alias("only_in_b"),
                    F.format_string(
                        "%s and %s map different canonical columns (only in %s: %s; only in %s: %s)",
                        a, b, a, F.array_join(F.array_sort(F.array_except(ka, kb)), ", "),
                        b, F.array_join(F.array_sort(F.array_except(kb, ka)), ", "),
                    ).alias("detail"),
                    F.format_string("Map the same canonical columns in %s and %s", a, b).alias("recommendation"),
                ),
            ),
        )
    )
    pairwise = pairs.select(
        "metric_id",
        F.col("a_definition_id").alias("definition_a"),
        F.col("b_definition_id").alias("definition_b"),
        F.col("a_source_id").alias("source_a_id"),
        F.col("b_source_id").alias("source_b_id"),
        F.lit(1).alias("_stage"),
        F.col("seq").alias("_p1"),
        F.inline(pair_items),
    )
    log = canonical.unionByName(pairwise)
    w = Window.partitionBy("metric_id").orderBy("_stage", "_p1", "_kind")
    return log.withColumn("seq", F.row_number().over(w).cast("long"))


def divergent_sources(prep: DataFrame, log: DataFrame) -> DataFrame:
    """Per metric with definitions: the set S of systems counted as divergent.

    S starts with the systems of canonical findings; pairwise findings are then
    folded in log order, adding ``source_a`` when neither side is in S yet.
    Findings touching a system already in the starting set can never change S,
    so they are dropped before the ordered fold (a higher-order ``aggregate``
    over the metric's remaining findings).
    """
    start = (
        log.where(F.col("_stage") == 0)
        .groupBy("metric_id")
        .agg(F.array_distinct(F.collect_list("source_b_id")).alias("s0"))
    )
    metrics = prep.select("metric_id").distinct()
    base = metrics.join(start, "metric_id", "left").select(
        "metric_id", F.coalesce(F.col("s0"), F.array().cast("array<bigint>")).alias("s0")
    )
    pair_rows = log.where(F.col("_stage") == 1).join(base, "metric_id")
    open_rows = pair_rows.where(
        ~F.coalesce(F.array_contains("s0", F.col("source_a_id")), F.lit(False))
        & ~F.coalesce(F.array_contains("s0", F.col("source_b_id")), F.lit(False))
    )
    folded_in = open_rows.groupBy("metric_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "source_a_id", "source_b_id"))).alias("steps")
    )
    joined = base.join(folded_in, "metric_id", "left")

    def step(acc, x):
        seen = F.array_contains(acc, x["source_a_id"]) | F.array_contains(acc, x["source_b_id"])
        return F.when(F.coalesce(seen, F.lit(False)), acc).otherwise(F.array_append(acc, x["source_a_id"]))

    final = F.aggregate(F.coalesce(F.col("steps"), F.array()), F.col("s0"), step)
    return joined.select(
        "metric_id",
        F.array_sort(F.array_distinct(final)).alias("divergent_source_ids"),
    ).select("metric_id", "divergent_source_ids", F.size("divergent_source_ids").cast("int").alias("divergent_count"))


def consistency_scores(active_metrics: DataFrame, prep: DataFrame, log: DataFrame) -> DataFrame:
    """Per active metric: sources, consistent and divergent counts, score and status."""
    totals = prep.groupBy("metric_id").agg(F.count(F.lit(1)).alias("total"))
    findings = log.groupBy("metric_id").agg(F.count(F.lit(1)).alias("finding_count"))
    div = divergent_sources(prep, log)
    j = (
        active_metrics.select("metric_id")
        .join(totals, "metric_id", "left")
        .join(div, "metric_id", "left")
        .join(findings, "metric_id", "left")
    )
    total = F.coalesce(F.col("total"), F.lit(0))
    divergent = F.coalesce(F.col("divergent_count"), F.lit(0))
    consistent = total - divergent
    raw = F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * consistent / total)
    status = (
        F.when(total == 0, "consistent")
        .when(raw == 100.0, "consistent")
        .when(raw >= 50.0, "partial")
        .otherwise("divergent")
    )
    return j.select(
        "metric_id",
        total.cast("int").alias("total_sources"),
        consistent.cast("int").alias("consistent_sources"),
        divergent.cast("int").alias("divergent_sources"),
        F.bround(raw, 1).alias("consistency_score"),
        status.alias("status"),
        F.coalesce(F.col("finding_count"), F.lit(0)).cast("long").alias("finding_count"),
    )


def advice(active_metrics: DataFrame, prep: DataFrame, log: DataFrame) -> DataFrame:
    """Ordered advice kinds and messages per active metric."""
    totals = prep.groupBy("metric_id").agg(F.count(F.lit(1)).alias("total"))
    flags = log.groupBy("metric_id").agg(
        F.bool_or(F.col("severity") == "critical").alias("critical"),
        *[F.bool_or(F.col("divergence_type") == t).alias(t) for t in ADVICE_ORDER[1:]],
        F.count(F.lit(1)).alias("n"),
    )
    j = active_metrics.select("metric_id").join(totals, "metric_id", "left").join(flags, "metric_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0))
    kinds = F.array_compact(
        F.array(*[F.when(F.coalesce(F.col(t), F.lit(False)), F.lit(t)) for t in ADVICE_ORDER])
    )
    kinds = F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.array(F.lit("all_clear"))).otherwise(kinds)
    kinds = F.when(total == 1, F.array_append(kinds, F.lit("single_source"))).otherwise(kinds)
    kinds = F.when(total == 0, F.array(F.lit("no_definitions"))).otherwise(kinds)
    msg_map = F.create_map(*[x for k, v in ADVICE_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    return j.select(
        "metric_id",
        kinds.alias("advice"),
    ).select("metric_id", "advice", F.transform("advice", lambda a: msg_map[a]).alias("messages"))


def sources_compared(active_metrics: DataFrame, log: DataFrame, systems: DataFrame) -> DataFrame:
    """Per active metric, the ids on either side of its findings that the catalog ``systems`` has."""
    ids = log.select("metric_id", F.explode(F.array("source_a_id", "source_b_id")).alias("sid")).where(
        F.col("sid").isNotNull()
    )
    ids = ids.join(systems.select(F.col("system_id").alias("sid")), "sid", "left_semi")
    per = ids.groupBy("metric_id").agg(F.array_sort(F.collect_set("sid")).alias("source_ids"))
    return active_metrics.select("metric_id").join(per, "metric_id", "left").select(
        "metric_id", F.coalesce(F.col("source_ids"), F.array().cast("array<bigint>")).alias("source_ids")
    )


def system_divergence_ranking(prep: DataFrame, log: DataFrame) -> DataFrame:
    """Per system: its definitions, how many of them are blamed by a finding, and findings by type.

    A definition is blamed when its system is the second side of a finding of
    its metric (the governance standard is the first side of canonical
    findings). Systems are ranked by blamed definitions, then by findings.
    """
    defs = prep.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("definitions"),
        F.first("system_name", ignorenulls=True).alias("system_name"),
    )
    blamed = log.groupBy(F.col("source_b_id").alias("source_id")).agg(
        F.count_distinct("metric_id").alias("blamed_definitions"),
        F.count(F.lit(1)).alias("findings"),
        *[F.count_if(F.col("divergence_type") == t).alias(f"{t}_findings") for t in ("formula", "naming", "filter", "column_mapping")],
        F.count_if(F.col("severity") == "critical").alias("critical_findings"),
    )
    j = defs.join(blamed, "source_id", "left").fillna(
        0, ["blamed_definitions", "findings", "formula_findings", "naming_findings", "filter_findings", "column_mapping_findings", "critical_findings"]
    )
    w = Window.orderBy(F.col("blamed_definitions").desc(), F.col("findings").desc(), F.col("source_id"))
    return j.select(
        "source_id",
        "system_name",
        F.col("definitions").cast("long"),
        F.col("blamed_definitions").cast("long"),
        F.round(F.lit(100.0) * F.col("blamed_definitions") / F.col("definitions"), 2).alias("blamed_percentage"),
        F.col("findings").cast("long"),
        F.col("critical_findings").cast("long"),
        F.col("formula_findings").cast("long"),
        F.col("naming_findings").cast("long"),
        F.col("filter_findings").cast("long"),
        F.col("column_mapping_findings").cast("long"),
        F.row_number().over(w).cast("int").alias("rank"),
    )
