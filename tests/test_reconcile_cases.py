"""Reconciliation of small hand-made catalogs with known outcomes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fidelis.operators import reconcile as RC

F_CANON = "SUM(amount) WHERE status = 'completed'"

DEF_SCHEMA = (
    "definition_id long, metric_id long, source_id long, local_name string, local_formula string, "
    "filters array<string>, column_mapping array<struct<canonical_column:string,local_column:string>>, "
    "is_consistent boolean"
)


def catalog(spark, defs, metrics=None):
    metrics = metrics or [(1, "total_revenue", F_CANON, True)]
    m = spark.createDataFrame(metrics, "metric_id long, name string, formula string, is_active boolean")
    s = spark.createDataFrame([(10, "A"), (11, "B"), (12, "C")], "system_id long, name string")
    d = spark.createDataFrame(defs, DEF_SCHEMA)
    prep = RC.prepare(d, m, s).where("metric_active")
    log = RC.divergence_log(prep)
    active = m.where("is_active").select("metric_id")
    return prep, log, active


def d(i, src, name="total_revenue", formula=F_CANON, filters=(), mapping=()):
    return (i, 1, src, name, formula, list(filters), [{"canonical_column": k, "local_column": v} for k, v in mapping], True)


def scores(spark, defs, metrics=None):
    prep, log, active = catalog(spark, defs, metrics)
    return {r.metric_id: r for r in RC.consistency_scores(active, prep, log).collect()}, log


def test_no_definitions(spark):
    s, _ = scores(spark, [(1, 99, 10, "x", "", [], [], True)][:0])
    assert (s[1].total_sources, s[1].consistency_score, s[1].status) == (0, 0.0, "consistent")


def test_one_and_two_matching_definitions(spark):
    s, _ = scores(spark, [d(1, 10)])
    assert (s[1].consistency_score, s[1].status) == (100.0, "consistent")
    s, log = scores(spark, [d(1, 10), d(2, 11)])
    assert (s[1].consistency_score, s[1].status, log.count()) == (100.0, "consistent", 0)


def test_divergent_second_definition(spark):
    s, log = scores(spark, [d(1, 10), d(2, 11, "rev_total", "COUNT(transactions) * avg_price")])
    kinds = [(r.divergence_type, r.severity) for r in log.orderBy("seq").collect()]
    assert kinds == [("formula", "critical"), ("naming", "medium"), ("formula", "critical")]
    assert (s[1].consistency_score, s[1].status) == (50.0, "partial")


def test_misnamed_single_definition(spark):
    s, _ = scores(spark, [d(1, 10, "rev_total_usd")])
    assert (s[1].consistency_score, s[1].status) == (0.0, "divergent")


def test_filter_fold_is_order_dependent(spark):
    defs = [d(1, 10, formula="", filters=["x"]), d(2, 11, formula="", filters=["y"]), d(3, 12, formula="", filters=["z"])]
    prep, log, active = catalog(spark, defs)
    assert log.where(F.col("divergence_type") == "filter").count() == 3
    div = RC.divergent_sources(prep, log).collect()[0]
    assert list(div.divergent_source_ids) == [10, 11]
    s = RC.consistency_scores(active, prep, log).collect()[0]
    assert (s.consistency_score, s.status) == (33.3, "divergent")
    blamed = {r.source_b_id for r in log.collect()}
    assert blamed == {11, 12}


@pytest.mark.parametrize(
    "fa, fb",
    [(["x", "y"], ["y", "x", "x"]), (["x"], [])],
)
def test_equal_or_empty_filter_sets_give_no_finding(spark, fa, fb):
    _, log, _ = catalog(spark, [d(1, 10, filters=fa), d(2, 11, filters=fb)])
    assert log.count() == 0


def test_mapping_keys_only(spark):
    _, log, _ = catalog(spark, [d(1, 10, mapping=[("amount", "a")]), d(2, 11, mapping=[("amount", "b")])])
    assert log.count() == 0
    s, log = scores(spark, [d(1, 10, mapping=[("amount", "a")]), d(2, 11, mapping=[("amount", "a"), ("tax", "t")])])
    assert [(r.divergence_type, r.severity) for r in log.collect()] == [("column_mapping", "medium")]
    assert (s[1].consistency_score, s[1].status) == (50.0, "partial")


def test_similarity_values(spark):
    df = spark.createDataFrame(
        [
            (1, F_CANON, 'sum (amount)  where status="completed"'),
            (2, F_CANON, F_CANON.replace("=", "!=")),
            (3, F_CANON, F_CANON.replace("SUM", "AVG")),
        ],
        "id int, a string, b string",
    )
    from fidelis.functions.text import normalize_formula

    n = df.select("id", normalize_formula(F.col("a")).alias("na"), normalize_formula(F.col("b")).alias("nb"))
    got = {r.id: round(r.similarity, 4) for r in RC.with_similarity(n, "na", "nb").collect()}
    assert got == {1: 1.0, 2: 0.96, 3: 0.9167}


def test_pairs_never_cross_metrics_and_number_in_order(spark):
    defs = [d(1, 12), d(2, 10), d(3, 11)] + [(4, 2, 10, "m2", "", [], [], True)]
    metrics = [(1, "total_revenue", F_CANON, True), (2, "m2", "", True)]
    prep, _, _ = catalog(spark, defs, metrics)
    pairs = RC.definition_pairs(prep).orderBy("metric_id", "seq").collect()
    assert [(p.metric_id, p.seq, p.a_source_id, p.b_source_id) for p in pairs] == [
        (1, 1, 10, 11), (1, 2, 10, 12), (1, 3, 11, 12),
    ]


def test_systems_missing_from_the_catalog_are_not_listed_as_compared(spark):
    _, log, active = catalog(spark, [d(1, 10), d(2, 99, "rev_total", "COUNT(transactions)"), d(3, 11, "rev_total")])
    systems = spark.createDataFrame([(10,), (11,)], "system_id long")
    assert {99, 10, 11} <= {i for r in log.collect() for i in (r.source_a_id, r.source_b_id)}
    assert [list(r.source_ids) for r in RC.sources_compared(active, log, systems).collect()] == [[10, 11]]
