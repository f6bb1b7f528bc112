"""Trust scoring and validation on small tables with hand-computed expectations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fidelis.operators import trust as T

UTC = dt.timezone.utc
SCHEMA = "customer_id long, revenue double, order_count long, customer_segment string, last_purchase_date timestamp"


@pytest.fixture(scope="module")
def five_rows(spark):
    rows = [
        (1, 100.0, 1, "gold", dt.datetime(2024, 1, 30, tzinfo=UTC)),
        (2, 200.0, 2, "silver", dt.datetime(2024, 1, 1, tzinfo=UTC)),
        (2, 300.0, 3, None, dt.datetime(2023, 1, 31, tzinfo=UTC)),
        (4, None, 4, "gold", None),
        (5, -100.0, 5, "bronze", dt.datetime(2024, 1, 31, tzinfo=UTC)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def trust_cfg():
    return T.TrustConfig(
        critical_columns=["customer_id", "revenue", "order_count"],
        timestamp_column="last_purchase_date",
        max_age_days=90,
        as_of="2024-01-31T12:00:00Z",
        key_columns=["customer_id"],
    )


def test_trust_score_of_five_rows(five_rows):
    r = T.trust_score(five_rows, [], trust_cfg()).collect()[0]
    assert (r.completeness, r.accuracy, r.consistency, r.timeliness, r.validity, r.uniqueness) == (
        93.33, 75.0, 29.54, 59.0, 75.0, 60.0,
    )
    assert r.overall_score == 64.15 and r.trust_level == "medium"
    assert [i.split(":")[0] for i in r.issues] == ["Low consistency score", "Low timeliness score", "Low uniqueness score"]


def test_trust_score_of_empty_and_single_row(spark):
    empty = spark.createDataFrame([], SCHEMA)
    r = T.trust_score(empty, [], T.TrustConfig()).collect()[0]
    assert (r.completeness, r.accuracy, r.consistency, r.timeliness, r.validity, r.uniqueness) == (0, 75, 80, 70, 75, 100)
    assert r.overall_score == 61.75 and r.trust_level == "medium"
    one = spark.createDataFrame([(1, 1.0, 1, "gold", dt.datetime(2024, 1, 1, tzinfo=UTC))], SCHEMA)
    r = T.trust_score(one, [], T.TrustConfig()).collect()[0]
    assert r.overall_score == 81.75 and r.trust_level == "high"


def test_grouped_scores_equal_separate_runs(five_rows):
    tagged = five_rows.withColumn("g", (F.col("customer_id") % 2).cast("int"))
    grouped = {r.g: r for r in T.trust_score(tagged, ["g"], trust_cfg()).collect()}
    for g in (0, 1):
        alone = T.trust_score(tagged.where(F.col("g") == g).drop("g"), [], trust_cfg()).collect()[0]
        got = grouped[g]
        for d in T.DIMENSIONS + ("overall_score", "trust_level"):
            assert getattr(got, d) == getattr(alone, d), (g, d)


def test_scores_do_not_depend_on_partitioning(five_rows):
    a = T.trust_score(five_rows.repartition(5), [], trust_cfg()).collect()[0]
    b = T.trust_score(five_rows.coalesce(1), [], trust_cfg()).collect()[0]
    assert a == b


def test_weights_must_sum_to_one():
    with pytest.raises(ValueError):
        T.validate_weights({"completeness": 0.5, "accuracy": 0.3})
    assert T.validate_weights({"completeness": 0.4, "accuracy": 0.3, "timeliness": 0.3})["validity"] == 0.0


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 5.0)], "customer_id long, revenue double")
    r = T.group_measures(df, [], T.TrustConfig(critical_columns=["revenue"]), ("completeness",)).collect()[0]
    assert r.completeness == 50.0


@pytest.fixture(scope="module")
def two_systems(spark):
    schema = "k long, amount double, label string"
    left = spark.createDataFrame(
        [(1, 10.0, "a"), (2, 20.0, "b"), (3, None, None), (None, 7.0, "d"), (9, 1.0, "e")], schema
    )
    right = spark.createDataFrame([(1, 10.005, "a"), (2, 21.0, "c"), (3, 5.0, None), (None, 7.0, "d")], schema)
    return left, right


def test_cross_system_consistency_score(two_systems):
    left, right = two_systems
    r = T.cross_consistency(left, right, "k", ["amount", "label"]).collect()[0]
    assert (r.joined_rows, r.consistency) == (4, 37.5)


def test_empty_join_scores_fallback(spark):
    schema = "k long, amount double, label string"
    left = spark.createDataFrame([(1, 1.0, "x")], schema)
    right = spark.createDataFrame([(2, 1.0, "x")], schema)
    r = T.cross_consistency(left, right, "k", ["amount", "label"]).collect()[0]
    assert (r.joined_rows, r.consistency) == (0, 50.0)
