"""Cases at the edges of values, formats and sizes. The odd inputs are made up for these tests."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from fidelis.functions.ids import dense_numbers
from fidelis.plans import monitoring_jobs
from fidelis.sources.interchange import parse_top


def test_new_ids_are_unique_over_many_partitions(spark, tmp_path):
    rows = spark.range(0, 250_000, numPartitions=16).select(F.sha2(F.col("id").cast("string"), 256).alias("name"))
    dense_numbers(rows, ["name"], 1000, "new_id").write.parquet(str(tmp_path / "ids"))
    got = spark.read.parquet(str(tmp_path / "ids")).agg(F.count_distinct("new_id"), F.min("new_id"), F.max("new_id")).first()
    assert tuple(got) == (250_000, 1000, 250_999)


def test_only_whole_valid_json_is_accepted(spark):
    bodies = ['{"osi_version": "1.0"}', " {} \n", "{'osi_version': '1.0'}", '{"osi_version": "1.0"} tail', "{}{}", "{}, {}", '{"a": ', None]
    got = parse_top(spark.createDataFrame([(b,) for b in bodies], "body string")).select("valid").collect()
    assert [r.valid for r in got] == [True, True] + [False] * 6


def test_only_strings_count_as_failed_rules(spark, tmp_path):
    details = ['{"failed_rules": ["a", 5, "a", null, "5"]}', "{'failed_rules': ['a']}", '{"failed_rules": ["a"]} x', '{"failed_rules": "a"}', None]
    runs = spark.createDataFrame([(1, d) for d in details], "source_id long, details string").withColumn("run_at", F.lit("2024-01-01").cast("timestamp"))
    runs.write.parquet(str(tmp_path / "quality_runs.parquet"))
    got = monitoring_jobs.failed_rule_counts(spark, str(tmp_path)).collect()
    assert sorted((r.rule_name, r.failing_runs) for r in got) == [("5", 1), ("a", 1)]
