"""Histories gather all runs; written documents are whole."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from fidelis.plans import catalog_jobs, customer_rules, trust_jobs, validation_jobs
from fidelis.session import history_dir
from fidelis.sources.documents import write_document
from fidelis.sources.tables import read_history


def joined(out_dir: Path) -> dict:
    parts = sorted((out_dir / "document").glob("attempt=*/piece=*/part-*"))
    return json.loads("".join(p.read_text() for p in parts))


def test_document_parts_join_into_the_document(spark, tmp_path):
    rows = spark.range(0, 5000, numPartitions=7).select("id", F.concat(F.lit('a"ü\n'), "id").alias("name"), F.lit(None).cast("string").alias("gap"))
    repeated = rows.union(rows.filter("id = 3").withColumn("id", F.lit(9999))).union(rows.limit(1).withColumn("name", F.lit(None)))
    sections = {"list": (rows, None), "none": (rows.filter("false"), None), "map": (repeated, "name"), "empty": (rows.filter("false"), "name")}
    counts = write_document(sections, {"version": "1, 0", "n": None}, str(tmp_path))
    assert counts == {"list": 5000, "none": 0, "map": 5002, "empty": 0}
    found = joined(tmp_path)
    assert list(found) == ["version", "n", "list", "none", "map", "empty"]
    assert (found["version"], found["n"], found["none"], found["empty"]) == ("1, 0", None, [], {})
    assert sorted(e["id"] for e in found["list"]) == list(range(5000))
    assert found["list"][0].keys() == {"id", "name", "gap"}
    assert len(found["map"]) == 5000 and found["map"]['a"ü\n3']["id"] == 9999


def test_document_without_fields(spark, tmp_path):
    rows = spark.range(2)
    write_document({"only": (rows, None)}, {}, str(tmp_path))
    assert sorted(e["id"] for e in joined(tmp_path)["only"]) == [0, 1]


def test_policy_follows_the_limits(spark, monkeypatch):
    monkeypatch.setattr(customer_rules, "COMPLETENESS_ABOVE", 91)
    policy = catalog_jobs.data_quality_policy(spark).first()
    assert "completeness of customer_id, revenue, order_count > 91%" in policy.rules


def runs(spark, history: str) -> int:
    return read_history(spark, history_dir(spark, history)).select("run").distinct().count()


def test_runs_over_other_inputs_or_rules_are_added(spark, sf0001, monkeypatch):
    trust_jobs.score_source_trust(spark, sf0001)
    validation_jobs.validate_source_extracts(spark, sf0001).collect()
    names = ["trust_history", "validation_history/validation_runs", "validation_history/check_details"]
    before = [runs(spark, n) for n in names]
    trust_jobs.score_source_trust(spark, sf0001)
    first = validation_jobs.validate_source_extracts(spark, sf0001).collect()
    assert [runs(spark, n) for n in names] == before

    monkeypatch.setattr(customer_rules, "VALUE_RANGES", {"revenue": (-1e300, 1e300), "order_count": (-1e9, 1e9)})
    trust_jobs.score_source_trust(spark, sf0001)
    wider = validation_jobs.validate_source_extracts(spark, sf0001).collect()
    assert [runs(spark, n) for n in names] == [n + 1 for n in before]
    assert sum(r.passed_rules for r in wider) > sum(r.passed_rules for r in first)


def test_results_from_details_are_those_of_the_suite(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        records = validation_jobs._records(spark, folder)
        details = validation_jobs.check_details(records)
        found = validation_jobs.results_from_details(details, records)
        wanted = validation_jobs.suite_results(records)
        assert set(found.collect()) == set(wanted.select(found.columns).collect())


def test_records_are_read_twice_for_a_validation_run(spark, sf0001):
    plan = validation_jobs.check_details(validation_jobs._records(spark, sf0001))
    assert plan._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 2
