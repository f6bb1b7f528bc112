"""Laws of catalog changes: cascades leave no orphans and are idempotent; reruns reuse snapshots."""

from __future__ import annotations

from pyspark.sql import functions as F

from fidelis.operators import catalog as C
from fidelis.plans import catalog_jobs
from fidelis.sources.tables import read_table


def tables(spark, base):
    return [read_table(spark, base, n) for n in catalog_jobs.CASCADE_TABLES]


def test_cascade_leaves_no_orphans_and_is_idempotent(spark, odd_dir):
    first = C.cascade_delete(*tables(spark, odd_dir), ~F.col("is_active"))
    kept = {name: frames[0] for name, frames in first.items()}
    gone = {r.system_id for r in read_table(spark, odd_dir, "data_systems").where(~F.col("is_active")).collect()}
    assert not {r.source_id for r in kept["metric_definitions"].collect()} & gone
    assert not {x for r in kept["flow_requests"].collect() for x in (r.from_id, r.to_id)} & gone
    assert not {r.source_id for r in kept["quality_runs"].collect()} & gone
    assert not {r.source_id for r in kept["trust_history"].collect()} & gone
    second = C.cascade_delete(*[kept[n] for n in catalog_jobs.CASCADE_TABLES], ~F.col("is_active"))
    for name, (again, before) in second.items():
        assert again.count() == before.count(), name


def test_cascade_job_counts_add_up_and_reruns_agree(spark, sf001):
    a = {r.table_name: r for r in catalog_jobs.catalog_cascade_delete(spark, sf001).collect()}
    b = {r.table_name: r for r in catalog_jobs.catalog_cascade_delete(spark, sf001).collect()}
    assert a == b
    for r in a.values():
        assert r.rows_after == r.rows_before - r.rows_removed
