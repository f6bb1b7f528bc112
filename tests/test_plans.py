"""Physical plans: bounded scans, pushed filters, and no Python outside formula similarity."""

from __future__ import annotations

import re

import pytest

from fidelis.plans import lineage_jobs, monitoring_jobs, reconcile_jobs, trust_jobs, validation_jobs


def physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def scans(df) -> int:
    return len(re.findall(r"FileScan parquet", physical(df)))


def test_trust_score_reads_the_records_twice_at_most(spark, sf001):
    # One fused aggregate for five dimensions, one key aggregate for uniqueness.
    records = trust_jobs._records(spark, sf001)
    from fidelis.operators import trust as T
    from fidelis.plans import customer_rules as R

    plan = T.trust_score(records, ["source_id"], R.trust_config())
    assert scans(plan) <= 2


def test_validation_suite_reads_the_records_twice_at_most(spark, sf001):
    results = validation_jobs.suite_results(validation_jobs._records(spark, sf001))
    assert scans(results) <= 2


@pytest.mark.parametrize(
    "job",
    [
        trust_jobs.score_completeness,
        trust_jobs.grouped_trust_by_day,
        validation_jobs.check_uniqueness,
        validation_jobs.duplicate_samples,
        monitoring_jobs.source_history,
        monitoring_jobs.score_drop_alerts,
        lineage_jobs.lineage_neighbourhood,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert "EvalPython" not in plan


def test_similarity_is_the_only_python_step(spark, sf001):
    plan = physical(reconcile_jobs.formula_similarity(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf001):
    df = monitoring_jobs.source_history(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final or "WindowGroupLimit" in physical(df)


@pytest.mark.parametrize(
    "job",
    [
        trust_jobs.grouped_trust_by_day,
        trust_jobs.score_uniqueness,
        validation_jobs.check_completeness,
        validation_jobs.check_uniqueness,
        validation_jobs.duplicate_samples,
        validation_jobs.validation_report,
        validation_jobs.policy_gate,
        reconcile_jobs.metric_consistency_scores,
        reconcile_jobs.definition_pairs,
        reconcile_jobs.divergent_sources,
        lineage_jobs.lineage_edge_transformations,
        lineage_jobs.lineage_flow_metrics,
        monitoring_jobs.latest_per_source,
        monitoring_jobs.source_history,
        monitoring_jobs.score_drop_alerts,
        monitoring_jobs.trust_dimension_regressions,
        monitoring_jobs.failed_rule_counts,
        monitoring_jobs.daily_quality_trend,
    ],
    ids=lambda f: f.__name__,
)
def test_per_group_jobs_never_gather_into_one_partition(spark, sf001, job):
    # Global totals may end in one partition after partial aggregation; per-group work never should.
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
