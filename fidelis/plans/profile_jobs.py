"""Jobs that profile customer records and catalogs: outliers, shared customers, keys and snapshot differences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fidelis.functions.measures import ts_lit
from fidelis.operators import sketches as S
from fidelis.operators.keys import minimal_keys
from fidelis.operators.snapshots import changed_keys
from fidelis.plans.catalog_jobs import apply_metric_changes
from fidelis.session import history_dir, output_dir
from fidelis.sources.tables import append_history, read_history, read_table, write_snapshot

MONITORED = ["revenue", "order_count"]
# What a record says about the customer; delivery times and batches are left out.
RECORD_COLUMNS = [
    "customer_id", "revenue", "order_count", "customer_segment", "last_purchase_date", "country_code", "email", "notes", "updated_at",
]
CATALOG_FIELDS = ["display_name", "description", "formula", "data_type", "category", "owner", "tags", "is_active"]


def monitor_value_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day's outlying revenues and order counts per system, judged by the 30 days before.

    The daily sketches and the outlying records, for review, are stored.
    """
    records = read_table(spark, base_dir, "customer_records")
    folder = output_dir(spark, "monitor_value_outliers", base_dir, ["customer_records"])
    sketches = write_snapshot(S.daily_sketches(records, MONITORED), f"{folder}/sketches")
    bounds = write_snapshot(S.baselines(sketches), f"{folder}/baselines")
    outlying = write_snapshot(S.outlying_records(records, bounds, MONITORED), f"{folder}/outlying_records")
    return S.judge_days(bounds, outlying)


def judge_new_day(spark: SparkSession, base_dir: str, day: dt.date) -> DataFrame:
    """``monitor_value_outliers`` for one new day: reads that day's records and the sketches of earlier days only.

    Run it once a day; the day's sketches and outlying records join their histories.
    """
    begin = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    records = read_table(spark, base_dir, "customer_records").where(
        (F.col("extracted_at") >= ts_lit(begin)) & (F.col("extracted_at") < ts_lit(begin + dt.timedelta(days=1)))
    )
    history, part = history_dir(spark, "value_sketches"), f"run_date={day}"
    today = append_history(S.daily_sketches(records, MONITORED), history, "sketches", part)
    earlier = read_history(spark, history).where(F.col("run_date").between(F.lit(day - dt.timedelta(days=S.BASELINE_DAYS)), F.lit(day)))
    bounds = S.baselines(earlier, today)
    outlying = append_history(S.outlying_records(records, bounds, MONITORED), history_dir(spark, "outlying_records"), "records", part)
    return S.judge_days(bounds, outlying)


def system_customer_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of customers that each pair of systems shares."""
    pairs = S.shared_keys(read_table(spark, base_dir, "customer_records"), "source_id", "customer_id")
    return pairs.toDF("source_a", "source_b", "customers_a", "customers_b", "shared_customers")


def discover_candidate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest sets of up to three columns that identify a record in each system's extract."""
    return minimal_keys(read_table(spark, base_dir, "customer_records"), "source_id", RECORD_COLUMNS)


def review_catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics that the pending bulk changes add to the catalog, remove from it or alter, with the fields that differ."""
    columns = ["name", *CATALOG_FIELDS]
    before = read_table(spark, base_dir, "metric_catalog").select(*columns)
    return changed_keys(before, apply_metric_changes(spark, base_dir).select(*columns), "name")
