"""Deterministic, distributed numbering of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fidelis.session import materialize


def dense_numbers(df: DataFrame, order_cols: list[str], start: F.Column | int, out: str = "row_number") -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order without a single-task sort.

    Rows are range-partitioned and sorted on the ordering columns; each
    partition's count gives its offset (a window over one row per partition),
    and rows are numbered within their partition. With a total order the
    numbers do not depend on how the range partitions fall, so reruns agree.
    ``start`` may be a column of a one-row DataFrame already joined in, or an int.
    """
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # Stored once: a second run of the range partitioning may draw other bounds.
    tagged = materialize(ranged.withColumn("_pid", F.spark_partition_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(*order_cols)
    base = F.lit(start) if isinstance(start, int) else start
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        out, (base + F.col("_off") + F.row_number().over(within) - 1).cast("long")
    )
    return numbered.drop("_pid", "_off")
