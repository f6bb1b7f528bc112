"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.session import materialize


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With ``both_ways`` only neighbours above the node are moved (the large
    star), else only its smaller neighbours and itself (the small star).
    """
    ends = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    if both_ways:
        ends = ends.union(ends.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = ends.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    moved = ends.filter("v > u") if both_ways else ends.union(ends.select("u", F.col("u").alias("v")))
    return moved.join(lowest, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every linked node but the smallest of its component: (``node``, ``component``).

    ``links`` has two columns of ids. Large and small stars alternate until
    nothing moves; every round stores its links, so plans stay short and a
    lost executor costs one round. Hot nodes are joined, never collected.
    """
    first, second = links.columns
    edges = materialize(links.select(F.col(first).alias("u"), F.col(second).alias("v")).filter("u <> v").distinct())
    seen = None
    while True:
        edges = materialize(_towards_smallest(_towards_smallest(edges, True), False))
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
