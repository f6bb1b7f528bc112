"""The order in which assets that feed each other can be refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.operators.lineage import cyclic_core
from fidelis.session import materialize


def spread_smallest(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Pass labels (name, label) along ``edges`` (source, target) until each node has the smallest that reaches it.

    A round passes on only what changed in the round before, so there are as many rounds as edges on the longest way.
    """
    risen = labels
    while True:
        arriving = risen.join(edges, risen["name"] == edges["source"]).groupBy("target").agg(F.min("label").alias("new"))
        known = labels.select(F.col("name").alias("_known"), F.col("label").alias("_label"))
        risen = materialize(
            arriving.join(known, F.col("target") == F.col("_known"), "left").where("_known IS NULL OR new < _label")
            .select(F.col("target").alias("name"), F.col("new").alias("label"))
        )
        if risen.isEmpty():
            return labels
        labels = materialize(labels.join(risen.select("name"), "name", "left_anti").union(risen))


def strong_components(edges: DataFrame) -> DataFrame:
    """Nodes on a cycle with the smallest name that they reach and are reached from: name, component.

    The smallest name that reaches a node marks an area. Within an area, exactly the nodes from which that name
    can be reached form its component. They are set aside, and the search goes on with the cycles left.
    """
    found = None
    left = materialize(cyclic_core(edges, "source", "target"))
    while not left.isEmpty():
        nodes = left.select(F.col("source").alias("name")).union(left.select("target")).distinct()
        areas = spread_smallest(left, nodes.select("name", F.col("name").alias("label")))
        of_source = areas.select(F.col("name").alias("source"), F.col("label").alias("_from"))
        of_target = areas.select(F.col("name").alias("target"), F.col("label").alias("_to"))
        inside = left.join(of_source, "source").join(of_target, "target").where("_from = _to")
        back = materialize(inside.select(F.col("target").alias("source"), F.col("source").alias("target")))
        members = spread_smallest(back, areas.where("name = label"))
        # A name that nothing leads back to is on no cycle.
        found = members if found is None else materialize(found.union(members))
        done = members.select(F.col("name").alias("_done"))
        rest = left.join(done, F.col("source") == F.col("_done"), "left_anti").join(done, F.col("target") == F.col("_done"), "left_anti")
        left = materialize(cyclic_core(rest, "source", "target"))
    return left.select(F.col("source").alias("name"), F.col("target").alias("component")) if found is None else found.toDF("name", "component")


def refresh_stages(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (source, target): asset, group_name, group_size, stage.

    Nodes that feed each other form a group, named by its smallest name. A group's stage is the number of groups
    on the longest way to it, itself included, so every edge between groups leads to a higher stage.
    """
    edges = materialize(edges.select("source", "target").dropna().distinct())
    components = strong_components(edges.where("source <> target"))
    nodes = edges.select(F.col("source").alias("name")).union(edges.select("target")).distinct()
    groups = materialize(nodes.join(components, "name", "left").select("name", F.coalesce("component", "name").alias("group_name")))

    of_source = groups.select(F.col("name").alias("source"), F.col("group_name").alias("_from"))
    of_target = groups.select(F.col("name").alias("target"), F.col("group_name").alias("_to"))
    between = edges.join(of_source, "source").join(of_target, "target").where("_from <> _to").select("_from", "_to").distinct()
    # The groups that stage n or a higher one feeds are in stage n + 1 or a higher one.
    between, stages, stage = materialize(between), groups.select("group_name", F.lit(1).alias("stage")).distinct(), 1
    while not between.isEmpty():
        stage += 1
        fed = materialize(between.select("_to").distinct())
        stages = stages.union(fed.select("_to", F.lit(stage)))
        between = materialize(between.join(fed.select(F.col("_to").alias("_from")), "_from", "left_semi"))
    highest = stages.groupBy("group_name").agg(F.max("stage").cast("int").alias("stage"))
    sizes = groups.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_name").join(highest, "group_name").select(F.col("name").alias("asset"), "group_name", "group_size", "stage")
