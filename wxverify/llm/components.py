"""Connected components of a graph that only Spark ever holds whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links``, a table of ``a`` and ``b``.

    In each round every node joins the neighbour that comes first in some order, and the links between the nodes
    that are left go on to the next round.  The first order is that of the nodes, which folds stars around a small
    node at once; the others are drawn anew, so that long chains shrink by a constant factor each time.  Links of a node with itself only make it a node.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    steps: list[DataFrame] = []
    while not (links := links.where("a != b")).isEmpty():
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        order = (lambda node: F.xxhash64(node, F.lit(len(steps)))) if steps else F.col
        near = both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
        step = near.select("a", F.when(order("a") < order("b"), F.col("a")).otherwise(F.col("b")).alias("to"))
        steps.append(written(step, "component-step"))
        ends = (steps[-1].withColumnsRenamed({"a": end, "to": f"{end}_to"}) for end in ("a", "b"))
        moved = reduce(lambda rest, step: rest.join(step, step.columns[0]), ends, links)
        links = written(moved.select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "component-links")
    labels = nodes.withColumn("root", F.col("node"))
    for step in steps:
        labels = labels.join(step.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    labels = written(labels, "component-roots")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups``, a result of ``connected_components``, after ``links`` between their nodes or new ones are added."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    between = between.select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b")).distinct()
    merged = connected_components(written(between, "group-links")).withColumnsRenamed({"node": "group", "component": "merged"})
    known = groups.withColumnRenamed("component", "group").join(merged, "group", "left").select("node", F.coalesce("merged", "group").alias("component"))
    new = merged.join(groups, merged["group"] == groups["node"], "left_anti").select(F.col("group").alias("node"), F.col("merged").alias("component"))
    return known.union(new)
