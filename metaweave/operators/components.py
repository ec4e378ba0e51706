"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaweave.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` holds two bigint columns, named by ``a`` and ``b``; direction,
    repeated edges, self-loops and edges with a null end do not matter.
    Returns ``node`` and ``component``, the smallest node of its component,
    with one row per node.

    Each round renumbers the nodes at random (``xxhash64`` of a bigint is a
    bijection), joins every node to the smallest number around it and goes on
    with the graph of those. That about halves the nodes, so a chain of n nodes
    takes O(log n) rounds. Every step is an aggregate or a join with one row
    per node on one side; the graph of each round is checkpointed.
    """
    graph = cut_lineage(
        edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    steps: list[DataFrame] = []
    while not graph.isEmpty():
        number = len(steps)
        ends = graph.select(
            F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")
        ).select("e.a", "e.b")
        step = cut_lineage(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.xxhash64("b", F.lit(number))).alias("near"))
            .select("node", F.least("near", F.xxhash64("node", F.lit(number))).alias("to"))
        )
        steps.append(step)
        moved = (
            graph.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        )
        graph = cut_lineage(moved.where("a != b").distinct())
    if not steps:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps.pop()
    while steps:
        later = labels.select(F.col("node").alias("to"), F.col("to").alias("end"))
        labels = steps.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    labels = cut_lineage(labels)
    smallest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(smallest, "to").select("node", "component")
