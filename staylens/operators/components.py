"""Connected parts of a graph, in a number of rounds that grows with its logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """Connected parts of a graph of edges (a, b): (node, root), for nodes with an edge.

    Each round joins every part to its lowest neighbour. If the order of nodes has nothing
    to do with the graph, as with hashes, chains of lower and lower neighbours stay short
    and parts shrink in number by a factor each round.
    """
    edges = materialize(edges.where("a <> b").distinct(), "edges")
    parts = materialize(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "parts")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("b")), "steps")
        while True:  # until every step leads to an end
            ahead = step.select(F.col("a").alias("b"), F.col("b").alias("next"))
            further = materialize(step.join(ahead, "b").select("a", F.col("next").alias("b"), (F.col("next") != F.col("b")).alias("moved")), "steps")
            step = further.select("a", "b")
            if further.where("moved").isEmpty():
                break
        parts = materialize(parts.join(step, parts["root"] == step["a"], "left").select("node", F.coalesce("b", "root").alias("root")), "parts")
        ends = edges.join(step.withColumnRenamed("b", "from"), "a").select("from", "b").join(step.select(F.col("a").alias("b"), F.col("b").alias("to")), "b")
        edges = materialize(ends.where("from <> to").select(F.col("from").alias("a"), F.col("to").alias("b")).distinct(), "edges")
    return parts
