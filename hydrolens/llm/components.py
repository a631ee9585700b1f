"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.columns import settled


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, label) for the edges' nodes; label is the least node of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Each pass
    points every node to its least neighbour, follows these pointers to their
    ends and merges the nodes that meet there.  That at least halves what is
    left of each component, and no node's neighbours are ever gathered in one place.
    """
    edges = settled(edges.where("a != b").distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("label", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = settled(both.groupBy(F.col("a").alias("at"))
                          .agg(F.min("b").alias("least"))
                          .select("at", F.least("at", "least").alias("parent")))
        moved = True
        while moved:
            above = parents.select(F.col("at").alias("up"), F.col("parent").alias("top"))
            parents = settled(parents.join(above, F.col("parent") == F.col("up"))
                              .select("at", F.col("top").alias("parent"), (F.col("top") != F.col("parent")).alias("moved")))
            moved = not parents.where("moved").isEmpty()
            parents = parents.drop("moved")
        labels = settled(labels.join(parents, F.col("label") == F.col("at"), "left")
                         .select("node", F.coalesce("parent", "label").alias("label")))
        edges = (edges.join(parents, F.col("a") == F.col("at"))
                 .select(F.col("parent").alias("a"), "b")
                 .join(parents, F.col("b") == F.col("at"))
                 .select("a", F.col("parent").alias("b")))
        edges = settled(edges.where("a != b").distinct())
    return labels
