"""Connected components of an edge table, found by contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and its `component`, for every node of the undirected edges (a, b).

    In each round every node joins its smallest neighbour, and edges are drawn
    anew between what they joined, until none is left. Node ids should be
    hashes: then a round leaves a fraction of the nodes. Rows are only paired
    with one row per node, never with each other.
    """
    edges = stored(edges.filter("a != b").select("a", "b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joined = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                        .select(F.col("a").alias("node"), F.least("a", "b").alias("next")), "contraction")
        if labels is None:
            labels = joined.withColumnRenamed("next", "component")
        else:
            labels = (labels.join(joined, labels["component"] == joined["node"], "left")
                      .select(labels["node"], F.coalesce("next", "component").alias("component")))
        labels = stored(labels, "labels")
        left, right = (joined.select(F.col("node").alias(x), F.col("next").alias(f"{x}_next")) for x in "ab")
        edges = stored(edges.join(left, "a").join(right, "b").filter("a_next != b_next")
                       .select(F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b")).distinct(), "edges")
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
