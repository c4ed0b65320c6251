"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokoni.llm.common import staged


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges`` (long columns a and b).

    Each round moves every node to its smallest neighbour and the edges with
    them, until no edge joins two different nodes; a star of any size takes one
    round.  The component's name is one of its nodes.
    """
    edges = staged(edges.select("a", "b").distinct(), job)
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    found = nodes.withColumn("component", F.col("node"))
    edges = edges.where("a != b")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        moves = staged(both.groupBy("a").agg(F.min("b").alias("to")).where("to < a").withColumnRenamed("a", "from"), job)
        found = found.join(moves, F.col("component") == F.col("from"), "left").select(
            "node", F.coalesce("to", "component").alias("component"))
        for end in ("a", "b"):
            edges = edges.join(moves, F.col(end) == F.col("from"), "left").withColumn(end, F.coalesce("to", end)).select("a", "b")
        edges = staged(edges.where("a != b").distinct(), job)
    return staged(found, job)
