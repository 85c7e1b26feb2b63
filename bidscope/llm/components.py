"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every end of the undirected ``edges`` (a, b); component_id is the smallest id.

    In each round every node merges into the neighbour that comes first in a
    random order, unless it comes first itself, and follows that neighbour's own
    move. That removes a constant share of the remaining nodes, so the number of
    rounds grows with their logarithm.
    """
    edges = edges.where("a <> b")
    live = saved(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = live.select(F.col("a").alias("id"), F.col("a").alias("label")).distinct()
    while not live.isEmpty():
        first = live.groupBy("a").agg(F.min(_ranked("b")).alias("first"))
        first = first.select("a", F.least("first", _ranked("a"))["node"].alias("to"))
        moves = saved(first.join(first.select(F.col("a").alias("to"), F.col("to").alias("last")), "to").select("a", F.col("last").alias("to")))
        labels = labels.join(moves.withColumnRenamed("a", "label"), "label", "left").select(
            "id", F.coalesce("to", "label").alias("label")
        )
        to_b = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        live = live.join(moves, "a").join(to_b, "b").where("to <> to_b")
        live = saved(live.select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct())
    labels = saved(labels)
    smallest = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return labels.join(smallest, "label").select("id", "component_id")


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))
