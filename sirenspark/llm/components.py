"""Connected components of a link table, as repeated joins.

Links are rewritten until every document points at the smallest id of its
group. Each step is a grouped minimum and a join, so neither a hub with many
links nor a large group has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenspark import session as ss


def _toward_minimum(edges: DataFrame) -> DataFrame:
    """Point each larger neighbour of a node at the smallest id around that node."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = edges.select(F.col("a").alias("b"), F.col("b").alias("a"))  # b > a
    return (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _own_minimum(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two columns of ids, in any order and direction. Returns
    (id, component) for every id that is not the smallest of its group; links
    from an id to itself and links with a null are ignored. Each round is
    written to the shared work folder, so a lost executor repeats one round.
    """
    x, y = links.columns
    edges = (links.where(F.col(x) != F.col(y))
             .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())
    edges = ss.materialize(edges, "links")
    while True:
        several = edges.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select(F.lit(1).alias("open"))
        inner = edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select(F.lit(1).alias("open"))
        if several.union(inner).isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = ss.materialize(_own_minimum(_toward_minimum(edges)), "links")
