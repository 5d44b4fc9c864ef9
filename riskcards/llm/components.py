"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcards.sources.workspace import reliable_checkpoint


def _to_least(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and the node itself.

    The least neighbour is found by a partially aggregated minimum and joined back, so a node
    with very many links is never gathered in one task.
    """
    both = links if only_smaller else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    near = both.join(least, "a").select("root", F.col("b").alias("node"), F.col("a"))
    moved = near.where("node > a" if not only_smaller else "node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    if only_smaller:
        moved = moved.union(least.select("a", F.col("root").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two id columns ``a`` and ``b``).

    The component is named by its least node. Alternates two steps until nothing changes: link
    larger neighbours to the least neighbour, then smaller neighbours to it. The number of
    rounds grows with the logarithm of the graph's size.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, seen = reliable_checkpoint(links), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        links = reliable_checkpoint(_to_least(_to_least(links, False), True))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
