"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.runtime import freeze


def _hook(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node among it and its neighbours.

    With ``larger_only`` a node passes on its larger neighbours, else its smaller ones and itself.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """For links (a, b) between orderable nodes: one row (node, root) per linked node.

    ``root`` is the least node that can be reached.  Each round hooks the larger and then the
    smaller neighbours of every node to the least one; long chains shrink to stars in a
    logarithmic number of rounds.  Every round is checkpointed, so lineage stays short.
    """
    links = freeze(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    state = None
    while True:
        links = freeze(_hook(_hook(links, True), False))
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
