"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroflux.llm.storage import stored


def _star(links: DataFrame, nearest: DataFrame) -> DataFrame:
    return links.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each ``node`` of the links (a, b) reaches.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on its smallest neighbour, until all that is left are stars. A node's
    neighbours are only ever reduced to their minimum, so a node with very
    many links costs one row per task.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _star(both.where("b > a"), least).where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("least"))
        small = _star(down, low).where("a != b").union(low).distinct()
        after = stored(small, "links")
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
