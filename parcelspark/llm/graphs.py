"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.storage import store


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest node) for every node of links (``a``, ``b``).

    Alternating star operations: every node passes its smallest neighbour on, first to the
    larger neighbours, then to the smaller ones, until each component is one star. Nodes with
    many links are only sums and joins by key, and a few rounds suffice. Nodes that are
    their component's smallest come out as well.
    """
    stars, state = store(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        new = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        stars = store(small, "links")
    return stars.union(stars.select("b", "b").distinct()).toDF("node", "component")
