"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored


def _stars(links: DataFrame) -> DataFrame:
    """For every node, its neighbours and the least node among itself and them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node in ``links`` (a, b): the least node it is connected to.

    Each pass links every node's larger neighbours to the least node around it,
    then does the same among smaller neighbours. The table never grows and is
    done when a pass changes nothing; a chain of n nodes takes about log n passes.
    Self-links, repeated links and both directions are fine.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        stars = _stars(large)
        small = stars.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            stars.select("a", F.col("m").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
