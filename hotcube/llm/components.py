"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.llm.scratch import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point every node's neighbours (only the smaller ones unless ``both_ways``) at the smallest of them."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = seen.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Rows ``node, root`` for every linked node; ``root`` is the smallest node it can reach.

    ``links`` has two integer columns ``a`` and ``b``.  Each round joins every
    node's larger neighbours, then its smaller ones, to the smallest node seen,
    which takes a number of rounds that grows with the logarithm of the longest
    chain.  No node's links are gathered in one row, and a node with very many
    links is aggregated before it is shuffled.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before, now = None, stars.select(mark).first()
    while now != before:
        stars = stored(_to_smallest(_to_smallest(stars, True), False), "links")
        before, now = now, stars.select(mark).first()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
