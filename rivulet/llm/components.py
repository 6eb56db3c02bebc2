"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import staged


def _least(links: DataFrame) -> DataFrame:
    """The smallest of each ``a`` and the ``b`` linked to it."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it reaches: columns node, component.

    links: ``a`` and ``b``, nodes of one orderable type, in any direction, repeats allowed.
    Each round ties a node's larger neighbours, then its smaller ones, to the smallest of them.
    The number of rounds grows with the logarithm of the links, not with a chain's length, and a
    node of many links is only ever joined, never gathered.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        larger = (both.join(_least(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _least(larger)
        links = staged(larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least).where("a != b").distinct())
