"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.steps import sent_if_small, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of the
    links ``a``, ``b`` that is not a root itself.

    Alternating large-star and small-star steps: each node points its larger
    neighbours, then its smaller ones, to the smallest it knows, until the links
    are stars around the roots. The table never outgrows the links.
    """
    pairs = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        # Stored before the join, so that the links of a node with very many can be split over tasks.
        least = sent_if_small(both.groupBy("node").agg(F.min("near").alias("least")))
        large = (both.join(least, "node").where("near > node")
                 .select(F.col("near").alias("node"), F.least("node", "least").alias("near")).distinct())
        large = stored(large)
        least = sent_if_small(large.groupBy("node").agg(F.min("near").alias("least")))
        small = (large.join(least, "node").where("near <> least")
                 .select(F.col("near").alias("node"), F.col("least").alias("near")))
        pairs = stored(small.unionByName(least.select("node", F.col("least").alias("near"))).distinct())
        before, state = state, pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before:
            return pairs.select("node", F.col("near").alias("root"))
