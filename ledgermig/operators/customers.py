"""Customers: everything that shared legacy keys and accounts tie together, and their split into shards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermig.operators import transform
from ledgermig.session import checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``unit``, the smallest node that it reaches, for every node of the links ``a``, ``b``.

    Each node and the unit it has so far learn the smallest unit among the node's neighbours; then every
    node takes its unit's unit, so that long chains need few passes. Each pass is stored, which lets
    adaptive execution split the links of a node that has very many.
    """
    checkpoint_dir(links.sparkSession)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    units = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("unit")).checkpoint()
    total = None
    while True:
        # Units only ever fall, so an equal sum means that none has changed.
        before, total = total, units.agg(F.sum(F.col("unit").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return units
        near = both.join(units, both.b == units.node).groupBy("a").agg(F.min("unit").alias("near"))
        met = units.join(near, units.node == near.a).withColumn("least", F.least("unit", "near"))
        heard = met.select(F.inline(F.array(F.struct(F.col("node"), "least"), F.struct(F.col("unit").alias("node"), "least"))))
        told = heard.groupBy("node").agg(F.min("least").alias("unit")).checkpoint()
        above = told.select(F.col("node").alias("unit"), F.col("unit").alias("top"))
        units = told.join(above, "unit").select("node", F.col("top").alias("unit")).checkpoint()


def key_customers(access_keys: DataFrame, groups: DataFrame) -> DataFrame:
    """``kind``, ``key_value`` and ``unit`` of every legacy key that reaches a balance group. A unit is all
    that keys and accounts connect, directly or through others, named by its smallest balance group."""
    # An account's groups belong together anyway, so its smallest one stands for them all.
    accounts = groups.groupBy("account_obj_id0").agg(F.min("poid_id0").alias("node"))
    reached = reduce(DataFrame.unionByName, [
        transform.key_groups(access_keys, groups, kind).select(F.lit(kind).alias("kind"), "legacy_key", "account_obj_id0")
        for kind in (transform.ACCOUNT, transform.SERVICE)])
    pairs = reached.join(accounts, "account_obj_id0").select("kind", F.col("legacy_key").alias("key_value"), "node").distinct()
    checkpoint_dir(groups.sparkSession)
    pairs = pairs.checkpoint()
    keys = pairs.groupBy("kind", "key_value").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    # Only keys of several accounts link anything; they are few.
    shared = keys.filter("first < last").select("kind", "key_value", "first")
    units = smallest_reachable(pairs.join(shared, ["kind", "key_value"]).filter("node > first")
                               .select(F.col("node").alias("a"), F.col("first").alias("b")))
    return keys.join(units, keys["first"] == units["node"], "left").select(
        "kind", "key_value", F.coalesce("unit", "first").alias("unit"))


def even_shards(keys: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``, from 1, to rows with ``unit`` and ``records``: units in ascending order, each whole, cut
    where an equal share of all records is reached.

    Units are sorted by range over all tasks and summed up within their range; what
    earlier ranges hold comes from one total a range.
    """
    checkpoint_dir(keys.sparkSession)
    ordered = (keys.groupBy("unit").agg(F.sum("records").alias("records")).orderBy("unit").checkpoint()
               .withColumn("range", F.spark_partition_id()))
    ranges = ordered.groupBy("range").agg(F.sum("records").alias("held"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("carried"),
                           F.sum("held").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("range").orderBy("unit").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.join(ranges, "range").withColumn("before", F.col("carried") + F.coalesce(F.sum("records").over(within), F.lit(0)))
    share = F.coalesce(F.expr(f"{shards} * before div nullif(total, 0)"), F.lit(0))
    cut = placed.select("unit", F.least(share + 1, F.lit(shards)).cast("int").alias("shard"))
    return keys.join(cut, "unit")
