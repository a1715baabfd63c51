"""Overlapping validity periods within a (group, resource), as an interval join.

A bucket's period is [valid_from, end) with end = valid_to, or unbounded when
valid_to is 0 or NULL. Instead of pairing every two buckets of a group, time
is cut into fixed slots: each period is listed in those slots it covers in which
a period of its group starts, and probes only the slot its own start falls in. A pair meets exactly once, in the slot of the later start, so the
join emits only periods alive there, and a large group spreads over slots.
Identical rows are counted, not paired, and multiplied back at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_SECONDS = 90 * 86400


def overlapping_pairs(buckets: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """One row per overlapping pair of bucket rows: obj_id0, rec_id2, rec_id_a,
    rec_id_b, from_a, to_a, from_b, to_b, with rec_id_a <= rec_id_b (equal
    ids ordered by valid_from, then valid_to). Exact repeats count as two rows."""
    keys = ["obj_id0", "rec_id2"]
    rows = buckets.filter(F.col("valid_from").isNotNull()).groupBy(
        *keys, "rec_id", "valid_from", "valid_to").agg(F.count(F.lit(1)).alias("m"))
    end = F.when((F.col("valid_to") == 0) | F.col("valid_to").isNull(), F.lit(None)).otherwise(F.col("valid_to"))
    rows = rows.withColumn("_end", end).withColumn("_slot", F.floor(F.col("valid_from") / slot_seconds))
    starts = rows.select(*keys, F.col("_slot").alias("slot")).distinct()
    covered = (F.col("slot") >= F.col("_slot")) & (
        F.col("_end").isNull() | (F.col("slot") <= F.floor((F.col("_end") - 1) / slot_seconds)))
    build = rows.join(starts, keys).filter(covered).select(
        *keys, F.col("rec_id").alias("ra"), F.col("valid_from").alias("fa"), F.col("valid_to").alias("ta"),
        F.col("_end").alias("ea"), F.col("m").alias("ma"), "slot")
    probe = rows.select(*keys, F.col("rec_id").alias("rb"), F.col("valid_from").alias("fb"),
                        F.col("valid_to").alias("tb"), F.col("_end").alias("eb"), F.col("m").alias("mb"),
                        F.col("_slot").alias("slot"))
    j = build.join(probe, [*keys, "slot"])
    # a comes strictly before b in (valid_from, rec_id, valid_to); b starts inside a.
    before = ((F.col("fa") < F.col("fb"))
              | ((F.col("fa") == F.col("fb")) & ((F.col("ra") < F.col("rb"))
                 | ((F.col("ra") == F.col("rb")) & (F.coalesce(F.col("ta"), F.lit(-1)) < F.coalesce(F.col("tb"), F.lit(-1)))))))
    overlap = ((F.col("ea").isNull() | (F.col("fb") < F.col("ea")))
               & (F.col("eb").isNull() | (F.col("fa") < F.col("eb"))))
    pairs = j.filter(before & overlap).select(
        *keys, "ra", "fa", "ta", "rb", "fb", "tb", (F.col("ma") * F.col("mb")).alias("copies"))
    same = rows.filter((F.col("m") > 1) & (F.col("_end").isNull() | (F.col("valid_from") < F.col("_end")))).select(
        *keys, F.col("rec_id").alias("ra"), F.col("valid_from").alias("fa"), F.col("valid_to").alias("ta"),
        F.col("rec_id").alias("rb"), F.col("valid_from").alias("fb"), F.col("valid_to").alias("tb"),
        (F.col("m") * (F.col("m") - 1) / 2).cast("long").alias("copies"))
    allp = pairs.unionByName(same)
    swap = (F.col("ra") > F.col("rb")) | ((F.col("ra") == F.col("rb")) & (
        (F.col("fa") > F.col("fb")) | ((F.col("fa") == F.col("fb")) & (F.coalesce(F.col("ta"), F.lit(-1)) > F.coalesce(F.col("tb"), F.lit(-1))))))
    out = allp.select(
        *keys,
        F.when(swap, F.col("rb")).otherwise(F.col("ra")).alias("rec_id_a"),
        F.when(swap, F.col("ra")).otherwise(F.col("rb")).alias("rec_id_b"),
        F.when(swap, F.col("fb")).otherwise(F.col("fa")).alias("from_a"),
        F.when(swap, F.col("tb")).otherwise(F.col("ta")).alias("to_a"),
        F.when(swap, F.col("fa")).otherwise(F.col("fb")).alias("from_b"),
        F.when(swap, F.col("ta")).otherwise(F.col("tb")).alias("to_b"),
        "copies")
    # In two steps, as one array holds no more than an int counts.
    most = 1 << 16
    parts = out.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / most))))
    size = F.least(F.lit(most).cast("long"), F.col("copies") - F.col("_part") * most)
    return parts.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop("_i", "_part", "copies")
