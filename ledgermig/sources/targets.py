"""Stored target tables, cut by group so that an update rewrites only what changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermig.storage import read_table

# Rows of a part, about. A part is the least that an update rewrites.
ROWS_PER_PART = 1_000_000
LEAST_PARTS = 16


def part_of(parts: int) -> Column:
    return F.pmod(F.xxhash64("obj_id0"), F.lit(parts)).cast("int")


def create_target(table: DataFrame, path: str, parts: int | None = None) -> int:
    """Store ``table`` in parts by a hash of the group; returns their number, by its rows if not given."""
    parts = parts or max(LEAST_PARTS, table.count() // ROWS_PER_PART)
    table.withColumn("part", part_of(parts)).hint("rebalance", "part").write.partitionBy("part").parquet(path)
    return parts


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row that occurs more or less often in ``after``, with the difference as ``change``."""
    both = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
    return both.groupBy(*before.columns).agg(F.sum("change").alias("change")).filter("change <> 0")


def update_target(spark: SparkSession, path: str, parts: int, after: DataFrame, changes: DataFrame) -> list[int]:
    """Bring the stored table to ``after``, given the ``changes`` that lead there. Only
    parts with changed rows are written; their numbers are returned."""
    touched = sorted(r["part"] for r in changes.select(part_of(parts).alias("part")).distinct().collect())
    rows = after.withColumn("part", part_of(parts)).filter(F.col("part").isin(touched))
    (rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))
    left = {r["part"] for r in rows.select("part").distinct().collect()}
    for part in set(touched) - left:  # all its rows were deleted
        after.limit(0).write.mode("overwrite").parquet(f"{path}/part={part}")
    return touched


def read_target(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).drop("part")
