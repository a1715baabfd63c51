"""Numbers for rows that already lie in order, given without bringing them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_pieces(df: DataFrame, group: list[str], piece: str, out: str) -> DataFrame:
    """Add ``out`` = 1..n to the rows of each ``group``.

    A group consists of pieces, numbered by ``piece``, whose rows lie in order in one
    task: blocks of a file, or the parts of sorted rows. ``df`` is read twice
    and must give the same rows in the same tasks both times, as a file scan or a checkpoint does.
    """
    keys = [*group, piece]
    rows = df.withColumn("_at", F.monotonically_increasing_id())
    sizes = rows.groupBy(*keys).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # The list of pieces is short; adaptive execution sends it to every task if its size allows.
    return rows.join(starts, keys).withColumn(out, F.col("_at") + F.col("_shift")).drop("_at", "_shift", piece)
