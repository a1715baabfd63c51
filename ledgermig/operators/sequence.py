"""Dense numbering 1..n within groups, safe for hot groups.

``row_number`` over a window sorts each group in one task, so one legacy key
holding a large share of the feed would serialise on one executor. Groups
above ``max_group_rows`` rows are split instead: each is cut into ranges of
its whole ordering (every ordering column, nulls last, then a hash of the
row and its copy number, so rows that tie on the ordering, even identical
copies, spread too), at boundaries read from a deterministic sample of the
group. Every range is numbered in its own task,
and each range's offset (the rows of the group's earlier ranges) is added
back from a small table of range sizes. Ranges follow the ordering, so the
numbers equal those of the single window.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermig.session import checkpoint_dir
from ledgermig.sources.tables import BROADCAST_ROW_LIMIT

# Sampled rows per range when reading a hot group's range boundaries.
SAMPLES_PER_RANGE = 32


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _sort_key(order: list[str], row_hash: Column) -> Column:
    """A struct that sorts as ``order`` ascending with nulls last, then by
    ``row_hash``: each column is preceded by its null flag."""
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields, row_hash.alias("h"))


def number_within(df: DataFrame, keys: list[str], order: list[str], out: str = "rec_id",
                  max_group_rows: int = 2_000_000) -> DataFrame:
    """Add ``out`` = 1..n within each ``keys`` group, by ``order`` ascending,
    nulls last. Rows equal in every ordering column are interchangeable."""
    window = Window.partitionBy(*keys).orderBy(*_order(order))
    hot_keys, max_ranges, all_ranges = hot_groups(df, keys, max_group_rows)
    if hot_keys is None:
        return df.withColumn(out, F.row_number().over(window).cast("bigint"))

    def sent(side: DataFrame) -> DataFrame:
        """A side with a row or less for each range, sent to every task if there are few ranges."""
        return F.broadcast(side) if all_ranges <= BROADCAST_ROW_LIMIT else side

    hot_keys = sent(hot_keys)
    plain = hot_keys.select(*keys)
    cold = df.join(sent(plain), _null_safe_on(df, plain, keys), "left_anti")
    cold = cold.withColumn(out, F.row_number().over(window).cast("bigint"))

    warm = ranged_rows(df, hot_keys, max_ranges, keys, order, max_group_rows, sent)
    local = warm.withColumn(
        out, F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*_order(order))))
    range_sizes = warm.groupBy(*keys, "_range").count()
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_sizes.select(
        *keys, "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    numbered = (local.join(sent(offsets), [*keys, "_range"])
                .withColumn(out, F.col(out) + F.col("_offset"))
                .drop("_range", "_offset"))
    return cold.unionByName(numbered.select(*cold.columns))


def hot_groups(df: DataFrame, keys: list[str], max_group_rows: int) -> tuple[DataFrame | None, int, int]:
    """Groups of more than ``max_group_rows`` rows with their range count
    ``_ranges`` and sampling fraction ``_p``, the largest range count and the
    sum of all; (None, 0, 0) when there are none."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    hot = (df.groupBy(*keys).count().filter((F.col("count") > max_group_rows) & not_null)
           .withColumn("_ranges", F.greatest(F.lit(2), F.ceil(F.col("count") / max_group_rows)).cast("long"))
           .select(*keys, "_ranges", F.least(F.lit(1.0), F.col("_ranges") * SAMPLES_PER_RANGE / F.col("count")).alias("_p")))
    largest, total = hot.agg(F.max("_ranges"), F.sum("_ranges")).first()
    if largest is None:
        return None, 0, 0
    checkpoint_dir(df.sparkSession)
    return hot.checkpoint(), largest, total


def ranged_rows(df: DataFrame, hot_keys: DataFrame, max_ranges: int, keys: list[str],
                order: list[str], max_group_rows: int, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of the hot groups in ``hot_keys`` (keys, ``_ranges``, ``_p``) with
    ``_range``, the count of the group's boundaries below the row's sort key;
    ranges hold about max_group_rows rows each and follow the ordering."""
    # Copies of one row are told apart by a copy number: copies are counted
    # per distinct row (combined map-side), large counts are cut into pieces
    # of at most max_group_rows spread over the tasks, and each piece is
    # expanded where it lands. The sort key (ordering, row hash, copy number)
    # is then unique and the same on a recomputation.
    cols = df.columns
    counted = (df.join(hot_keys, keys)
               .groupBy(*cols, "_ranges", "_p").agg(F.count(F.lit(1)).alias("_m")))
    piece = max_group_rows
    few = counted.filter(F.col("_m") <= piece).withColumn("_piece", F.lit(0).cast("long"))
    many = (counted.filter(F.col("_m") > piece)
            .withColumn("_piece", F.explode(F.sequence(
                F.lit(0).cast("long"), F.ceil(F.col("_m") / piece).cast("long") - 1)))
            .repartition(*cols, "_piece"))
    pieces = few.unionByName(many).withColumn(
        "_c", F.least(F.lit(piece).cast("long"), F.col("_m") - F.col("_piece") * piece))
    warm = (pieces.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_c") - 1)))
            .withColumn("_dup", F.col("_piece") * piece + F.col("_copy"))
            .drop("_m", "_piece", "_c", "_copy"))
    row_hash = F.xxhash64(*[F.col(c) for c in cols], F.col("_dup"))
    warm = warm.withColumn("_key", _sort_key(order, row_hash)).drop("_dup")

    # Boundaries: every (size / ranges)-th row of a deterministic sample of
    # about SAMPLES_PER_RANGE rows per range, so at most rows / max_group_rows
    # boundaries in all.
    unit = F.pmod(F.xxhash64(F.col("_key.h"), F.lit(17)), F.lit(1_000_000)) / 1_000_000.0
    sample = warm.filter(unit < F.col("_p")).select(*keys, "_ranges", "_key")
    ranked = sample.withColumn("_i", F.row_number().over(
        Window.partitionBy(*keys).orderBy("_key"))).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    cut = F.floor(F.col("_i") * F.col("_ranges") / F.col("_n"))
    prev = F.floor((F.col("_i") - 1) * F.col("_ranges") / F.col("_n"))
    bounds = (ranked.filter((cut > prev) & (F.col("_i") < F.col("_n")))
              .groupBy(*keys).agg(F.array_sort(F.collect_list("_key")).alias("_bounds")))

    warm = warm.join(sent(bounds), keys, "left").drop("_ranges", "_p")
    step = 1 << max(0, max_ranges.bit_length() - 1)
    # Binary search of the sorted boundaries, unrolled to log2 steps; a probe
    # past the end is null and the step is not taken.
    warm = warm.withColumn("_range", F.lit(0))
    while step >= 1:
        probe = F.get(F.col("_bounds"), F.col("_range") + (step - 1))
        warm = warm.withColumn("_range", F.when(probe < F.col("_key"), F.col("_range") + step)
                               .otherwise(F.col("_range")))
        step //= 2
    warm = warm.drop("_bounds", "_key")

    return warm
