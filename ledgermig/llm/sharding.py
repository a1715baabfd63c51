"""Uniform shuffle of a table into shards of exact sizes.

The rows fall into blocks. A hypergeometric communication matrix says how many
rows each block sends to each shard: every row of the matrix adds up to its
block's size, every column to its shard's size, and the counts are distributed
as in a uniform permutation of the whole table. Each block then permutes its
rows and deals them out by the matrix, and each shard permutes what it got.
No task holds more than one block, or one piece of one shard.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermig.llm.steps import documents, stored, text_or_empty, without

# Matrix cells up to which the matrix (8 bytes a cell) is sent to every task.
BROADCAST_CELLS = 1_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without replacement, are among the ``good``.

    Inversion around the mode from ratios of neighbouring probabilities, so it
    stays exact for tables of any size.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    spread = (drawn * (good / total) * (bad / total) * ((total - drawn) / max(total - 1, 1))) ** 0.5
    reach = int(40 + 12 * spread)
    up = np.arange(mode, min(high, mode + reach), dtype=np.float64)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=np.float64)
    rise = np.cumsum(np.log((good - up) * (drawn - up)) - np.log((up + 1) * (bad - drawn + up + 1)))
    fall = np.cumsum(np.log(down * (bad - drawn + down)) - np.log((good - down + 1) * (drawn - down + 1)))
    weight = np.exp(np.concatenate([fall[::-1], [0.0], rise]))
    at = np.searchsorted(np.cumsum(weight), rng.random() * weight.sum(), side="right")
    return int(mode - len(down) + min(at, len(weight) - 1))


def communication_matrix(block_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows sent from each block to each shard under a uniform permutation."""
    rng = np.random.default_rng(seed)
    room = list(shard_sizes)
    matrix = []
    for size in block_sizes:
        left, space, row = size, sum(room), []
        for shard, free in enumerate(room):
            sent = hypergeometric(rng, free, space - free, left)
            row.append(sent)
            left, space = left - sent, space - free
            room[shard] = free - sent
        matrix.append(row)
    return matrix


def shard_rows(df: DataFrame, shards: int = 16, seed: int = 17, blocks: int = 1024) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place
    in its shard, without gaps from 0), both drawn uniformly.

    Shard sizes differ by one row at most; the first shards take the extra
    rows. Rows count by themselves, so repeated rows, equal keys and nulls are
    placed like any others. An empty table gives an empty result. Incoming
    columns named ``shard`` or ``slot`` are replaced. ``blocks`` bounds the
    matrix; a task sorts about 1/``blocks`` of the rows at a time.
    """
    spark = df.sparkSession
    columns = df.select(*without(df, "shard", "slot"))
    rows = stored(columns.select(F.struct(*columns.columns).alias("row"), F.monotonically_increasing_id().alias("id")))

    def drawn(purpose: int):
        return F.xxhash64("id", F.lit(seed * 10 + purpose))

    rows = rows.withColumn("block", F.pmod(drawn(1), F.lit(blocks)).cast("int"))
    sizes = sorted((r["block"], r["count"]) for r in rows.groupBy("block").count().collect())
    total = sum(n for _, n in sizes)
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([n for _, n in sizes], shard_sizes, seed)
    ends = json.dumps([{"block": b, "ends": np.cumsum(row).tolist()} for (b, _), row in zip(sizes, matrix)])
    dealt = spark.range(1).select(
        F.inline(F.from_json(F.lit(ends), "array<struct<block:int,ends:array<bigint>>>")))
    if blocks * shards <= BROADCAST_CELLS:
        dealt = F.broadcast(dealt)

    place = F.row_number().over(Window.partitionBy("block").orderBy(drawn(2), "id"))
    sent = (rows.withColumn("place", place).join(dealt, "block")
            .select("row", "id",
                    F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
                    F.pmod(drawn(3), F.lit(max(1, blocks // shards))).cast("int").alias("piece")))
    sent = stored(sent)
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sent.groupBy("shard", "piece").count()
              .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy(drawn(4), "id"))
    return (sent.withColumn("within", within).join(starts, ["shard", "piece"])
            .select("row.*", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))


def shard_documents(spark, tables_dir: str) -> DataFrame:
    """All documents dealt into 16 shards whose row counts differ by one at most."""
    text = text_or_empty("text")
    docs = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
