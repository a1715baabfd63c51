"""Exact copies found with a two-pass Bloom filter.

The first pass hashes every text to two places of a bit filter and keeps the
places that were hit more than once. The second pass tests every row against
them: a row with a place hit only once has a text that no other row has and
passes straight through; only the others are shuffled and compared by SHA-256.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.steps import documents, stored, text_or_empty, without

BITS_PER_TEXT = 16
# The filter never exceeds 2**27 bits: at most 2**21 words of 64 bits reach a task.
# With more texts it fills up and more rows take the shuffle; the result is the same.
MAX_BITS_LOG2 = 27


def text_key(text: Column) -> Column:
    """SHA-256 of the text without its ASCII white space, as lowercase hex."""
    return F.sha2(F.regexp_replace(text, r"[ \t-\r]+", ""), 256)


def _places(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits)) for i in (1, 2)]


def repeated_places(keys: DataFrame, key: str, texts: int) -> tuple[DataFrame, int]:
    """The filter of places hit more than once, as 64-bit words, and its size in bits."""
    bits = 1 << min(MAX_BITS_LOG2, max(16, math.ceil(math.log2(BITS_PER_TEXT * max(texts, 1)))))
    place = F.col("place")
    words = (keys.select(F.explode(F.array(*_places(F.col(key), bits))).alias("place"))
             .groupBy("place").count().where("count > 1")
             .groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("hits")))
    return stored(words), bits


def maybe_repeated(df: DataFrame, key: str, words: DataFrame, bits: int) -> DataFrame:
    """``df`` with ``maybe``: false where no other row can have the same ``key``."""
    for i, place in enumerate(_places(F.col(key), bits)):
        side = F.broadcast(words.select(F.col("word").alias(f"_word{i}"), F.col("hits").alias(f"_hits{i}")))
        df = df.withColumn(f"_place{i}", place)
        df = df.join(side, F.shiftright(f"_place{i}", 6) == F.col(f"_word{i}"), "left")
    hit = [F.coalesce(F.expr(f"bit_get(_hits{i}, cast(_place{i} & 63 as int))"), F.lit(0)) == 1 for i in (0, 1)]
    return df.withColumn("maybe", hit[0] & hit[1]).drop(*[f"_{c}{i}" for c in ("word", "hits", "place") for i in (0, 1)])


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical without ASCII white space; null counts as
    empty. Of equal texts the one with the most code points stays, then the
    smallest id (null first). Rows that also share the id are told apart, so
    exactly one row of a group is kept. An empty table gives no rows.
    """
    text = text_or_empty(text_col)
    light = stored(docs.select(F.col(id_col).alias("id"), text_key(text).alias("sha"), F.length(text).alias("chars"),
                               F.monotonically_increasing_id().alias("row")))
    words, bits = repeated_places(light, "sha", light.count())
    tested = maybe_repeated(light, "sha", words, bits)
    alone = tested.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    shared = tested.where("maybe")
    # Stored, so that both sides of the join are plain shuffles and a large group can be split.
    groups = stored(shared.groupBy("sha").agg(
        F.min(F.struct(-F.col("chars"), F.col("id"), F.col("row"))).alias("first"), F.count("*").alias("group_size")))
    resolved = shared.join(groups, "sha").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "sha")
    return alone.unionByName(resolved).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, chosen as in ``find_copies``.

    Rows whose text the filter clears stay in their place; the others are
    reduced to one row per text, combined before they are shuffled.
    """
    text = text_or_empty(text_col)
    keyed = docs.select(F.struct(*without(docs)).alias("doc"), text_key(text).alias("sha"),
                        F.struct(-F.length(text), F.col(id_col)).alias("rank"))
    keys = stored(keyed.select("sha"))
    words, bits = repeated_places(keys, "sha", keys.count())
    tested = maybe_repeated(keyed, "sha", words, bits)
    first = tested.where("maybe").groupBy("sha").agg(F.min_by("doc", "rank").alias("doc"))
    return tested.where(~F.col("maybe")).select("doc.*").unionByName(first.select("doc.*"))


def document_copies(spark, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_copies(documents(spark, tables_dir, "doc_id", "text"))
