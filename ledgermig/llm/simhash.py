"""Near copies by SimHash, with candidates pruned on the pigeonring.

Two fingerprints of 64 bits link at three differing bits or fewer. Cut both
into a ring of eight segments: if all eight differ in at most three bits, then
from some segment on, every chain of consecutive segments stays within its
share of the budget, that is at most 3/8 of a bit a segment. So two segments
there are equal, and of the next three at most one differs, by one bit.
Fingerprints meet only where those equal segments (32 bits) agree; the longer
chains are checked next, and the whole distance last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.components import components
from ledgermig.llm.steps import documents, in_light_batches, sent_if_small, stored, without

SEGMENTS, WIDTH = 8, 8
MAX_DISTANCE = 3
# Fingerprints of one bucket that a task compares at once; fuller buckets are split further.
BUCKET_ROWS = 1000
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit integer.

    A-Z is lower-cased and words are split at ASCII white space. Repeated
    shingles count each time; a text of fewer words is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(tokens) - words + 1)
    hashes_of = (xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts.tolist(), (ends[-count:] - 1).tolist()))
    ones = np.zeros(64, np.int64)
    for done in range(0, count, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, count - done)
        hashes = np.fromiter(hashes_of, "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def simhash(text: Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, words)).astype("int64")

    return of(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _chain(start: int, length: int) -> int:
    """Mask of ``length`` consecutive segments of the ring."""
    return sum(((1 << WIDTH) - 1) << WIDTH * ((start + i) % SEGMENTS) for i in range(length))


def _first_masks() -> list[tuple[int, int]]:
    """For each start, the equal segments of its first five, with each of the last three left out in turn."""
    return [(s, _signed(_chain(s, 5) & ~_chain((s + out) % SEGMENTS, 1))) for s in range(SEGMENTS) for out in (2, 3, 4)]


def _narrower(mask: int) -> list[int]:
    """Masks that add a quarter of the bits left: of four quarters one is equal if three bits differ."""
    left = [i for i in range(64) if not mask >> i & 1]
    return [_signed((mask | sum(1 << i for i in left[q::4])) & (1 << 64) - 1) for q in range(4)]


def _stars(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links that connect what is linked within each bucket, one a fingerprint at most."""
    for batch in batches:
        a, b = [], []
        for start, members in zip(batch["start"], batch["members"]):
            values = np.sort(np.asarray(members, dtype=np.int64)).view(np.uint64)
            differing = values[:, None] ^ values[None, :]
            near = np.bitwise_count(differing & np.uint64(_chain(start, 5))) <= 1
            near &= np.bitwise_count(differing & np.uint64(_chain(start, 7))) <= 2
            near &= np.bitwise_count(differing) <= distance
            root = np.arange(len(values))
            while True:
                lower = np.where(near, root[None, :], len(values)).min(axis=1)
                if (lower == root).all():
                    break
                root = lower
            moved = np.flatnonzero(root != np.arange(len(values)))
            a.append(values[moved].view(np.int64))
            b.append(values[root[moved]].view(np.int64))
        if a:
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within
    ``distance`` bits of each other: the same components as all such pairs."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    masks = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(m).alias("mask")) for s, m in _first_masks()])
    rows = prints.select("fp", F.inline(masks))
    key, links = ["start", "mask", "part"], None
    chains = F.create_map(*[F.lit(x) for s in range(SEGMENTS) for x in (s, _signed(_chain(s, 7)))])
    while True:
        keyed = rows.withColumn("part", F.col("fp").bitwiseAND(F.col("mask")))
        buckets = stored(keyed.groupBy(*key).agg(F.min("fp").alias("a"), F.max("fp").alias("b"), F.count("*").alias("n"))
                         .where("n > 1"))
        differing = F.col("a").bitwiseXOR(F.col("b"))
        found = buckets.where((F.col("n") == 2) & (F.bit_count(differing.bitwiseAND(chains[F.col("start")])) <= 2)
                              & (F.bit_count(differing) <= distance)).select("a", "b")
        some = buckets.where(F.col("n").between(3, BUCKET_ROWS)).select(*key)
        full = keyed.join(some, key).groupBy(*key).agg(F.collect_list("fp").alias("members"))
        stars = full.select("start", "members").mapInPandas(lambda it: _stars(it, distance), "a long, b long")
        found = found.unionByName(stars)
        links = found if links is None else links.unionByName(found)
        hot = buckets.where(F.col("n") > BUCKET_ROWS)
        held = [r["mask"] for r in hot.select("mask").distinct().collect()]
        if not held:
            return links
        narrower = F.create_map(*[x for m in held for x in (F.lit(m), F.array(*[F.lit(c) for c in _narrower(m)]))])
        rows = stored(keyed.join(hot.select(*key), key).select("fp", "start", F.explode(narrower[F.col("mask")]).alias("mask")))


def group_prints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``fp`` and ``root`` for every distinct fingerprint of ``prints``."""
    distinct = stored(prints.select("fp").distinct())
    roots = components(link_fingerprints(distinct, distance))
    return distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("root", "fp").alias("root"))


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id among the documents it reaches over links.

    Texts without words, nulls included, share fingerprint 0 and link like any
    others. Repeated rows are kept. Null ids never name a component unless it
    has no other. An empty table gives no rows.
    """
    light = stored(in_light_batches(docs).select(F.col(id_col).alias("id"), simhash(F.col(text_col), words).alias("fp")))
    firsts = light.groupBy("fp").agg(F.min("id").alias("first"))
    placed = stored(group_prints(light, distance).join(firsts, "fp"))
    heads = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = placed.join(heads, "root").select("fp", "component_id")
    return light.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of every group of near copies, that of the smallest id."""
    rows = stored(in_light_batches(docs).select(F.struct(*without(docs)).alias("doc"), simhash(F.col(text_col), words).alias("fp"),
                              F.monotonically_increasing_id().alias("row")))
    light = rows.select("fp", F.struct(F.col(f"doc.{id_col}").alias("id"), "row").alias("rank"))
    roots = stored(group_prints(light, distance))
    firsts = light.groupBy("fp").agg(F.min("rank").alias("rank")).join(roots, "fp")
    heads = firsts.groupBy("root").agg(F.min("rank").alias("head"))
    heads = roots.join(heads, "root").select("fp", F.col("head.row").alias("head"))
    copies = light.join(heads, "fp").where(F.col("rank.row") != F.col("head")).select(F.col("rank.row").alias("row"))
    return rows.join(sent_if_small(copies), "row", "left_anti").select("doc.*")


def document_near_copies(spark, tables_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, three bits at most."""
    return find_near_copies(documents(spark, tables_dir, "doc_id", "text"))
