"""Near copies by SuperMinHash: signatures, banding, exact verification, union-find.

Every element of a set gives each of 256 registers another rank, from a random
permutation of its own, and a register keeps the least it is given. The ranks of
one element depend on each other, which makes signatures vary less than with
independent hashes, and once all registers of a set hold ranks up to j, no later
rank can change them, so long texts stop after a few rounds.

Signatures only propose: 32 bands of 8 registers gather sets that may be similar
into groups, and every group's links are counted on the full sets. At a
similarity of 0.85 a pair meets in no band once in 26,000 times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.components import components
from ledgermig.llm.steps import documents, in_light_batches, sent_if_small, stored
from ledgermig.llm.words import in_groups

REGISTERS, BANDS = 256, 32
RANK = np.uint64(56)
# A group is compared in one piece up to so many sets and shingles; a larger one in pairs of such pieces.
PIECE_SETS, PIECE_SHINGLES = 1000, 400_000
# Shingles whose permutations are held at once, some 256 bytes each.
SHINGLES_AT_ONCE = 1 << 17
# Words whose hashes a Python worker remembers, some 60 MB.
KNOWN_WORDS = 400_000
SIMILAR_PERCENT = 85
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of the SplitMix generator."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, remembered for the words seen last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_sets(texts: list[str], words: int, known: WordHashes) -> list[np.ndarray]:
    """For each text the distinct hashes, ascending, of its runs of ``words`` words;
    A-Z is lower-cased, words are split at ASCII white space. Fewer words are one run; no word gives none."""
    tokens = [text.encode().lower().split() for text in texts]
    counts = np.array([len(t) for t in tokens])
    hashes = np.fromiter(map(known.__getitem__, chain.from_iterable(tokens)), np.uint64, counts.sum())
    runs = np.full(len(hashes), words, np.uint64)
    for i in range(words):
        runs[:len(runs) - i] = _mixed((runs[:len(runs) - i] ^ hashes[i:]) + _ODD)
    sets, end = [], 0
    for count in counts.tolist():
        start, end = end, end + count
        if count < words:
            short = np.full(min(count, 1), count, np.uint64)
            for one in hashes[start:end]:
                short = _mixed((short ^ one) + _ODD)
            sets.append(short)
            continue
        found = np.sort(runs[start:end - words + 1])
        sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash of each non-empty set, one row of registers each."""
    least = np.full(len(sets) * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    seed, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.tile(np.arange(REGISTERS, dtype=np.uint8), (len(seed), 1))
    for rank in range(REGISTERS):
        drawn = _mixed(seed + np.uint64((rank + 1) * int(_ODD) & (1 << 64) - 1))
        # One step of a Fisher-Yates shuffle in every element's permutation at once.
        rows, other = np.arange(len(seed)), rank + (drawn % np.uint64(REGISTERS - rank)).astype(np.int64)
        register = order[rows, other]
        order[rows, other] = order[:, rank]
        value = (np.uint64(rank) << RANK) | (_mixed(drawn) >> np.uint64(8))
        np.minimum.at(least, owner * REGISTERS + register, value)
        open_sets = (least.reshape(-1, REGISTERS).max(axis=1) >> RANK) > rank
        if not open_sets.any():
            break
        going = open_sets[owner]
        if not going.all():
            seed, owner, order = seed[going], owner[going], order[going]
    return least.reshape(-1, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each band of each signature; keys of different bands differ."""
    bands = registers.reshape(len(registers), BANDS, -1)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
    for i in range(bands.shape[2]):
        keys = _mixed((keys ^ bands[:, :, i]) + _ODD)
    return keys.view(np.int64)


def _described(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    """Each text's set with its size, a digest that equal sets share, and its bands."""
    known = WordHashes()
    for batch in batches:
        sets = [one for texts in in_groups(batch["text"]) for one in shingle_sets(texts, words, known)]
        bands: list = [None] * len(sets)
        held, size = [], 0
        for at, one in enumerate(sets):
            if len(one):
                held.append(at)
                size += len(one)
            if held and (size >= SHINGLES_AT_ONCE or at == len(sets) - 1):
                for i, keys in zip(held, band_keys(signatures([sets[i] for i in held]))):
                    bands[i] = keys
                held, size = [], 0
        blobs = [one.tobytes() for one in sets]
        yield pd.DataFrame({"id": batch["id"], "n": [len(one) for one in sets], "shingles": blobs, "bands": bands,
                            "same": [hashlib.blake2b(b, digest_size=16).digest() for b in blobs]})


def similar_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first set it reaches over links, that is over
    pairs with 100 * shared >= ``percent`` * united shingles, counted in full."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_element = owner[np.argsort(element, kind="stable")]
    starts = np.cumsum(holders) - holders
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    at = 0
    for one, size in enumerate(sizes.tolist()):
        mine = element[at:at + size]
        at += size
        mine = mine[holders[mine] > 1]
        if not len(mine):
            continue
        # All holders of all of this set's shingles, counted by set.
        lengths = holders[mine]
        places = np.arange(lengths.sum()) + np.repeat(starts[mine] - (np.cumsum(lengths) - lengths), lengths)
        shared = np.bincount(by_element[places], minlength=len(sets))[:one]
        for other in np.flatnonzero(100 * shared >= percent * (size + sizes[:one] - shared)).tolist():
            a, b = find(one), find(other)
            root[max(a, b)] = min(a, b)
    return np.array([find(i) for i in range(len(sets))])


def _verified(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for members in batch["members"]:
            nodes = np.array([m["node"] for m in members])
            places = np.argsort(nodes)
            nodes = nodes[places]
            roots = similar_roots([np.frombuffer(members[i]["shingles"], np.uint64) for i in places], percent)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pd.DataFrame({"a": nodes[roots[linked]], "b": nodes[linked]})


def link_similar(bands: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever is linked among the sets: ``bands`` has their
    ``node`` and ``bands``, ``sets`` their ``node``, ``n`` and ``shingles``. Never more than one link a node and piece.

    Sets that share a band are gathered into groups first, so that each set is sent
    once, not once a band. A group too large for one task is dealt into pieces,
    and every pair of pieces is compared in a task of its own.
    """
    banded = bands.select("node", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = components(banded.join(stored(firsts), "band").select("a", F.col("node").alias("b")).where("a <> b").distinct())
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    members = stored(sets.join(sent_if_small(groups), "node"))
    pieces = F.greatest(F.ceil(F.count("*") / PIECE_SETS), F.ceil(F.sum("n") / PIECE_SHINGLES)).cast("int")
    sizes = stored(members.groupBy("root").agg(pieces.alias("pieces")))
    piece = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda i: (i != F.col("piece")) | (F.col("pieces") == 1))
    dealt = members.join(sizes, "root").withColumn("piece", piece).withColumn("other", F.explode(others))
    pair = [F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high")]
    gathered = dealt.groupBy("root", *pair).agg(F.collect_list(F.struct("node", "shingles")).alias("members"))
    return gathered.select("members").mapInPandas(lambda it: _verified(it, percent), "a long, b long")


def find_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                 percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id it reaches over links, its own included) and ``kept``, true where
    that is its own id.

    Documents link when the sets of their runs of ``words`` words share ``percent``
    percent of their union. Texts without words, nulls included, link with
    nothing. Repeated rows are kept, each with the same result. A null id names a
    component only if it has no other, and is never ``kept``. An empty table gives no rows.
    """
    texts = in_light_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    described = stored(texts.mapInPandas(
        lambda it: _described(it, words), f"id {id_type}, n long, shingles binary, bands array<long>, same binary")
        .withColumn("row", F.monotonically_increasing_id()))
    classes = stored(described.where("n > 0").groupBy("same").agg(
        F.min("row").alias("node"), F.min("id").alias("first"), F.any_value("bands").alias("bands")))
    sets = described.select(F.col("row").alias("node"), "n", "shingles")
    roots = components(link_similar(classes.select("node", "bands"), sets, percent))
    placed = stored(classes.select("same", "node", "first").join(roots, "node", "left")
                    .select("same", "first", F.coalesce("root", "node").alias("root")))
    heads = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = stored(placed.join(heads, "root").select("same", "component_id"))
    light = described.select("id", "n", F.when(F.col("n") > 0, F.col("same")).alias("same"))
    found = light.join(ids, "same", "left").withColumn(
        "component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def similar_documents(spark, tables_dir: str) -> DataFrame:
    """Groups of similar texts among all documents: three-word shingles, 85 % shared."""
    return find_similar(documents(spark, tables_dir, "doc_id", "text"))
