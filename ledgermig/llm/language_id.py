"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent n-grams of one to three letters in
order. A document gets the language whose profile is nearest by out-of-place
distance: how far each of the document's own top n-grams stands from its place
in the profile, n-grams that the profile lacks counting as far as possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermig.llm.steps import documents, in_light_batches, without

PROFILE_SIZE = 300
# Labelled documents a language's profile is learnt from, about this many at most.
DOCS_PER_LANGUAGE = 2000
UNKNOWN = "und"
EDGE = 1  # code of a word's edge, no letter
CHARS_AT_ONCE = 1 << 18


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the whole text, each packed into one integer, and their counts."""
    found, counts = [], []
    for at in range(0, len(text), CHARS_AT_ONCE):
        part = text[at:at + CHARS_AT_ONCE].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, np.uint32).astype(np.int64)
        codes = np.concatenate([[EDGE], np.where(_letters()[codes], codes, EDGE), [EDGE]])
        codes = codes[np.concatenate([[True], (codes[1:] != EDGE) | (codes[:-1] != EDGE)])]
        pairs = codes[:-1] << 21 | codes[1:]
        triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != EDGE]
        grams, n = np.unique(np.concatenate([codes[codes != EDGE], pairs, triples]), return_counts=True)
        found.append(grams)
        counts.append(n)
    if len(found) == 1:
        return found[0], counts[0]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, at = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def top_ngrams(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's most frequent n-grams in order; equal counts follow the packed integer."""
    grams, counts = ngrams(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                   per_language: int = DOCS_PER_LANGUAGE, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profiles of every language in ``lang_col``, learnt from a sample of about
    ``per_language`` documents each, drawn by a hash of the id. Rows without a
    language or text are left out; no rows give no profiles."""
    known = in_light_batches(labelled).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")
                            ).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = ngrams("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size))
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Identifier:
    """Nearest profile for a text, and a score from 0 (no n-gram in common) to 1 (same order)."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1)
        for i, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        top = top_ngrams(text or "", self.size)
        if not len(top) or not self.langs or not (top >> 21 == 0).any():
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[at]
        out = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(out.argmin())
        return self.langs[best], float(1 - out[best] / (self.size * len(top)))


def identify(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct of ``lang`` and ``score``; texts without a letter, nulls included, are ``und`` with score 0."""
    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = Identifier(profiles)
        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score"])

    return of(text)


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those in no language: texts without a letter. Profiles are learnt
    from ``docs``' own labels. Where no row has one, every text with a letter stays."""
    profiles = learn_profiles(docs, text_col, lang_col, id_col)
    if not profiles:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = identify(F.col(text_col), profiles)
    kept = in_light_batches(docs).select(F.struct(*without(docs)).alias("doc"), found["lang"].alias("found"))
    return kept.where(F.col("found") != UNKNOWN).select("doc.*")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, with profiles learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    found = identify(F.col("text"), learn_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
