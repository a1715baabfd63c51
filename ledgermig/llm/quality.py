"""Text quality from a small convolutional network over bytes.

Learned filters slide over the bytes of the whole text. Within every chunk of
256 bytes, each overlapping the next by half, a filter counts by its strongest
answer. Learned units weigh these answers chunk by chunk, so they also notice
what a chunk lacks, as monotonous text does. The strongest answer of each unit
over all chunks goes into one probability. Training and scoring are numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.steps import documents

WIDTH, STEP = 8, 4  # bytes a filter sees, and how far it moves
HALF = 32  # steps in half a chunk
FILTERS, UNITS = 16, 8
BYTES_AT_ONCE = 1 << 20
# Labelled documents of each class that the network is fitted on, at most.
DOCS_PER_CLASS = 1500


class Network(NamedTuple):
    filters: np.ndarray  # place in the filter, byte, filter
    mix: np.ndarray  # filter (and how full the chunk is), unit
    offset: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one array, each filled up with zeros to whole halves of
    chunks; where each ends, in halves; and how full each half is."""
    half = HALF * STEP
    sizes = np.array([-(-(len(t) + WIDTH) // half) for t in texts])
    joined = b"".join(t.ljust(n * half, b"\0") for t, n in zip(texts, sizes.tolist()))
    ends = np.cumsum(sizes)
    full = np.ones(ends[-1], np.float32)
    full[ends - 1] = np.array([len(t) for t in texts]) / half - (sizes - 1)
    before = ends[sizes > 1] - 2
    full[ends - 1] = np.maximum(full[ends - 1], 0)
    full[before] = np.minimum(full[before], 1)
    return np.frombuffer(joined + bytes(WIDTH), np.uint8), ends, full


def _halves(data: np.ndarray, ends: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """What each filter answers at each step: half, step in it, filter."""
    steps = ends[-1] * HALF
    out = filters[0][data[0::STEP][:steps]]
    for place in range(1, WIDTH):
        out += filters[place][data[place::STEP][:steps]]
    out[ends * HALF - 1] = 0  # this step reaches into the next text
    return out.reshape(ends[-1], HALF, filters.shape[2])


def _chunks(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second half of every chunk, and each text's first chunk; a text of one half is one chunk."""
    starts = np.concatenate([[0], ends[:-1]])
    first = np.ones(ends[-1], bool)
    first[ends[ends - starts > 1] - 1] = False
    left = np.flatnonzero(first)
    single = np.zeros(ends[-1], bool)
    single[ends[ends - starts == 1] - 1] = True
    return left, left + ~single[left], np.searchsorted(left, starts)


def _seen(peaks: np.ndarray, full: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    filled = np.where(left == right, full[left], full[left] + full[right]) / 2
    return np.column_stack([np.maximum(np.maximum(peaks[left], peaks[right]), 0), filled]).astype(np.float32)


def strongest(texts: list[bytes], network: Network) -> np.ndarray:
    """Each unit's strongest answer, 0 at least, over all chunks of each text."""
    out = np.zeros((len(texts), len(network.weights)), np.float32)
    owners, parts, held = [], [], 0

    def pool() -> None:
        data, ends, full = _joined(parts)
        left, right, firsts = _chunks(ends)
        seen = _seen(_halves(data, ends, network.filters).max(axis=1), full, left, right)
        np.maximum.at(out, owners, np.maximum.reduceat(seen @ network.mix + network.offset, firsts, axis=0))

    for i, text in enumerate(texts):
        for at in range(0, max(len(text), 1), BYTES_AT_ONCE):
            part = text[max(0, at - HALF * STEP):at + BYTES_AT_ONCE]
            owners.append(i)
            parts.append(part)
            held += len(part)
            if held >= BYTES_AT_ONCE:
                pool()
                owners, parts, held = [], [], 0
    if parts:
        pool()
    return out


def probability(texts: list[bytes], network: Network) -> np.ndarray:
    answer = strongest(texts, network) @ network.weights + network.bias
    return 1 / (1 + np.exp(-np.clip(answer.astype(np.float64), -500, 500)))


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 5) -> Network:
    """The network fitted to 0/1 ``labels`` by Adam; only the chunk and the steps that answered strongest learn."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)), rng.normal(0, 0.3, (FILTERS + 1, UNITS)),
              np.full(UNITS, 0.1), np.where(np.arange(UNITS) % 2, 0.5, -0.5), np.zeros(1)]
    params = [p.astype(np.float32) for p in params]
    params[0][:, 0] = 0
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    step, total = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            filters, mix, offset, weights, bias = params
            data, ends, full = _joined([texts[i] for i in chosen])
            left, right, firsts = _chunks(ends)
            halves = _halves(data, ends, filters)
            peaks = halves.max(axis=1)
            seen = _seen(peaks, full, left, right)
            units = seen @ mix + offset
            best = np.stack([a + units[a:b].argmax(axis=0) for a, b in zip(firsts, [*firsts[1:], len(left)])])
            tops = np.maximum(np.take_along_axis(units, best, axis=0), 0)
            error = (1 / (1 + np.exp(-(tops @ weights + bias))) - labels[chosen]) * balance[chosen] / len(chosen)
            back = (error[:, None] * weights * (tops > 0)).ravel()
            chunk, unit = best.ravel(), np.tile(np.arange(UNITS), len(chosen))
            grads = [np.zeros_like(p) for p in params]
            np.add.at(grads[1].T, unit, seen[chunk] * back[:, None])
            grads[2], grads[3], grads[4] = back.reshape(-1, UNITS).sum(0), tops.T @ error, error.sum(keepdims=True)
            down = back[:, None] * mix[:-1, unit].T * (seen[chunk, :-1] > 0)
            half = np.where(peaks[left[chunk]] >= peaks[right[chunk]], left[chunk, None], right[chunk, None])
            kind = np.broadcast_to(np.arange(FILTERS), half.shape)
            start = (half * HALF + halves[half, :, kind].argmax(axis=2)) * STEP
            for place in range(WIDTH):
                np.add.at(grads[0][place], (data[start + place], kind), down)
            grads[0][:, 0] = 0
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (1 - step / (total + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Network(*params)


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text",
                  id_col: str = "doc_id", per_class: int = DOCS_PER_CLASS) -> Network:
    """A network fitted to at most ``per_class`` labelled documents of each class,
    those of the smallest id hashes. Without both classes it answers 0.5 for all."""
    chosen = None
    for label in (0, 1):
        part = (labels.where(F.col(label_col) == label).select(F.col(id_col).alias("_id"), F.lit(label).alias("_label"))
                .orderBy(F.xxhash64("_id"), "_id").limit(per_class))
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(
        "_id", F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"), "_label").collect()
    rows.sort(key=lambda r: (r["_id"], r["text"]))
    truth = np.array([r["_label"] for r in rows], np.float32)
    if len(set(truth.tolist())) < 2:
        return Network(*[np.zeros(n, np.float32) for n in ((WIDTH, 256, 1), (2, 1), 1, 1, 1)])
    return fit([bytes(r["text"]) for r in rows], truth)


def quality(text: Column, network: Network) -> Column:
    """Probability that a text has label 1; null counts as empty."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(probability([(t or "").encode() for t in texts], network))

    return of(text)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels of two thirds of them."""
    def held_out(name: str) -> Column:
        return F.crc32(F.col(name).cast("string")) % 3 == 1

    docs = documents(spark, tables_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    network = learn_quality(docs, labels.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality(F.col("text"), network).alias("score")
                       ).select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
