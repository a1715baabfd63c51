"""Whitening of embeddings from a factor of their scatter.

The centred scatter is summed over all vectors in parallel; it has one row and
column a dimension, so it stays small however many vectors there are. A Cholesky
factorisation that always takes the largest remaining diagonal entry next turns
it into a triangular factor, and one-sided Jacobi rotations make the factor's
columns orthogonal. Their squared norms are then the eigenvalues of the scatter
and the columns, normalised, its eigenvectors. Working on the factor keeps small
eigenvalues as precise as large ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermig.llm.steps import in_light_batches, stored

COMPONENTS = 8
# Entries become whole numbers, so that sums and deviations over any number of rows are exact.
STEPS_PER_UNIT, OFFSET = 1024, 100_000
ADDING_TASKS = 16


def cholesky(scatter: np.ndarray) -> np.ndarray:
    """Factor L, one column a rank, with L L' = ``scatter``. The rows of L come in the order of
    ``scatter``; in the order of the pivots it is lower triangular. What remains below the
    rounding error of the largest pivot counts as zero."""
    left = scatter.astype(float)
    columns: list[np.ndarray] = []
    least = len(left) * np.finfo(float).eps * max(left.diagonal().max(initial=0), 0)
    while len(columns) < len(left):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / math.sqrt(left[pivot, pivot])
        left = left - np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(scatter), len(columns))


def jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, largest norm first.

    A sweep meets every pair of columns once, in rounds of pairs without a common column."""
    columns = factor.T.copy()
    count = len(columns)
    seats = np.arange(count + count % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            real = (a < count) & (b < count)
            a, b = a[real], b[real]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            skew = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, skew.max(initial=0))
            turn = skew > 1e-16
            zeta = (yy - xx)[turn] / (2 * xy[turn])
            tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            x, y = x[turn], y[turn]
            columns[a[turn]] = cosine[:, None] * x - sine[:, None] * y
            columns[b[turn]] = sine[:, None] * x + cosine[:, None] * y
            seats = np.concatenate((seats[:1], seats[-1:], seats[1:-1]))
        if worst < 1e-15:
            break
    return columns[np.argsort(-(columns ** 2).sum(1), kind="stable")].T


def eigen(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    rotated = jacobi(cholesky(scatter))
    values = (rotated ** 2).sum(0)
    return values, rotated / np.sqrt(values)


def whole_entries(vector: Column) -> Column:
    """The vector's entries as whole numbers; null if it is null or holds a null, NaN or infinite entry."""
    exact = vector.cast("array<double>")
    finite = F.forall(exact, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(finite, F.transform(exact, lambda c: F.floor(c * STEPS_PER_UNIT).cast("long") + OFFSET))


def _summed(parts: DataFrame) -> np.ndarray:
    """The sum of equally long arrays ``part``, one row a task. ``ADDING_TASKS`` tasks
    add up whole arrays first, so that few numbers are left to add place by place."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(part for batch in batches for part in batch["part"])
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"part": [total]})

    fewer = parts.repartition(ADDING_TASKS).mapInPandas(add, parts.schema)
    places = fewer.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos")
    return np.array([row["total"] for row in places.collect()])


def _gram(rows: DataFrame, of, width: int) -> np.ndarray:
    """Sum of y y' over all rows, where ``of`` gives the vectors y of many rows x."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                y = of(np.stack(batch["x"].to_numpy()))
                total += y.T @ y
        yield pd.DataFrame({"part": [total.ravel()]})

    return _summed(rows.select("x").mapInPandas(add, "part array<double>")).reshape(width, width)


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Sum of (n x - S)^2 over the dimensions, exactly: in Python's numbers where 64 bits may not do."""
    largest = int(np.abs(x).max(initial=0)) * n + max(map(abs, sums))
    away = x.astype(object) if largest ** 2 * x.shape[1] >= 1 << 63 else x
    return ((away * n - np.array(sums, away.dtype)) ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, up to ``components`` of them: ``id_col``,
    ``component`` (from 1, by falling eigenvalue), ``n`` (vectors fitted), ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    ``deviation`` is the exact squared distance from the mean times n squared, null
    beyond 63 bits. ``whitened`` is the centred vector projected on the component,
    with variance 1 over all vectors. ``explained`` is the component's share of the
    variance. ``identity_error`` measures the result: the largest difference between
    the covariance of all whitened vectors and the identity.

    Vectors that are null or hold a null or non-finite entry are left out, and so are
    those of another length than most (of equally frequent lengths the greatest counts). Repeated rows each
    count. Directions without variance give no component, so an empty table, or
    copies of one vector, give no rows.
    """
    rows = in_light_batches(vectors).select(F.col(id_col).alias("id"), whole_entries(F.col(vector_col)).alias("x")).where("x is not null")
    rows = stored(rows)
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims, n = (lengths["dims"], lengths["count"]) if lengths else (0, 0)
    rows = rows.where(F.size("x") == dims)

    def sums_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(dims, np.int64)
        for batch in batches:
            if len(batch):
                total += np.stack(batch["x"].to_numpy()).sum(0)
        yield pd.DataFrame({"part": [total]})

    sums = [int(s) for s in _summed(rows.select("x").mapInPandas(sums_of, "part array<long>"))] if dims else []
    mean = np.array([s / n for s in sums])
    values, axes = eigen(_gram(rows, lambda x: x - mean, dims) / n if dims else np.zeros((0, 0)))
    share = values / values.sum()
    axes = axes[:, :components] / np.sqrt(values[:components])
    count = axes.shape[1]
    error = float(np.abs(_gram(rows, lambda x: (x - mean) @ axes, count) / n - np.eye(count)).max()) if count else 0.0

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        if not len(x) or not count:
            return pd.DataFrame({"deviation": [None] * len(x), "whitened": [[]] * len(x)})
        x = np.stack(x.to_numpy())
        away = pd.array([d if d < 1 << 63 else None for d in _deviation(x, n, sums)], "Int64")
        return pd.DataFrame({"deviation": away, "whitened": list((x - mean) @ axes)})

    found = rows.select("id", project("x").alias("found"))
    flat = found.select("id", F.col("found.deviation").alias("deviation"), F.posexplode("found.whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(s)) for s in share[:count]]).cast("array<double>")
    return flat.select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """All embeddings projected on their eight strongest components."""
    return whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding"))
