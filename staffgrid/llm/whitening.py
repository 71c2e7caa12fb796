"""Whitening of embeddings: uncorrelated components of variance one, the strongest first.

Entries become whole numbers, so that sums over all vectors are exact in any order. The
covariance of the distinct vectors is summed by Spark, block by block. Its leading
eigenvectors are found on the driver, whose work depends on the number of dimensions only:
the matrix is made tridiagonal by reflections, eigenvalues are cut out of intervals by
counting how many lie below a point, and inverse iteration gives the vectors. All
embeddings are then projected where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid.llm.common import read, saved

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
EPS = np.finfo(float).eps
CLUSTER = 1e-3  # eigenvalues nearer to each other, as part of the largest, share their vectors' work
RANK = 1e-11  # eigenvalues below this part of the largest count as zero


# Eigenvectors of a symmetric matrix -------------------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and Q of a symmetric matrix: ``matrix = Q T Q'``, by Householder reflections."""
    a, q = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def smallest(diagonal: np.ndarray, off: np.ndarray) -> float:
    """What replaces a pivot of zero."""
    return EPS * ((np.abs(diagonal).max() + np.abs(off).max(initial=0)) or 1.0)


def below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point, how many eigenvalues are smaller: negative pivots of ``T - point`` (Sturm's count)."""
    least = smallest(diagonal, off)
    pivot, count = np.ones(len(points)), np.zeros(len(points), int)
    for d, e in zip(diagonal, np.concatenate([[0.0], off])):
        pivot = d - points - e * e / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each bisected down to rounding."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    rank = len(diagonal) - np.arange(k)  # eigenvalues not above the wanted one
    for _ in range(120):
        middle = (low + high) / 2
        under = below(diagonal, off, middle) >= rank
        low, high = np.where(under, low, middle), np.where(under, middle, high)
    return (low + high) / 2


def solved(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """Solution of ``(T - value) x = right`` by elimination with row exchanges."""
    n, least = len(diagonal), smallest(diagonal, off)
    rows, right = np.zeros((n, 3)), right.copy()  # of the upper triangle, from the diagonal on
    here = np.array([diagonal[0] - value, off[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        after = np.array([off[i], diagonal[i + 1] - value, off[i + 1] if i + 2 < n else 0.0])
        if abs(after[0]) > abs(here[0]):
            here, after = after, here
            right[[i, i + 1]] = right[[i + 1, i]]
        if here[0] == 0:
            here[0] = least
        part = after[0] / here[0]
        rows[i] = here
        right[i + 1] -= part * right[i]
        here = np.array([after[1] - part * here[1], after[2] - part * here[2], 0.0])
    rows[-1] = here if abs(here[0]) > least else (least, 0.0, 0.0)
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        x[i] = (right[i] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / rows[i, 0]
    return x[:n]


def leading_vectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    diagonal, off, q = tridiagonal(matrix)
    values = leading_values(diagonal, off, min(k, len(matrix)))
    found, start = [], np.random.default_rng(12)
    for i, value in enumerate(values):
        near = [found[j] for j in range(i) if values[j] - value <= CLUSTER * abs(values[0])]
        x = start.standard_normal(len(matrix))
        for _ in range(5):
            for _ in range(2):  # once more removes what rounding left of the others
                for other in near:
                    x = x - (x @ other) * other
            x = solved(diagonal, off, value, x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
        for _ in range(2):
            for other in found:
                x = x - (x @ other) * other
        found.append(x / np.linalg.norm(x))
    return values, q @ np.stack(found, axis=1)


# Sums over all vectors --------------------------------------------------------------------

def whole_numbers(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` with ``x``, the entries as 64-bit whole numbers, one after another; unusable vectors go.

    Unusable are null and empty vectors and those with a null, infinite or NaN entry.
    """
    c = F.col(vector)
    usable = (F.size(c) > 0) & F.forall(c, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return pd.Series([(np.floor(SCALE * np.asarray(v, float)).astype("<i8") + SHIFT).tobytes() for v in vectors], dtype=object)
    return rows.filter(F.when(usable, True).otherwise(False)).withColumn("x", packed(c))


def added(partial: DataFrame, size: int) -> np.ndarray:
    """Sum of the rows (row, numbers) with the same row number, stacked; only sums reach the driver."""
    def total(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": [key[0]], "numbers": [np.sum(np.stack(rows.numbers), axis=0)]})
    rows = partial.groupBy("row").applyInPandas(total, partial.schema).collect()
    out = np.zeros((size, len(rows[0].numbers)))
    for r in rows:
        out[r.row] = r.numbers
    return out


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for b in batches:
        if len(b):
            yield np.frombuffer(b"".join(b.x), "<i8").reshape(len(b), -1)


def sums(fit: DataFrame, dims: int) -> list[int]:
    """Exact sums of the vectors' entries."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((x.sum(axis=0) for x in blocks(batches)), np.zeros(dims, np.int64))
        yield pd.DataFrame({"at": range(dims), "total": total})
    found = fit.select("x").mapInPandas(of, "at int, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return [int(r.total) for r in found.orderBy("at").collect()]


def covariance(fit: DataFrame, n: int, total: list[int], turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their projections by the columns of ``turn``, divided by ``n``.

    Vectors are centred by the whole numbers nearest to the means before they are multiplied;
    these products are exact. What the rounding of the means left is then taken off.
    """
    centre = np.array([round(t / n) if n < 2 ** 52 else t // n for t in total], np.int64)
    rest = np.array([(t - n * int(c)) / n for t, c in zip(total, centre)])
    turn = np.eye(len(total)) if turn is None else turn

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((turn.shape[1],) * 2)
        for x in blocks(batches):
            y = (x - centre) @ turn
            found += y.T @ y
        yield pd.DataFrame({"row": range(len(found)), "numbers": list(found)})
    rest = rest @ turn
    return added(fit.select("x").mapInPandas(products, "row int, numbers array<double>"), turn.shape[1]) / n - np.outer(rest, rest)


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int]:
    """Exact squared length of ``n * x - total`` for each row."""
    rough = ((n * x.astype(float) - total) ** 2).sum(axis=1)
    if rough.max() < 2 ** 62 and n * float(np.abs(x).max()) < 2 ** 62:
        return ((n * x - total) ** 2).sum(axis=1).tolist()
    return [sum((n * int(a) - int(t)) ** 2 for a, t in zip(row, total)) for row in x]


def whitened(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, which are numbered from 1 by falling variance.

    Columns: the key, component, n (distinct vectors the fit rests on), deviation, whitened,
    explained (the component's part of all variance) and identity_error (how far the covariance
    of the whitened distinct vectors is from the identity). Repeated rows stay. Vectors must have
    the same length, and entries small enough for deviation to fit 64 bits. Components without
    variance are left out, so equal vectors alone give no row.
    """
    spark = rows.sparkSession
    usable = whole_numbers(rows.select(F.col(key), F.col(vector).alias("v")), "v")
    fit = saved(usable.select("x").distinct())
    first = fit.first()
    schema = (f"`{key}` {rows.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if first is None:
        return spark.createDataFrame([], schema)
    n, total = fit.count(), sums(fit, len(first.x) // 8)
    matrix = covariance(fit, n, total)
    values, vectors = leading_vectors(matrix, components)
    kept = values > RANK * max(values[0], EPS)
    if not kept.any():
        return spark.createDataFrame([], schema)
    turn, share = vectors[:, kept] / np.sqrt(values[kept]), (values[kept] / np.trace(matrix)).tolist()
    error = float(np.abs(covariance(fit, n, total, turn) - np.eye(turn.shape[1])).max())
    sums_, centre = np.array(total, np.int64), np.array([t // n for t in total])
    rest = np.array([t % n / n for t in total])

    def projected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.frombuffer(b"".join(b.x), "<i8").reshape(len(b), -1)
                yield pd.DataFrame({key: b[key], "deviation": deviations(x, n, sums_), "w": list((x - centre - rest) @ turn)})
    wide = usable.select(key, "x").mapInPandas(projected, f"`{key}` {rows.schema[key].dataType.simpleString()}, deviation long, w array<double>")
    explained = F.array(*[F.lit(s) for s in share])
    return (wide.select(key, "deviation", F.posexplode("w").alias("at", "whitened"))
            .select(key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def run_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitened components of every usable embedding."""
    return whitened(read(spark, base_dir, "embeddings"))
