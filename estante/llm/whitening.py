"""Whitening of vectors: centred, turned to their principal components, each scaled to variance one."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.tasks import finite, matrix
from estante.sources.storage import ship_package

#: Entries a task computes with at a time.
CELLS = 1 << 20


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal q with ``a = q t q'`` of a symmetric matrix, by Householder reflections."""
    a, size = a.copy(), len(a)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        if not (scale := np.linalg.norm(v)):
            continue
        v /= scale
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    size = len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny ** 0.5
    above = size - np.arange(count)  # so many eigenvalues are not larger than the wanted one
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):  # neighbouring doubles
            return middle
        smaller, pivot = np.zeros(count, int), np.ones(count)
        for d, e in zip(diagonal, np.insert(off, 0, 0)):
            pivot = d - middle - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
            smaller += pivot < 0
        low, high = np.where(smaller < above, middle, low), np.where(smaller < above, high, middle)


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Each vector comes from inverse iteration. Vectors of a cluster, eigenvalues that lie close together,
    are kept orthogonal to one another. Directions without variance beyond rounding are left out.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, count)
    norm = np.abs(covariance).sum(axis=1).max()
    values = values[values > norm * len(covariance) * 1e-14]
    inner = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors = np.zeros((len(covariance), len(values)))
    start = np.random.default_rng(3).standard_normal(len(covariance))
    first = 0  # of the cluster
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            first = k
        # A small shift of its own keeps each system solvable and equal eigenvalues apart.
        shifted = inner - (value + norm * 1e-15 * (k - first + 1)) * np.eye(len(inner))
        v = np.roll(start, k)
        for _ in range(5):
            v = np.linalg.solve(shifted, v)
            v /= np.abs(v).max()
            for _ in range(2):
                v -= vectors[:, first:k] @ (vectors[:, first:k].T @ v)
                v /= np.linalg.norm(v)
        vectors[:, k] = v
    return values, q @ vectors


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row for each vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    Entries are first put on a grid, ``floor(scale * entry) + offset``, so that sums over any number of rows are exact.
    ``whitened`` is the centred vector's part along a component, over that component's standard deviation. ``deviation`` is the exact
    square sum of n * entry - column sum, ``explained`` the component's share of all variance, and
    ``identity_error`` the largest entry by which the covariance of the result differs from the identity.

    Three passes read the vectors: column sums, products of centred entries, and the projection. The driver holds a covariance, which
    grows with the vectors' length only. Reads vec_id and embedding. Vectors that are null or hold a null or non-finite entry get
    no rows; vectors of each length are whitened by themselves; repeated rows count as often as they occur and null vec_ids stay null.
    Components without variance are left out, so equal vectors, a single one and an empty table give no rows.
    A ``deviation`` beyond 64 bits is an error.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").where(finite("embedding")).withColumn("length", F.size("embedding"))
    lengths = sorted(r.length for r in vectors.where("length > 0").select("length").distinct().collect())
    ship_package(vectors.sparkSession)
    parts = [_whiten(vectors.where(F.col("length") == length).drop("length"), length, components, scale, offset) for length in lengths]
    return reduce(DataFrame.union, parts or [vectors.sparkSession.createDataFrame([], RESULT)])


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _whiten(vectors: DataFrame, length: int, components: int, scale: int, offset: int) -> DataFrame:
    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        step = max(1, CELLS // length)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                yield part, np.floor(scale * matrix(part)).astype(np.int64) + offset

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(length, np.int64)
        for _, x in grids(batches):
            n, total = n + len(x), total + x.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"i": np.arange(length), "n": np.full(length, n), "total": total})

    sums = vectors.mapInArrow(add_up, "i long, n long, total long").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    n, total = sums[0].n, np.array([r.total for r in sorted(sums)], np.int64)
    upper = np.triu_indices(length)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((length, length))
        for _, x in grids(batches):
            centred = (n * x - total) / n
            products += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": upper[0], "j": upper[1], "product": products[upper]})

    summed = vectors.mapInArrow(multiply, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
    covariance = np.zeros((length, length))
    i, j, product = (summed.column(c).to_numpy() for c in ("i", "j", "product"))
    covariance[i, j] = covariance[j, i] = product / n
    values, axes = leading_components(covariance, min(components, length))
    projection = axes / np.sqrt(values)
    error = float(np.abs(projection.T @ covariance @ projection - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(covariance) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for part, x in grids(batches):
            centred = n * x - total
            exact = centred if float(np.abs(centred).max()) ** 2 * length < 2**62 else centred.astype(object)
            deviation = pa.array((exact ** 2).sum(axis=1).tolist(), pa.int64())
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": part.column("vec_id").take(pa.array(row)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(row), n), "deviation": deviation.take(pa.array(row)), "whitened": (centred / n @ projection).ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": np.full(len(row), error)})

    return vectors.mapInArrow(project, RESULT)


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
