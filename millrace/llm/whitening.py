"""Whiten vectors with components split off by polar decompositions.

Two passes over the vectors give their mean and their covariance, a matrix as wide as a vector,
however many rows there are. Shifted by its mean eigenvalue, the covariance has a polar factor that is 1
on the components above the shift and -1 on those below. This cuts the space in two, and each half is
cut again until single components are left. They go to every task, which projects its own rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.common import read_table, written

EPS = np.finfo(float).eps
#: Where to cut next, in deviations from the mean eigenvalue, if one lies exactly on the cut.
SHIFTS = (0, 0.05, -0.05, 0.17, -0.17, 0.31, -0.31)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    ``low`` is a lower bound of the singular values; the weights drive it to 1 in about six steps.
    """
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPS / size
    for _ in range(30):
        if low < 1 - 1e-12:
            d = np.cbrt(4 * (1 - low**2) / low**4)
            root = np.sqrt(1 + d)
            a = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        else:
            a = 3.0
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        if np.linalg.norm(x - before) < 1e-13 * size:
            break
    return x


def components(matrix: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns in no particular order."""
    return split(matrix, np.linalg.norm(matrix))


def split(matrix: np.ndarray, scale: float) -> np.ndarray:
    """Cut the space of ``matrix`` at its mean eigenvalue, and each part again."""
    size = len(matrix)
    centre = np.trace(matrix) / size
    rest = matrix - centre * np.eye(size)
    spread = np.linalg.norm(rest) / np.sqrt(size)
    if size == 1 or spread <= EPS * scale:
        return np.eye(size)
    random = np.random.default_rng(size).standard_normal((size, size))
    for shift in SHIFTS:
        above = (polar_factor(rest - shift * spread * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-8:
            break
    else:
        raise ArithmeticError("no cut separates the eigenvalues")
    basis = np.linalg.qr(above @ random)[0][:, :rank]
    basis = np.linalg.qr(np.hstack([above @ basis, random[:, rank:]]))[0]
    turned = basis.T @ matrix @ basis
    parts = split(turned[:rank, :rank], scale), split(turned[rank:, rank:], scale)
    return np.hstack([basis[:, :rank] @ parts[0], basis[:, rank:] @ parts[1]])


class Whitening(NamedTuple):
    """What a fit learned: the exact column sums of ``n`` rows, and components by falling variance."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    total: float


def fixed_point(vector: str, factor: int, offset: int = 0) -> Column:
    """Whole numbers ``floor(factor * x) + offset``, whose sums are exact.

    Null if the vector or a component is null or not finite; components beyond 2^52 after scaling,
    which would not be exact, count as not finite.
    """
    scaled = lambda x: x.cast("double") * factor
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(scaled(x)) < 2.0**52, F.lit(False)))
    return F.when(fits, F.transform(vector, lambda x: F.floor(scaled(x)) + offset))


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of equal length as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def covariance(rows: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors in ``column``, divisor ``n``; rows are centred before they are multiplied."""
    upper = np.triu_indices(len(mean))

    def products(batches):
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = matrix_of(batch.column(0), len(mean)) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])],
                                         names=["cell", "part"])

    cells = rows.select(column).mapInArrow(products, "cell long, part double").groupBy("cell").agg(F.sum("part"))
    matrix = np.zeros((len(mean), len(mean)))
    for cell, total in cells.collect():
        matrix[upper[0][cell], upper[1][cell]] = matrix[upper[1][cell], upper[0][cell]] = total / n
    return matrix


def column_sums(rows: DataFrame, column: str, kind: str) -> list:
    places = rows.select(F.posexplode(column)).groupBy("pos").agg(F.sum(F.col("col").cast(kind)))
    return [total for _, total in sorted(places.collect())]


def fit(rows: DataFrame, n: int, most: int) -> Whitening:
    """Learn up to ``most`` components from the whole-number vectors ``x`` of all ``n`` rows."""
    sums = [int(total) for total in column_sums(rows, "x", "decimal(20,0)")]
    matrix = covariance(rows, "x", np.array([total / n for total in sums]), n)
    vectors = components(matrix)
    variances = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-variances)[:most]
    vectors = vectors[:, order]
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))] < 0, -1, 1)
    return Whitening(n, sums, vectors, variances[order], float(np.trace(matrix)))


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """One row per vector and component: its whitened coordinate, and figures of the fit.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers. Null vectors take no part, nor do
    those whose length is not the most frequent one (of equally frequent ones the greatest). Every
    row counts, repeated ones and those without ``vec_id`` too. ``deviation`` is the exact sum of
    ``(n * x - sum)^2``, null beyond a long. Components without variance have no ``whitened`` value,
    and ``identity_error`` leaves them out. Without vectors there are no rows.
    """
    rows = written(vectors.where("x is not null").select("vec_id", "x"), "fixed-point")
    sizes = rows.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n"))
    usual = sizes.where("width > 0").orderBy(F.desc("n"), F.desc("width")).first()
    if usual is None:
        return rows.sparkSession.createDataFrame(
            [], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
                "whitened double, explained double, identity_error double")
    rows = rows.where(F.size("x") == usual["width"])
    learned = fit(rows, usual["n"], most)
    n, varied = learned.n, learned.variances > EPS * learned.total * usual["width"]
    mean = np.array([total / n for total in learned.sums])
    scaled = learned.vectors[:, varied] / np.sqrt(learned.variances[varied])

    def project(batches):
        for batch in batches:
            flat = ((matrix_of(batch.column("x"), len(mean)) - mean) @ scaled).ravel()
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("deviation"), pa.ListArray.from_arrays(ends, flat)],
                names=["vec_id", "deviation", "whitened"])

    apart = F.zip_with("x", F.array(*(F.lit(total).cast("long") for total in learned.sums)),
                       lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n)), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    projected = rows.withColumn("deviation", deviation)
    kind = projected.schema["vec_id"].dataType.simpleString()
    projected = written(projected.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>"), "whitened")
    error = 0.0
    if varied.any():
        middle = np.array(column_sums(projected, "whitened", "double")) / n
        error = float(np.abs(covariance(projected, "whitened", middle, n) - np.eye(int(varied.sum()))).max())
    shares = [float(e / learned.total) if learned.total else None for e in learned.variances]
    places = F.explode(F.sequence(F.lit(1), F.lit(len(shares)))).alias("component")
    return projected.select("vec_id", places, "deviation", F.col("whitened").alias("all")).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation",
        F.get("all", F.col("component") - 1).alias("whitened"),
        F.element_at(F.array(*(F.lit(share).cast("double") for share in shares)), F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in 64ths, on their 32 strongest components with unit variance."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whiten(vectors.select(F.col("vec_id").cast("long"), fixed_point("embedding", 64, 1_000_000).alias("x")))
