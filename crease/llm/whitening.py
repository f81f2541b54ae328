"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never built. A thin block of orthonormal columns Q is multiplied by it in passes over the
centred vectors, each of which adds up XᵀXQ. A Chebyshev polynomial of the covariance, applied by its three-term
recurrence, damps the part of the spectrum that isn't wanted. Then Q is made orthonormal again (QR) and turned to the
eigenvectors within its span (Rayleigh-Ritz), until the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import written

#: Largest usable absolute component: whole steps of 1/1024 are exact in double precision up to here.
LARGEST = 2.0**40


def stepped(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, x) of the usable vectors, with x = floor(1024 c) + 100000 for each component c."""
    usable = f"size(_v) > 0 AND forall(_v, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < {LARGEST})"
    return (df.select(F.col(key), F.col(vector).cast("array<double>").alias("_v")).filter(usable)
            .select(key, F.expr("transform(_v, c -> floor(1024 * c) + 100000)").cast("array<long>").alias("x")))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def covariance_times(vectors: DataFrame, n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance of the column ``x`` by a block, in one pass over the vectors."""
    size = len(sums)

    def multiply(block: np.ndarray) -> np.ndarray:
        width = block.shape[1]

        def add_up(batches):
            total = np.zeros((size, width))
            for batch in batches:
                centred = (_rows(batch.column(0), size) * n - sums) / n
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, total.T)], ["dimension", *names])

        names = [f"q{k}" for k in range(width)]
        parts = vectors.select("x").mapInArrow(add_up, "dimension long, " + ", ".join(f"{q} double" for q in names))
        rows = parts.groupBy("dimension").agg(*[F.sum(q).alias(q) for q in names]).toPandas().sort_values("dimension")
        return rows[names].to_numpy() / n

    return multiply


def lower_bound(multiply: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 6) -> float:
    """A value below nearly the whole spectrum, from a few Lanczos steps."""
    q, before, beta = np.random.default_rng(1).normal(size=(size, 1)), np.zeros((size, 1)), 0.0
    q /= np.linalg.norm(q)
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        r = multiply(q) - beta * before
        diagonal.append(float((q * r).sum()))
        r -= diagonal[-1] * q
        beta = float(np.linalg.norm(r))
        beside.append(beta)
        if beta <= 1e-12 * abs(diagonal[0]):
            break
        before, q = q, r / beta
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int, degree: int = 10,
                         precision: float = 1e-12, most_rounds: int = 40) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(eigenvalues, falling; unit eigenvectors as columns; the matrix times these) of a positive semidefinite matrix.

    The block is four times as wide as wanted, which widens the gap to the damped part. The residual of every wanted pair
    is at most ``precision`` times the largest eigenvalue; if rounding keeps it above that, the search ends when it no longer falls.
    """
    width = min(size, 4 * count)
    low = lower_bound(multiply, size) if width < size else 0.0
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(size, width)))[0]
    last = np.inf
    for _ in range(most_rounds):
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:count].max(initial=0)
        if width == size or residual <= precision * values[0] or residual < 1e-9 * values[0] and residual > last / 2:
            return values[:count], block[:, :count], product[:, :count]
        last = residual
        high = values[-1]
        low = min(low, 0.99 * high)
        middle, half = (high + low) / 2, (high - low) / 2
        if half <= 0:  # nothing lies beyond the block
            half = max(middle, 1e-300)
        scale = half / max(values[0] - middle, half)
        # Scaled by its size at the largest eigenvalue, so that the polynomial stays within range.
        first, before, now = scale, block, (product - middle * block) * scale / half
        for _ in range(2, degree + 1):
            following = 1 / (2 / first - scale)
            before, now = now, (multiply(now) - middle * now) * 2 * following / half - scale * following * before
            scale = following
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"no {count} eigenvectors to a precision of {precision} after {most_rounds} rounds")


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per vector and principal component, numbered from 1 by falling variance.

    Components of vectors are counted in steps of 1/1024 (x). ``whitened`` is the centred x projected on the component,
    over the component's standard deviation; ``explained`` the component's share of the total variance; ``deviation`` the
    exact sum over dimensions of (n x - sum of x)², NULL where it passes 64 bits; ``identity_error`` how far the
    covariance of the whitened values is from the identity, at most.

    Left out are vectors that are NULL, empty, hold NULL, non-finite or huge components, or differ in length from the most
    frequent length (of equally frequent ones, the longest). Directions without variance give no components, so equal
    vectors, a single one or none give no rows. Repeated keys are kept, each as a row of its own.
    """
    vectors = written(stepped(df, key, vector).withColumn("_size", F.size("x")), "whitening")
    spark, kind = df.sparkSession, df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    frequent = vectors.groupBy("_size").count().orderBy(F.desc("count"), F.desc("_size")).first()
    if frequent is None:
        return spark.createDataFrame([], schema)
    size, n = frequent
    vectors = vectors.filter(F.col("_size") == size).drop("_size")

    def add_up(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += _rows(batch.column(0), size).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["dimension", "total"])

    totals = vectors.select("x").mapInArrow(add_up, "dimension long, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    sums = totals.toPandas().sort_values("dimension")["total"].to_numpy(np.int64)

    def spread(batches):
        yield pa.RecordBatch.from_pydict({"v": [sum(float(((_rows(b.column(0), size) * n - sums).astype(float)**2).sum()) for b in batches) / n**3]})

    trace = vectors.select("x").mapInArrow(spread, "v double").agg(F.sum("v")).first()[0]
    if not trace:
        return spark.createDataFrame([], schema)
    values, directions, products = leading_eigenvectors(covariance_times(vectors, n, sums), size, min(components, size))
    some = values > 1e-11 * values[0]
    values, directions, products = values[some], directions[:, some], products[:, some]
    scaled = directions / np.sqrt(values)
    error = float(abs(scaled.T @ (products / np.sqrt(values)) - np.eye(len(values))).max())
    count, explained = len(values), values / trace

    def project(batches):
        for batch in batches:
            deviations = _rows(batch.column(1), size) * n - sums
            near = (deviations.astype(float)**2).sum(axis=1)
            exact = pa.array((deviations**2).sum(axis=1), mask=near > 9.2e18)
            each = np.repeat(np.arange(len(near)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(near))), pa.array(np.full(len(each), n)),
                exact.take(pa.array(each)), pa.array((deviations / n @ scaled).ravel()), pa.array(np.tile(explained, len(near))), pa.array(np.full(len(each), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
