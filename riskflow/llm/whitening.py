"""Embedding whitening from an exact characteristic polynomial.

Vectors are put on an integer grid, so that their scatter matrix is exact. Its
characteristic polynomial is computed modulo many primes, each in its own Spark
task by reduction to Hessenberg form, and put together by Chinese remaindering.
The polynomial has only real roots, which exact sign counts isolate to many
digits; inverse iteration next to a root then gives its component. Only sums
whose number depends on the dimension reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal, localcontext
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.shared import saved
from riskflow.sources.landed import read_table

#: Steps of the integer grid in one unit of a vector's entry.
GRID = 256
#: Primes lie below this number, so that products of two residues fit 64 bits.
PRIMES_BELOW = 2 ** 31
#: Bits after the point to which roots are known.
ROOT_BITS = 64
#: Bits of each of the parts in which large integers travel through sums.
LIMB = 42


class Whitening(NamedTuple):
    """Components of ``n`` grid vectors with the sums ``sums``, largest first."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one unit vector per component
    scatters: list[float]  # n * n times the variance along each component
    explained: list[float]  # share of the whole variance


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries' places on the grid. Vectors that are null or hold null or non-finite entries are left out."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID)).alias("x"))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """The integers in a type in which sums of ``terms`` products of two of them are exact."""
    largest = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values.astype(np.float64 if terms * largest ** 2 < 2 ** 53 else object)


def scatter_sums(fit: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number of grid vectors, sum per dimension, and the exact scatter matrix times that number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A constant entry in front makes the counts and sums a part of the products.
        sums = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = np.insert(_matrix(batch["x"], size), 0, 1, axis=1)
            x = _exact(x, len(x))
            sums += np.frompyfunc(int, 1, 1)(x.T @ x)
        values = sums[np.triu_indices(size + 1)]
        mask = 2 ** LIMB - 1
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array([int(v) & mask for v in values], pa.int64()),
                                          pa.array([int(v) >> LIMB & mask for v in values], pa.int64()),
                                          pa.array([int(v) >> 2 * LIMB for v in values], pa.int64())], ["entry", "low", "middle", "high"])

    parts = fit.select("x").mapInArrow(run, "entry int, low long, middle long, high long")
    rows = parts.groupBy("entry").agg(F.sum("low").alias("low"), F.sum("middle").alias("middle"), F.sum("high").alias("high")).collect()
    products = np.zeros((size + 1, size + 1), object)
    above = list(zip(*np.triu_indices(size + 1)))
    for row in rows:
        i, j = above[row.entry]
        products[i, j] = products[j, i] = row.low + (row.middle << LIMB) + (row.high << 2 * LIMB)
    n, sums = products[0, 0], products[0, 1:]
    return n, list(sums), n * products[1:, 1:] - np.multiply.outer(sums, sums)


def primes(count: int) -> list[int]:
    """The ``count`` largest primes below ``PRIMES_BELOW``."""
    width = 40 * count + 1000
    root = math.isqrt(PRIMES_BELOW)
    small, window = np.ones(root + 1, bool), np.ones(width, bool)
    for k in range(2, root + 1):
        if small[k]:
            small[k * k::k] = False
            window[(k - (PRIMES_BELOW - width) % k) % k::k] = False
    return [PRIMES_BELOW - width + int(at) for at in np.flatnonzero(window)[-count:]]


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of a matrix's characteristic polynomial modulo a prime, highest power first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        usable = np.flatnonzero(h[k:, k - 1])
        if not len(usable):
            continue
        pivot = k + usable[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    # Row k holds the polynomial of the first k rows and columns, lowest power first.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    below = np.zeros(0, np.int64)  # products of the entries below the diagonal
    for k in range(1, size + 1):
        if k > 1:
            below = np.append(below, 1) * h[k - 1, k - 2] % p
        found[k, 1:] = found[k - 1, :-1]
        found[k] -= h[k - 1, k - 1] * found[k - 1] % p
        found[k] -= ((below * h[:k - 1, k - 1] % p)[:, None] * found[:k - 1] % p).sum(axis=0) % p
        found[k] %= p
    return found[size, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact coefficients, highest power first, of a matrix whose eigenvalues are not negative."""
    size = len(scatter)
    # With a given sum of the eigenvalues, coefficients are largest if all are equal.
    bound = 2 * (int(np.trace(scatter)) // size + 2) ** size
    moduli = primes(bound.bit_length() // (PRIMES_BELOW.bit_length() - 2) + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ps = batch["p"].to_pylist()
            yield pa.RecordBatch.from_arrays([batch["p"], pa.array([polynomial_modulo(scatter, p) for p in ps], pa.list_(pa.int64()))],
                                             ["p", "coefficients"])

    slices = min(len(moduli), 4 * spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(slices).mapInArrow(run, "p long, coefficients array<long>")
    found, modulus = np.zeros(size + 1, object), 1
    for p, coefficients in rows.collect():
        found = found + modulus * ((np.array(coefficients, object) - found) * pow(modulus, -1, p) % p)
        modulus *= p
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in found]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial with only real roots are greater than ``at``, each as often as it occurs.

    They are the positive roots of the polynomial moved by ``at``, and those are
    as many as its coefficients change their sign.
    """
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += at * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots times ``2 ** ROOT_BITS``, rounded up; the polynomial has only real roots, none negative."""
    scaled = [c << ROOT_BITS * k for k, c in enumerate(polynomial)]
    found, top = [], -scaled[1]
    for rank in range(1, count + 1):
        low, high, more = -1, top, len(scaled) - 1  # more than low, not more than high, roots greater than low
        fewer = roots_above(scaled, high)
        while high - low > 1:
            middle = (low + high) // 2
            if more - fewer == 1:  # one root is left between them: its sign tells on which side it is
                value = 0
                for c in scaled:
                    value = value * middle + c
                above = more if value and (value < 0) == (fewer % 2 == 0) else fewer
            else:
                above = roots_above(scaled, middle)
            if above >= rank:
                low, more = middle, above
            else:
                high, fewer = middle, above
        found.append(high)
        top = high
    return found


def _solver(matrix: np.ndarray, least: Decimal) -> Callable[[np.ndarray], np.ndarray]:
    """Solves equations with a matrix of decimals; pivots of zero become ``least``."""
    lu, order = matrix.copy(), np.arange(len(matrix))
    for k in range(len(lu)):
        pivot = k + int(np.argmax(np.abs(lu[k:, k])))
        lu[[k, pivot]], order[[k, pivot]] = lu[[pivot, k]], order[[pivot, k]]
        lu[k, k] = lu[k, k] or least
        lu[k + 1:, k] /= lu[k, k]
        lu[k + 1:, k + 1:] -= np.multiply.outer(lu[k + 1:, k], lu[k, k + 1:])

    def solve(b: np.ndarray) -> np.ndarray:
        y = b[order]
        for k in range(len(y)):
            y[k + 1:] -= lu[k + 1:, k] * y[k]
        for k in reversed(range(len(y))):
            y[k] /= lu[k, k]
            y[:k] -= lu[:k, k] * y[k]
        return y

    return solve


def directions(scatter: np.ndarray, roots: list[int]) -> np.ndarray:
    """One unit eigenvector of a symmetric matrix for each root, all at right angles, also where roots are equal."""
    decimals = np.frompyfunc(Decimal, 1, 1)
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = 2 * len(str(np.trace(scatter))) + ROOT_BITS
        least = Decimal(10) ** (-context.prec // 2)

        def cleaned(vector: np.ndarray) -> np.ndarray:
            for other in found:
                vector = vector - other * (other @ vector)
            return vector / (vector @ vector).sqrt()

        for rank, root in enumerate(roots):
            if not rank or root != roots[rank - 1]:
                solve = _solver(decimals(scatter) - decimals(np.eye(len(scatter), dtype=int)) * (Decimal(root) / 2 ** ROOT_BITS), least)
            vector = cleaned(decimals(np.random.default_rng(rank).integers(1, 1000, len(scatter)).astype(object)))
            for _ in range(3):
                vector = cleaned(solve(vector))
            found.append(vector)
    return np.array(found, dtype=np.float64).reshape(len(found), len(scatter))


def fit_whitening(fit: DataFrame, size: int, count: int) -> Whitening:
    """The ``count`` largest components of grid vectors with ``size`` dimensions; fewer if the others have no variance."""
    n, sums, scatter = scatter_sums(fit, size)
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(n, sums, np.zeros((0, size)), [], [])
    polynomial = characteristic_polynomial(fit.sparkSession, scatter)
    rank = max(k for k, c in enumerate(polynomial) if c)
    roots = largest_roots(polynomial, min(count, rank))
    return Whitening(n, sums, directions(scatter, roots), [root / 2 ** ROOT_BITS for root in roots],
                     [root / (trace << ROOT_BITS) for root in roots])


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of grid vectors.

    ``deviation`` is the exact squared distance from the mean times the square of
    the number of fitted vectors, null beyond 38 digits; ``whitened`` has one value per component.
    """
    size = len(model.sums)
    scales = np.sqrt(np.array(model.scatters))[:, None]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, object)
        for batch in batches:
            x = _matrix(batch["x"], size)
            largest = model.n * int(np.abs(x.astype(np.float64)).max(initial=0)) + max(map(abs, model.sums))
            whole = np.int64 if size * largest ** 2 < 2 ** 62 else object
            centred = model.n * x.astype(whole) - sums.astype(whole)
            deviations = [Decimal(v) if v < 10 ** 38 else None for v in (centred * centred).sum(axis=1).tolist()]
            values = centred.astype(np.float64) @ (model.directions / scales).T
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(deviations, pa.decimal128(38, 0)), pa.array(list(values), pa.list_(pa.float64()))],
                                             ["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    values = whitened(fit.withColumn("vec_id", F.lit(0)), model)
    pairs = list(combinations_with_replacement(range(len(model.scatters)), 2))
    means = [F.avg(F.col("whitened")[k]) for k in range(len(model.scatters))]
    row = values.agg(*means, *[F.avg(F.col("whitened")[i] * F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(product - row[i] * row[j] - (i == j)) for (i, j), product in zip(pairs, row[len(means):]))


def whiten(embeddings: DataFrame, count: int = 4) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.
    The components are fitted on each distinct grid vector once, so repeated
    vectors don't pull them; repeated rows still get their own results. Vectors
    that are null, hold null or non-finite entries, or are shorter than the
    longest ones are left out. Components without variance don't exist, so fewer
    than ``count`` may come back, and no rows at all if all vectors are equal.
    """
    vectors = grid_vectors(embeddings)
    distinct = saved(vectors.select("x").distinct(), "grid-vectors")
    size = distinct.agg(F.max(F.size("x"))).first()[0] or 0
    fit = distinct.where(F.size("x") == size)
    model = fit_whitening(fit, size, count) if size else Whitening(0, [], np.zeros((0, 0)), [], [])
    error = identity_error(fit, model) if model.scatters else 0.0
    rows = whitened(vectors.where((F.size("x") == size) & F.lit(bool(model.scatters))), model)
    explained = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four largest whitened components of every stored embedding."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
