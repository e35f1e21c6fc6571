"""Whiten embeddings along exact principal components.

Entries are read on a grid, as whole numbers, so the sums and products that
Spark adds up over all vectors are exact, and so is their scatter matrix.

1. The scatter's characteristic polynomial is computed modulo many primes, in
   parallel, by reduction to Hessenberg form.  The Chinese remainder theorem
   turns the remainders into the polynomial's whole-number coefficients.
2. All its roots are real, so the sign changes of its coefficients, moved to a
   point, count the roots above that point.  Bisection isolates the largest
   roots; equal ones stay together.
3. Inverse iteration in the null space of scatter minus root gives each root's
   component.  Roots and components have far more digits than a double keeps.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import comb, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Binary digits of a root relative to the largest; closer roots count as equal.
ROOT_BITS = 160
SOLVE_BITS = 512


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector is not null and all its entries are finite numbers."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def entries(batch: pa.RecordBatch, name: str = "embedding") -> np.ndarray:
    """The vectors of a batch, which all have the same length, as rows of doubles."""
    values = batch.column(name).flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(batch.num_rows, -1)


def added_up(vectors: DataFrame, terms: Callable[[pa.RecordBatch], np.ndarray], kind: str = "decimal(38,0)") -> list:
    """The sums over all batches of a list of numbers, whose length is the same for each batch.

    Each partition adds up its own batches first."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0)) if kind.startswith("decimal") else pa.array(total, pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), values], ["place", "value"])

    sums = vectors.mapInArrow(rows, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return [value for _, value in sorted((row["place"], row["value"]) for row in sums)]


def products(rows: np.ndarray) -> np.ndarray:
    """The exact sum of each row's products with itself, for rows of whole numbers.

    Doubles hold the sums of as many rows as fit 53 bits; larger entries are multiplied as Python numbers."""
    step = (1 << 53) // (int(np.abs(rows).max(initial=0)) ** 2 + 1)
    if not step:
        wide = rows.astype(np.int64).astype(object)
        return wide.T @ wide
    return sum((part.T @ part).astype(np.int64).astype(object) for part in (rows[at : at + step] for at in range(0, len(rows), step)))


# --------------------------------------------------------------------------- the characteristic polynomial


def primes_below(limit: int, number: int) -> list[int]:
    """The ``number`` largest primes below ``limit``."""
    small = np.ones(isqrt(limit) + 1, bool)
    small[:2] = False
    for n in range(2, isqrt(len(small)) + 1):
        small[n * n :: n] &= not small[n]
    found: list[int] = []
    while len(found) < number:
        low = limit - (1 << 16)
        prime = np.ones(1 << 16, bool)
        for p in np.flatnonzero(small):
            prime[-low % p :: p] = False
        found += (low + np.flatnonzero(prime)[::-1]).tolist()
        limit = low
    return found[:number]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The coefficients of det(x - matrix) modulo a prime below 2^31, the constant first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1 :, k])
        if not len(pivots):
            continue
        row = k + 1 + pivots[0]
        h[[k + 1, row]] = h[[row, k + 1]]
        h[:, [k + 1, row]] = h[:, [row, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1]) % prime
        # Columns change the other way round, so the matrix stays similar to the first one.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        below = 1
        for i in range(k, -1, -1):
            leading[k + 1] = (leading[k + 1] - int(h[i, k]) * below % prime * leading[i]) % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients of det(x - matrix), the constant first, for a symmetric matrix of whole numbers without negative roots."""
    size, trace = len(matrix), int(np.trace(matrix))
    # Roots that add up to the trace have their largest products when they are equal.
    largest = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_below(1 << 31, largest.bit_length() // 30 + 2)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, prime) for prime in batch.column("prime").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(found, pa.list_(pa.int64()))], ["prime", "coefficients"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    rows = table.mapInArrow(remainders, "prime long, coefficients array<long>").collect()
    modulus = prod(primes)
    shares = [(modulus // row["prime"]) * pow(modulus // row["prime"], -1, row["prime"]) for row in rows]
    values = [sum(share * row["coefficients"][k] for share, row in zip(shares, rows)) % modulus for k in range(size + 1)]
    return [value - modulus if 2 * value > modulus else value for value in values]


# --------------------------------------------------------------------------- roots and components


def roots_above(polynomial: list[int], point: int, bits: int) -> int:
    """How many roots, counted as often as they repeat, exceed ``point`` / 2^``bits``; all roots must be real."""
    size = len(polynomial) - 1
    moved = [c << (bits * (size - k)) for k, c in enumerate(polynomial)]
    for start in range(size):
        for k in range(size - 1, start - 1, -1):
            moved[k] += point * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], number: int) -> list[tuple[int, int, int]]:
    """(root, bits, times) of the largest positive roots, falling, until ``number`` are found: root / 2^bits occurs ``times`` times."""
    top = abs(polynomial[-2]).bit_length()  # no root exceeds the sum of all
    while top and not roots_above(polynomial, 1 << top - 1, 0):
        top -= 1
    most = max(0, ROOT_BITS - top)
    # Intervals (low, high] in units of 2^-bits, with the number of roots above each end.
    waiting, found = [(0, 1 << top, 0, roots_above(polynomial, 0, 0), 0)], []
    while waiting and sum(times for _, _, times in found) < number:
        low, high, bits, above_low, above_high = waiting.pop()
        times = above_low - above_high
        if not times:
            continue
        if times == 1:
            found.append((*_single_root(polynomial, low, high, bits, most), 1))
        elif high - low == 1 and bits == most:
            found.append((low + high, bits + 1, times))
        else:
            if high - low == 1:
                low, high, bits = 2 * low, 2 * high, bits + 1
            middle = (low + high) // 2
            above = roots_above(polynomial, middle, bits)
            waiting += [(low, middle, bits, above_low, above), (middle, high, bits, above, above_high)]
    return found


def _single_root(polynomial: list[int], low: int, high: int, bits: int, most: int) -> tuple[int, int]:
    """The only root in (low, high], to ``most`` binary digits."""
    low, high = low << most - bits, high << most - bits
    scaled = [c << (most * (len(polynomial) - 1 - k)) for k, c in enumerate(polynomial)]

    def value(point: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * point + c
        return total

    at_high = value(high)
    if not at_high:
        return high, most
    while high - low > 1:
        middle = (low + high) // 2
        at = value(middle)
        if not at:
            return middle, most
        low, high = (low, middle) if (at > 0) == (at_high > 0) else (middle, high)
    return low + high, most + 1


def null_vectors(matrix: np.ndarray, root: int, bits: int, times: int) -> np.ndarray:
    """``times`` unit vectors at right angles that ``matrix`` multiplies by root / 2^bits, as rows."""
    size, one = len(matrix), 1 << SOLVE_BITS
    scale = max(1, int(np.abs(matrix).max()))
    shifted = (matrix.astype(object) << SOLVE_BITS) - np.diag([(root << SOLVE_BITS) >> bits] * size).astype(object)
    lower = shifted // scale
    order = list(range(size))
    for k in range(size):
        row = max(range(k, size), key=lambda i: abs(lower[i, k]))
        if row != k:
            lower[[k, row]] = lower[[row, k]]
            order[k], order[row] = order[row], order[k]
        lower[k, k] = lower[k, k] or 1
        factors = (lower[k + 1 :, k] << SOLVE_BITS) // lower[k, k]
        lower[k + 1 :, k + 1 :] -= (factors[:, None] * lower[k, k + 1 :]) >> SOLVE_BITS
        lower[k + 1 :, k] = factors
    draw = np.random.default_rng(1)
    basis: list[np.ndarray] = []
    for _ in range(times):
        vector = np.array([int(v) << SOLVE_BITS - 30 for v in draw.integers(-(1 << 30), 1 << 30, size)], object)
        for _ in range(3):
            vector = vector[order]
            for k in range(size):
                vector[k + 1 :] -= (lower[k + 1 :, k] * vector[k]) >> SOLVE_BITS
            for k in range(size - 1, -1, -1):
                vector[k] = ((vector[k] - ((lower[k, k + 1 :] @ vector[k + 1 :]) >> SOLVE_BITS if k < size - 1 else 0)) << SOLVE_BITS) // lower[k, k]
            for other in basis:
                vector = vector - ((other * ((other @ vector) >> SOLVE_BITS)) >> SOLVE_BITS)
            vector = (vector << SOLVE_BITS) // isqrt(int(vector @ vector))
        basis.append(vector)
    return np.array([[int(v) / one for v in vector] for vector in basis])


@dataclass
class Components:
    """vectors: component, entry.  roots: of the scatter.  explained: each root's share of all of them."""

    vectors: np.ndarray
    roots: np.ndarray
    explained: np.ndarray


def principal_components(spark: SparkSession, scatter: np.ndarray, number: int) -> Components:
    """The components of the largest positive roots of a scatter matrix of whole numbers."""
    size, trace = len(scatter), int(np.trace(scatter)) if len(scatter) else 0
    if not trace:
        return Components(np.zeros((0, size)), np.zeros(0), np.zeros(0))
    found = largest_roots(characteristic_polynomial(spark, scatter), number)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.column("id").to_pylist():
                solved = null_vectors(scatter, *found[place]).tolist()
                yield pa.RecordBatch.from_pydict({"place": pa.array([place] * len(solved), pa.int64()), "vector": pa.array(solved, pa.list_(pa.float64()))})

    rows = spark.range(0, len(found), 1, len(found)).mapInArrow(solve, "place long, vector array<double>").collect()
    vectors = np.array([row["vector"] for row in sorted(rows, key=lambda row: row["place"])])[:number]
    roots = [(root, bits) for root, bits, times in found for _ in range(times)][:number]
    return Components(vectors, np.array([root / (1 << bits) for root, bits in roots]), np.array([root / (trace << bits) for root, bits in roots]))


# --------------------------------------------------------------------------- whitening


def whiten(vectors: DataFrame, components: int = 32, grid: int = 64, offset: int = 0) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for every usable row of ``vectors``.

    An entry c is read as the whole number x = floor(grid * c) + offset.  ``n`` is
    the number of vectors and ``deviation`` the sum of (n * x - S)^2 over a vector's
    entries, S being the sum of an entry over all vectors.  ``whitened`` holds the
    centred vector's projection on each component, divided by the deviation along
    it, and ``explained`` the components' shares of the variance, from the largest
    on.  ``identity_error`` is the largest entry, without sign, of the whitened
    vectors' covariance minus the identity.

    Rows whose vector is null or holds null or non-finite entries are left out, and
    so are vectors of another length than most.  Repeated rows, null ids and ids
    that repeat count like others; further columns are ignored.  There are fewer
    components if the vectors vary in fewer directions, and none if all are equal.
    Sums are exact for entries up to 10^12 / grid.
    """
    spark = vectors.sparkSession
    clean = vectors.where(usable()).select("vec_id", "embedding")
    lengths = clean.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = (lengths["size"], lengths["count"]) if lengths else (0, 0)
    clean = clean.where(F.size("embedding") == size)

    def whole(batch: pa.RecordBatch) -> np.ndarray:
        return np.floor(grid * entries(batch)) + offset

    sums = added_up(clean, lambda batch: whole(batch).astype(np.int64).astype(object).sum(axis=0))
    sums = np.array([int(value) for value in sums], object)
    # Centred on the whole number next to the mean, so that products stay small; what is left of the mean is taken off exactly.
    middle = sums // n if n else sums
    rest = sums - n * middle
    near = middle.astype(np.float64)
    square = added_up(clean, lambda batch: products(whole(batch) - near).ravel())
    scatter = n * np.array([int(value) for value in square], object).reshape(size, size) - np.outer(rest, rest)
    found = principal_components(spark, scatter, components)
    # A root of the scatter is n^2 times the variance along its component.
    project = (found.vectors * (n / np.sqrt(found.roots))[:, None]).T
    shift = np.array([int(value) / n for value in rest])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = whole(batch) - near
                exact = n * centred.astype(np.int64).astype(object) - rest
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([Decimal(int(v)) for v in (exact * exact).sum(axis=1)], pa.decimal128(38, 0)), pa.array(list((centred - shift) @ project), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"],
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    whitened = stored(clean.mapInArrow(rows, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"), "whitened")
    error = identity_error(whitened, n, len(found.roots)) if len(found.roots) else None
    return whitened.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(found.explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    mean = np.array(added_up(whitened, lambda batch: entries(batch, "whitened").sum(axis=0), "double")) / n

    def square(batch: pa.RecordBatch) -> np.ndarray:
        centred = entries(batch, "whitened") - mean
        return (centred.T @ centred).ravel()

    covariance = np.array(added_up(whitened, square, "double")).reshape(components, components) / n
    return float(np.abs(covariance - np.eye(components)).max())
