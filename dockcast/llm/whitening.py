"""Whitening of embedding vectors by an exact eigendecomposition of their scatter.

Vectors become integers, so the scatter of a table is an exact integer matrix however
many rows it has. Its characteristic polynomial is computed modulo primes and put
together, its roots are found to any precision wanted, and each component solves the
matching null space. Only sums over the table, as many as pairs of dimensions, leave
the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import in_small_batches, materialize

STEPS = 64  # steps that an entry of 1 is cut into
ORIGIN = 1_000_000  # integer that an entry of 0 becomes
LARGEST = 2.0**40  # entries of this size or more count as non-finite
PRECISION = 160  # bits to which roots are separated
FRACTION = 2 * PRECISION + 64  # binary places of the elimination


def integer_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, x): whole vectors as integers; those that are null or hold null or non-finite entries are left out."""
    sound = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    step = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)
    return table.select("vec_id", "embedding").where("embedding is not null").where(sound).select("vec_id", step.alias("x"))


def exact_products(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` of integers without rounding, as Python integers."""
    top = int(np.abs(y).max(initial=1))
    rows = 2**53 // (top * top)
    if rows < 64:
        whole = y.astype(object)
        return whole.T @ whole
    total = np.zeros((y.shape[1], y.shape[1]), object)
    for i in range(0, len(y), rows):
        part = y[i : i + rows].astype(np.float64)  # every partial sum is below 2**53
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def stacked(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The integer vectors of a batch, less ``ORIGIN``, one per row."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width) - ORIGIN


def products(vectors: DataFrame, width: int) -> np.ndarray:
    """Sums over all vectors of the products of two dimensions; the last row and column hold their sums and count."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            y = stacked(batch, width)
            total += exact_products(np.c_[y, np.ones(len(y), np.int64)])
        i, j = np.triu_indices(width + 1)
        columns = [pa.array(i), pa.array(j), pa.array(total[i, j].tolist(), pa.decimal128(38))]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "total"])

    sums = in_small_batches(vectors).select("x").mapInArrow(partial, "i bigint, j bigint, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    out = np.zeros((width + 1, width + 1), object)
    for i, j, total in sums.collect():
        out[i, j] = out[j, i] = int(total)
    return out


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that settle every number below 2**32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return n in (2, 7, 61) or all(
        pow(base, odd, n) in (1, n - 1) or any(pow(base, odd << k, n) == n - 1 for k in range(1, twos)) for base in (2, 7, 61)
    )


def primes_for(bits: float) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    out, n = [], 2**31 - 1
    while bits >= 0:
        if is_prime(n):
            out.append(n)
            bits -= math.log2(n)
        n -= 2
    return out


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(tI - matrix) modulo the prime ``p`` < 2**31, constant first.

    Similarity steps bring the matrix to Hessenberg form, whose leading minors give
    the polynomial one degree at a time.
    """
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        at = k + 1 + below[0]
        h[[k + 1, at]] = h[[at, k + 1]]
        h[:, [k + 1, at]] = h[:, [at, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), np.int64)
    minors[0, 0] = 1
    for k in range(d):
        weight, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weight[i] = int(h[i, k]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else chain
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - (weight[:, None] * minors[: k + 1] % p).sum(axis=0)) % p
    return minors[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(tI - matrix), constant first, for a positive semidefinite integer matrix.

    Each prime is worked on by itself, spread over the cluster; no coefficient exceeds
    the value it has if all roots are equal, which bounds how many primes are needed.
    """
    d = len(matrix)
    primes = primes_for(2 + d * math.log2(2 + sum(matrix.diagonal()) // d))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p).tolist() for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], names=["p", "coefficients"])

    table = spark.createDataFrame(pa.table({"p": primes})).repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    modulus, out = math.prod(primes), [0] * (d + 1)
    for p, coefficients in table.mapInArrow(residues, "p bigint, coefficients array<bigint>").collect():
        share = modulus // p * pow(modulus // p, -1, p)
        out = [c + share * r for c, r in zip(out, coefficients)]
    return [c - modulus if c > modulus // 2 else c for c in (c % modulus for c in out)]


def roots_above(polynomial: Sequence[int], a: int, places: int) -> int:
    """How many roots exceed a / 2**places, repeated ones counted as often.

    A polynomial with real roots only has as many positive ones as its coefficients
    change sign (Descartes), so shift it by the bound and count.
    """
    d = len(polynomial) - 1
    shifted = [c << places * (d - i) for i, c in enumerate(polynomial)]
    for i in range(d):
        for k in range(d - 1, i - 1, -1):
            shifted[k] += a * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def isolated_root(polynomial: Sequence[int], number: int, precision: int = PRECISION) -> tuple[Fraction, int, int]:
    """The ``number``-th largest root, positive, to ``precision`` bits: value, and the first and last number that share it."""
    d = len(polynomial) - 1
    a, width, places = 0, 1 << max(-polynomial[d - 1], 1).bit_length(), 0  # no root exceeds their sum
    above, beyond = roots_above(polynomial, 0, 0), 0
    while a == 0 or a.bit_length() - width.bit_length() < precision:
        if width == 1:
            a, width, places = 2 * a, 2, places + 1
        width //= 2
        middle = a + width
        if above - beyond > 1:
            n = roots_above(polynomial, middle, places)
        else:  # a single root is left: the sign at the middle tells its side
            value, unit = 0, 0
            for c in reversed(polynomial):
                value, unit = value * middle + (c << unit), unit + places
            n = beyond if value == 0 or (value < 0) == (beyond % 2 == 1) else above
        if n >= number:
            a, above = middle, n
        else:
            beyond = n
    return Fraction(2 * a + width, 2 << places), beyond + 1, above


def null_vectors(matrix: np.ndarray, root: Fraction, number: int) -> np.ndarray:
    """``number`` orthonormal columns that ``matrix`` scales by ``root``, by inverse iteration.

    Works in integers with ``FRACTION`` binary places, so close roots cost no accuracy.
    """
    d = len(matrix)
    one = 1 << FRACTION
    scale = int(sum(matrix.diagonal())).bit_length()  # entries become at most one
    a = np.array([[(int(x) << FRACTION) >> scale for x in row] for row in matrix], object)
    a[np.diag_indices(d)] -= int(root * one) >> scale
    b = np.random.default_rng(0).integers(-1000, 1000, (d, number)).astype(object) << FRACTION
    factors, order = np.zeros((d, d), object), np.arange(d)
    for k in range(d):
        at = k + int(np.argmax(np.abs(a[k:, k])))
        for x in (a, factors, order):
            x[[k, at]] = x[[at, k]]
        a[k, k] = a[k, k] or 1
        factors[k + 1 :, k] = (a[k + 1 :, k] << FRACTION) // a[k, k]
        a[k + 1 :, k:] -= (factors[k + 1 :, k, None] * a[k, None, k:]) >> FRACTION
    for _ in range(3):
        b = b[order]
        for k in range(d):
            b[k + 1 :] -= (factors[k + 1 :, k, None] * b[k]) >> FRACTION
        for k in range(d - 1, -1, -1):
            b[k] = (b[k] << FRACTION) // a[k, k]
            b[:k] -= (a[:k, k, None] * b[k]) >> FRACTION
        for k in range(number):  # orthogonal and of length one again
            for j in range(k):
                b[:, k] -= (sum(b[:, j] * b[:, k]) >> FRACTION) * b[:, j] >> FRACTION
            b[:, k] = (b[:, k] << FRACTION) // max(math.isqrt(sum(b[:, k] * b[:, k])), 1)
    return (b / one).astype(np.float64)


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: eigenvalues of the covariance, falling, and their unit vectors as columns."""

    n: int
    sums: np.ndarray  # of each dimension over the fitted vectors, less ORIGIN
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    @property
    def width(self) -> int:
        return len(self.sums)

    def project(self, y: np.ndarray) -> np.ndarray:
        """Whitened components of integer vectors (less ORIGIN)."""
        mean = np.array([float(Fraction(int(s), self.n)) for s in self.sums])
        return (y - mean) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, y: np.ndarray) -> pa.Array:
        """Exact sums of (n * y - sums)**2; null where one exceeds 64 bits."""
        far = y * float(self.n) - self.sums.astype(np.float64)
        fits = (far**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        wrapped = y * np.int64(self.n) - np.array([int(s) & (1 << 64) - 1 for s in self.sums], np.uint64).view(np.int64)
        return pa.array((wrapped**2).sum(axis=1), mask=~fits)  # overflow wraps, so a result that fits is exact


def fit_whitening(vectors: DataFrame, width: int, components: int = 16) -> Whitening:
    """Fits on a written table of different integer vectors ``x`` of ``width`` entries.

    Components whose eigenvalue is exactly zero can't be whitened and are left out.
    """
    spark = vectors.sparkSession
    sums = products(vectors, width)
    n, first = int(sums[-1, -1]), sums[:-1, -1]
    scatter = sums[:-1, :-1] * n - np.outer(first, first)  # n * n times the covariance
    if not n or not scatter.any():
        return Whitening(n, first, np.zeros(0), np.zeros((width, 0)), 0.0)
    polynomial = characteristic_polynomial(spark, scatter)
    positive = width - next(i for i, c in enumerate(polynomial) if c)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("number").to_pylist():
                value, low, high = isolated_root(polynomial, number)
                vector = null_vectors(scatter, value, high - low + 1)[:, number - low]
                columns = [[number], [float(value / n**2)], [vector.tolist()]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["number", "value", "vector"])

    wanted = min(components, positive)
    numbers = spark.createDataFrame(pa.table({"number": list(range(1, wanted + 1))})).repartition(wanted, "number")
    found = sorted(numbers.mapInArrow(solve, "number bigint, value double, vector array<double>").collect())
    trace = float(Fraction(int(sum(scatter.diagonal())), n**2))
    return Whitening(n, first, np.array([r["value"] for r in found]), np.array([r["vector"] for r in found]).T, trace)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    k = len(fitted.values)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            w = fitted.project(stacked(batch, fitted.width))
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["at", "total"])

    sums = vectors.select("x").mapInArrow(partial, "at bigint, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    covariance = np.zeros(k * k)
    for at, total in sums:
        covariance[at] = total / fitted.n
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max(initial=0.0))


def whiten(table: DataFrame, components: int = 16) -> tuple[DataFrame, Whitening, float]:
    """(vec_id, deviation, whitened) per sound vector, the fitted transform, and its identity error.

    The transform is fitted on each different integer vector once. Vectors of another
    width than most are left out; so are components without any variance. Repeated
    ids and vectors keep their rows. An empty table gives no rows.
    """
    rows = integer_vectors(table)
    distinct = materialize(rows.select("x").distinct(), "whitening")
    widths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(1).collect()
    width = widths[0]["width"] if widths else 0
    fitting = distinct.where(F.size("x") == width)
    fitted = fit_whitening(fitting, width, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = stacked(batch, width)
            whitened = pa.array(list(fitted.project(y)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), fitted.deviations(y), whitened], names=["vec_id", "deviation", "whitened"])

    kind = table.schema["vec_id"].dataType.simpleString()
    out = rows.where(F.size("x") == width).mapInArrow(project, f"vec_id {kind}, deviation bigint, whitened array<double>")
    return out, fitted, identity_error(fitting, fitted)


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """Up to 16 whitened components of every vector of the ``embeddings`` table, one per row."""
    vectors, fitted, error = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    shares: Column = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values]).cast("array<double>")
    return vectors.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
