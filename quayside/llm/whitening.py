"""Whitening vectors by the components of their covariance.

Components are found by spectral divide and conquer. The polar factor of the
covariance, shifted by the mean of its eigenvalues, is 1 on the directions of the
larger eigenvalues and -1 on the others, so it gives a projector on either part.
The matrix is rewritten in a basis of the two subspaces and each one is split again,
until single directions are left. The polar factor comes from the QDWH iteration,
which needs only QR decompositions and products.

Sums and covariance are gathered task by task; the driver only handles matrices
as wide as one vector. Entries are fixed-point numbers, so sums are exact and do not
depend on how rows are spread over tasks.

Defined results: vectors that are null, hold null or non-finite entries, or differ
in length from most others are left out. Directions without variance are no
components, so there may be fewer than asked for, or none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import map_batches
from quayside.session import materialize, ship_package
from quayside.sources.tables import read_table

COMPONENTS = 8
STEPS_PER_UNIT = 1024
OFFSET = 100_000
# Parts of the largest eigenvalue below which a direction has no variance.
NO_VARIANCE = 1e-12
EPSILON = np.finfo(float).eps


@dataclass
class Components:
    """Components (rows, by falling variance) of ``n`` vectors with these sums and total variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by the QDWH iteration."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # A lower bound of the smallest singular value; it only steers the speed.
    low = max(EPSILON, 0.9 / max(1.0, np.linalg.norm(np.linalg.pinv(x))))
    for _ in range(30):
        root = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        a = np.sqrt(1 + root) + np.sqrt(
            8 - 4 * root + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        moved = np.linalg.norm(after - x)
        x, low = after, min(1.0, low * (a + b * low ** 2) / (1 + c * low ** 2))
        if moved < np.cbrt(EPSILON) and 1 - low < 1e-8:
            break
    return x


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases (columns) of the subspaces of larger and of smaller eigenvalues.

    None if the eigenvalues are equal as far as can be told.
    """
    size, scale = len(matrix), np.linalg.norm(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size))
    if spread <= 4 * size * EPSILON * scale:
        return None
    random = np.random.default_rng(size)
    best, least = None, np.inf
    # The mean has eigenvalues on both sides. It is moved a little if it hits one of them.
    for shift in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        sign = polar_factor(matrix - (mean + shift * spread / np.sqrt(size)) * np.eye(size))
        rank = round((np.trace(sign) + size) / 2)
        if not 0 < rank < size:
            continue
        projected = (sign + np.eye(size)) / 2 @ random.normal(size=(size, rank))
        basis = np.linalg.qr((sign + np.eye(size)) @ np.linalg.qr(projected)[0], mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(upper.T @ matrix @ lower)
        if left < least:
            best, least = (upper, lower), left
        if left <= 8 * size * EPSILON * scale:
            break
    return best


def largest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit vectors (rows)."""
    halves = _halves(matrix) if len(matrix) > 1 else None
    if halves is None:
        return np.diag(matrix)[:count], np.eye(len(matrix))[:count]
    values, vectors = [], []
    for basis in halves:
        if count > 0:
            part = basis.T @ matrix @ basis
            found, inside = largest_components((part + part.T) / 2, count)
            values.append(found)
            vectors.append(inside @ basis.T)
            count -= len(found)
    values, vectors = np.concatenate(values), np.concatenate(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    rows = batch.column("vector")
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _added_up(vectors: DataFrame, gather: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the arrays that ``gather`` makes of a block of them."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = gather(_matrix(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                              pa.array(total)], ["at", "part"])

    parts = vectors.select("vector").mapInArrow(step, f"at int, part {kind}")
    rows = parts.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").toArrow()
    return rows.column("total").to_numpy()


def fit_components(vectors: DataFrame, count: int = COMPONENTS) -> Components:
    """Find the components with the largest variance of ``vectors`` (vector: arrays of longs)."""
    ship_package(vectors.sparkSession)
    n = vectors.count()
    if not n:
        return Components(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = _added_up(vectors, lambda rows: rows.sum(axis=0), "long")
    mean = sums / n

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    covariance = _added_up(vectors, products, "double").reshape(len(sums), -1) / n
    variances, directions = largest_components(covariance, count)
    varies = variances > max(NO_VARIANCE * variances[:1].sum(), 0)
    return Components(n, sums, variances[varies], directions[varies], float(np.trace(covariance)))


def whiten(vectors: DataFrame, found: Components) -> DataFrame:
    """``vectors`` (vec_id, vector) with their coordinates along the components in ``whitened``.

    Over the rows that the components were fitted on, coordinates have variance 1 and no covariance.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(
        (found.sums / max(found.n, 1), found.directions.T / np.sqrt(found.variances)))

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, to_components = shared.value
        for batch in batches:
            if batch.num_rows:
                whitened = pa.array(list((_matrix(batch) - mean) @ to_components), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").cast(pa.int64()), batch.column("vector"), whitened],
                    ["vec_id", "vector", "whitened"])

    return map_batches(vectors.select("vec_id", "vector"), step,
                       "vec_id long, vector array<long>, whitened array<double>", "whitened", rows=10_000)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` is from the identity matrix, at most in any entry."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    value = F.col("whitened")
    row = whitened.agg(*(F.covar_pop(value[i], value[j]) for i, j in pairs)).first() if pairs else []
    return max((abs(found - (i == j)) for found, (i, j) in zip(row, pairs)), default=0.0)


def fixed_point(embeddings: DataFrame) -> DataFrame:
    """Usable rows of ``embeddings`` (vec_id, embedding) in fixed-point numbers: vec_id and vector."""
    def usable(entry: Column) -> Column:
        return entry.isNotNull() & (F.abs(entry) < F.lit(float("inf")))  # NaN is above infinity

    rows = embeddings.filter(F.col("embedding").isNotNull() & F.forall("embedding", usable)).select(
        "vec_id", F.transform("embedding", lambda entry: (
            F.floor(entry.cast("double") * STEPS_PER_UNIT) + OFFSET).cast("long")).alias("vector"))
    rows = materialize(rows.filter("size(vector) > 0"), "fixed-point-vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    return rows.filter(F.size("vector") == (sizes.first() or [0])[0])


def deviation(vector: str, found: Components) -> Column:
    """Squared distance from the mean, times the squared number of vectors; null beyond 64 bits."""
    apart = F.zip_with(vector, F.lit(found.sums.tolist() or [0]).cast("array<long>"),
                       lambda entry, total: F.try_subtract(F.try_multiply(entry, F.lit(found.n)), total))
    return F.aggregate(apart, F.lit(0).cast("long"),
                       lambda total, entry: F.try_add(total, F.try_multiply(entry, entry)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of all embeddings of a folder of tables along their strongest components."""
    vectors = fixed_point(read_table(spark, folder, "embeddings"))
    found = fit_components(vectors)
    whitened = whiten(vectors, found)
    error = identity_error(whitened, len(found.variances))
    explained = F.lit((found.variances / (found.total or 1)).tolist() or [0.0])
    return (whitened.select("vec_id", deviation("vector", found).alias("deviation"),
                            F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("at")].alias("explained"),
                    F.lit(error).alias("identity_error")))
