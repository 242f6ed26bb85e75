"""Singular value decomposition of a sparse matrix with many columns.

The strongest right singular vectors of a document × term matrix A span a subspace that
repeated products with AᵀA bring out of a random start. Every step is one pass over the
documents: a task multiplies its sparse rows with a thin block of vectors and back. All
blocks of a search are kept, so few passes are needed, and the vectors are then
chosen within their common span. Memory grows with the number of terms times that of
vectors, never with its square, and not with the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import ship_package

EXTRA_VECTORS = 10
# Blocks kept before the search starts again from the best vectors so far.
KEPT_BLOCKS = 6
MAX_PASSES = 60
# Largest error of an eigenvalue of AᵀA, as part of it.
TOLERANCE = 1e-7
# Squares of smaller singular values, as parts of the largest, are lost in rounding.
RELATIVE_CUTOFF = 1e-7
ROWS_TOGETHER = 1000


def sparse_times(batch: pa.RecordBatch, factor: np.ndarray) -> np.ndarray:
    """The rows of a batch (term_ids and weights, lists of one length) times ``factor``."""
    terms, weights, row = _entries(batch)
    product = np.zeros((batch.num_rows, factor.shape[1]))
    if len(terms):
        first = np.flatnonzero(np.diff(row, prepend=-1))
        product[row[first]] = np.add.reduceat(factor[terms] * weights[:, None], first, axis=0)
    return product


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = batch.column("term_ids"), batch.column("weights")
    lengths = terms.value_lengths().to_numpy()
    return (terms.flatten().to_numpy(), weights.flatten().to_numpy(),
            np.repeat(np.arange(batch.num_rows), lengths))


def _there_and_back(shared):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        total = np.zeros_like(block)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(start, ROWS_TOGETHER)
                terms, weights, row = _entries(part)
                if not len(terms):
                    continue
                order = np.argsort(terms, kind="stable")
                first = np.flatnonzero(np.diff(terms[order], prepend=-1))
                spread = sparse_times(part, block)[row[order]] * weights[order, None]
                total[terms[order][first]] += np.add.reduceat(spread, first, axis=0)
        touched = np.flatnonzero(total.any(axis=1)).astype(np.int32)
        if len(touched):
            yield pa.RecordBatch.from_arrays(
                [pa.array(touched), pa.array(list(total[touched]), pa.list_(pa.float64()))], ["term_id", "part"])
    return step


def _gram_times(rows: DataFrame, block: np.ndarray) -> np.ndarray:
    """AᵀA times ``block``."""
    shared = rows.sparkSession.sparkContext.broadcast(block)
    part = F.col("part")
    sums = (rows.select("term_ids", "weights").mapInArrow(_there_and_back(shared), "term_id int, part array<double>")
            .groupBy("term_id").agg(F.array(*(F.sum(part[i]) for i in range(block.shape[1]))).alias("total"))
            .toArrow().combine_chunks())
    shared.unpersist()
    product = np.zeros_like(block)
    if sums.num_rows:
        totals = sums.column("total").combine_chunks().flatten().to_numpy()
        product[sums.column("term_id").to_numpy()] = totals.reshape(-1, block.shape[1])
    return product


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the span of ``basis``."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        scale = np.linalg.norm(block, axis=0)
        block = block[:, scale > 0] / scale[scale > 0]
        if not block.shape[1]:
            return block
        vectors, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = vectors[:, sizes > 1e-10]
    return block[:, :len(basis) - basis.shape[1]]


def largest_singular(rows: DataFrame, n_terms: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest singular values, falling, and the term vectors (columns) that belong to them.

    ``rows`` is a written table with a row for each document: term_ids and weights. Values
    below 1e-7 of the largest are left out.
    """
    ship_package(rows.sparkSession)
    wanted = min(k, n_terms)
    width = min(k + EXTRA_VECTORS, n_terms)
    block = np.linalg.qr(np.random.default_rng(11).normal(size=(n_terms, width)))[0]
    basis, images = np.zeros((n_terms, 0)), np.zeros((n_terms, 0))
    values, vectors = np.zeros(0), basis
    for _ in range(MAX_PASSES):
        basis = np.hstack([basis, block])
        images = np.hstack([images, _gram_times(rows, block)])
        inside = basis.T @ images
        values, turned = np.linalg.eigh((inside + inside.T) / 2)
        values, turned = values[::-1][:width], turned[:, ::-1][:, :width]
        vectors, products = basis @ turned, images @ turned
        apart = np.linalg.norm(products - vectors * values, axis=0)[:wanted]
        enough = np.maximum(values[:wanted], values[0] * RELATIVE_CUTOFF ** 2) * TOLERANCE
        if (apart <= np.maximum(enough, values[0] * 1e-15 * n_terms ** 0.5)).all():
            break
        step = images[:, -block.shape[1]:]
        if basis.shape[1] >= KEPT_BLOCKS * width:
            basis, images, step = vectors, products, products
        block = _new_directions(step, basis)
        if not block.shape[1]:
            break
    values = np.sqrt(np.maximum(values[:wanted], 0))
    kept = int((values > RELATIVE_CUTOFF * values[:1].sum()).sum())
    return values[:kept], vectors[:, :kept]
