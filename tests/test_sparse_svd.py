"""Singular values of sparse matrices against dense decompositions."""

import numpy as np
import pytest

from quayside.operators import lsa
from quayside.operators.sparse_svd import largest_singular
from quayside.plans import semantic

ROWS = "term_ids array<int>, weights array<double>"


@pytest.mark.parametrize("documents, terms, k", [(300, 50_000, 12), (60, 90, 50), (5, 30, 8), (40, 3, 5)])
def test_values_and_vectors_equal_a_dense_decomposition(spark, documents, terms, k):
    chance = np.random.default_rng(terms)
    dense, rows = np.zeros((documents, terms)), []
    for at in range(documents):  # frequent terms have small ids
        held = np.unique((terms * chance.random(40) ** 3).astype(int)) if at % 9 else np.zeros(0, int)
        dense[at, held] = chance.random(len(held)) + 0.1
        rows.append((held.tolist(), dense[at, held].tolist()))
    found, vectors = largest_singular(spark.createDataFrame(rows, ROWS), terms, k)
    exact = np.linalg.svd(dense, compute_uv=False)[:k]
    exact = exact[exact > 1e-7 * exact[0]]
    np.testing.assert_allclose(found, exact, rtol=1e-6)
    np.testing.assert_allclose(np.linalg.norm(dense @ vectors, axis=0), exact, rtol=1e-6)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(exact)), atol=1e-9)


def test_matrices_without_entries_have_no_singular_values(spark):
    for rows in ([], [([], [])]):
        assert len(largest_singular(spark.createDataFrame(rows, ROWS), 20, 5)[0]) == 0


def test_both_ways_to_the_review_model_agree(spark, sf_small, tmp_path):
    model = semantic.fit_model(spark, sf_small)
    positions, vocab, doc_ids = semantic._matrix_parts(spark, sf_small, semantic.DEFAULT_AFTER, 200)
    matrix = semantic.X.tfidf(positions, doc_ids, vocab)
    other = lsa.fit(spark, vocab, matrix, doc_ids, location=str(tmp_path), max_dense_terms=0)
    np.testing.assert_allclose(other.s, model.s, rtol=1e-6)
