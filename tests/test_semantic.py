import os

import numpy as np
import pytest

from quayside.operators import lsa as L
from quayside.operators import text as X
from quayside.plans import semantic as P
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (P.review_terms, P.REVIEW_TERMS_SQL),
    (P.multi_term_documents, P.MULTI_TERM_DOCUMENTS_SQL),
    (P.review_vocabulary, P.REVIEW_VOCABULARY_SQL),
    (P.tfidf_matrix, P.TFIDF_MATRIX_SQL),
    (P.query_vectors, P.QUERY_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), sql)


def _toy(spark):
    docs = spark.createDataFrame([("d1", "good good food"), ("d2", "slow food")],
                                 "review_id string, text string")
    stop = spark.createDataFrame([("the",)], "word string")
    pos = X.term_positions(docs, stop, None)
    mdocs = X.multi_term(pos)
    vocab = X.vocabulary(pos, mdocs, 200)
    ids = X.matrix_documents(mdocs)
    return pos, vocab, ids, X.tfidf(pos, ids, vocab)


def test_tfidf_weights(spark):
    _pos, _vocab, _ids, matrix = _toy(spark)
    w = {(r["review_id"], r["term"]): r["weight"] for r in matrix.collect()}
    assert w[("d1", "food")] == pytest.approx(0.0)
    assert w[("d1", "good")] == pytest.approx(2 * np.log(1.5))
    assert w[("d2", "slow")] == pytest.approx(np.log(1.5))


def test_terms_drop_short_and_stop_words(spark):
    docs = spark.createDataFrame([("a", "The food is OK 123"), ("b", None)],
                                 "review_id string, text string")
    stop = spark.createDataFrame([(" The",)], "word string")
    pos = X.term_positions(docs, stop, None)
    lists = {r["review_id"]: r["terms"] for r in X.term_lists(docs, pos).collect()}
    assert lists == {"a": ["food"], "b": []}
    assert X.multi_term(pos).count() == 0


def test_svd_and_search_match_numpy(spark, tmp_path):
    _pos, vocab, ids, matrix = _toy(spark)
    model = L.fit(spark, vocab, matrix, ids, 2, str(tmp_path / "m"))
    dense = np.zeros((2, 3))
    terms = {r["term"]: r["term_id"] for r in vocab.collect()}
    for r in matrix.collect():
        dense[r["doc_id"], r["term_id"]] = r["weight"]
    want = np.linalg.svd(dense, compute_uv=False)
    want = want[want > 1e-9 * want[0]]
    got = [r["singular_value"] for r in model.singular_values.orderBy("concept").collect()]
    assert got == pytest.approx(list(want), rel=1e-6)
    weights = spark.createDataFrame([("q", "good", float(np.log(1.5)))],
                                    "query_id string, term string, weight double")
    hits = L.search(model, weights, 10).orderBy("rank").collect()
    q = np.zeros(3)
    q[terms["good"]] = np.log(1.5)
    scores = dense @ q
    assert hits[0]["review_id"] == "d1"
    assert hits[0]["score"] == pytest.approx(scores[0])
    assert hits[0]["score"] == pytest.approx(2 * np.log(1.5) ** 2)
    assert hits[1]["score"] == pytest.approx(0.0, abs=1e-12)


def test_very_small_singular_values_are_exact(spark):
    true = np.array([1, 1e-7, 1e-8, 1e-10])
    random = np.random.default_rng(5)
    left, right = (np.linalg.qr(random.normal(size=(n, 4)))[0] for n in (60, 4))
    matrix = left * true @ right.T
    rows = spark.createDataFrame([([0, 1, 2, 3], row.tolist()) for row in matrix] + [([], [])],
                                 "term_ids array<int>, weights array<double>").repartition(5)
    s, v = L.decompose(L.triangular_factor(rows, 4))
    assert s == pytest.approx(true[:3], rel=1e-6)  # the last lies below the cutoff
    assert np.abs(v.T @ right[:, :3]) == pytest.approx(np.eye(3), abs=1e-6)
    assert len(L.decompose(L.triangular_factor(rows.limit(0), 4))[0]) == 0


def test_lsa_matches_numpy_on_review_matrix(spark, sf_mid):
    model = P.fit_model(spark, sf_mid)
    matrix = P.tfidf_matrix(spark, sf_mid).collect()
    n_docs = P.multi_term_documents(spark, sf_mid).count()
    n_terms = model.vocab.count()
    dense = np.zeros((n_docs, n_terms))
    ids = {}
    for r in matrix:
        dense[r["doc_id"], r["term_id"]] = r["weight"]
        ids[r["doc_id"]] = r["review_id"]
    u, s, vt = np.linalg.svd(dense, full_matrices=False)
    got = [r["singular_value"] for r in model.singular_values.orderBy("concept").collect()]
    assert len(got) == min(50, int((s > 1e-9 * s[0]).sum()))
    assert np.allclose(got, s[:len(got)], rtol=1e-6)
    # Document scores for a query equal the brute-force (A V)(V^T q).
    weights = P.query_vectors(spark, sf_mid).collect()
    q = np.zeros(n_terms)
    term_ids = {r["term"]: r["term_id"] for r in model.vocab.collect()}
    for r in weights:
        q[term_ids[r["term"]]] = r["weight"]
    v = model.v
    scores = dense @ v @ (v.T @ q)
    hits = P.lsa_search(spark, sf_mid).orderBy("rank").collect()
    order = sorted(range(n_docs), key=lambda i: (-scores[i], ids.get(i, "")))
    top = [i for i in order if i in ids][:len(hits)]
    assert [h["score"] for h in hits] == pytest.approx([scores[i] for i in top], rel=1e-6, abs=1e-9)


def test_concept_terms_are_top_signed_weights(spark, sf_mid):
    model = P.fit_model(spark, sf_mid)
    rows = P.concept_terms(spark, sf_mid).collect()
    vocab = {r["term_id"]: r["term"] for r in model.vocab.collect()}
    for c in range(min(10, model.v.shape[1])):
        col = model.v[:, c]
        want = sorted(range(len(col)), key=lambda t: (-col[t], vocab[t]))[:10]
        got = [r["term"] for r in sorted((r for r in rows if r["concept"] == c), key=lambda r: r["rank"])]
        assert got == [vocab[t] for t in want]
        lead = np.argmax(np.abs(col))
        assert col[lead] > 0


def test_document_concepts_unit_rows(spark, sf_mid):
    from pyspark.sql import functions as F
    rows = P.document_concepts(spark, sf_mid)
    norms = rows.groupBy("review_id").agg(F.sum(F.col("unit_value") ** 2).alias("n2"),
                                          F.sum(F.col("value") ** 2).alias("v2")).collect()
    assert norms
    for r in norms:
        assert (r["v2"] == 0 and r["n2"] == 0) or abs(r["n2"] - 1.0) < 1e-9
    k = P.fit_model(spark, sf_mid).v.shape[1]
    assert rows.count() == P.multi_term_documents(spark, sf_mid).count() * k
