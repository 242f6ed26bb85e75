"""Semantic search over recent review texts: terms, TF-IDF, LSA, queries.

The fitted model (vocabulary, idf, term vectors, singular values, document
coordinates with their dense ids) is written under the shared checkpoint
folder and reused by later queries of the same session and parameters, until
one of the tables it was fitted on changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import lsa as L
from quayside.operators import text as X
from quayside.plans import inputs
from quayside.session import materialize, new_work_dir
from quayside.sources.tables import table_version, write_table

DEFAULT_AFTER = "2016-07-01"
DEFAULT_QUERIES = [("q1", "good service")]
_TABLES = ("reviews", "stopwords", "lemmas")
_MODELS: dict[tuple, tuple[list, L.LsaModel]] = {}  # with the versions of its tables


def _positions(spark, folder, after):
    docs = X.documents(inputs.reviews(spark, folder), after)
    positions = X.term_positions(docs, inputs.stopwords(spark, folder), inputs.lemmas(spark, folder))
    return docs, positions


def review_terms(spark: SparkSession, folder: str, after: str = DEFAULT_AFTER) -> DataFrame:
    """Each recent review document with its list of terms."""
    docs, positions = _positions(spark, folder, after)
    return X.term_lists(docs, positions)


def multi_term_documents(spark: SparkSession, folder: str, after: str = DEFAULT_AFTER) -> DataFrame:
    terms = review_terms(spark, folder, after)
    return terms.filter(F.size("terms") > 1)


def _matrix_parts(spark, folder, after, size):
    _docs, positions = _positions(spark, folder, after)
    positions = materialize(positions, "terms")  # feeds the document filter, vocabulary, weights
    matrix_docs = X.multi_term(positions)
    vocab = X.vocabulary(positions, matrix_docs, size)
    doc_ids = X.matrix_documents(matrix_docs)
    return positions, vocab, doc_ids


def review_vocabulary(spark: SparkSession, folder: str, after: str = DEFAULT_AFTER,
                      size: int = X.DEFAULT_VOCAB_SIZE) -> DataFrame:
    return _matrix_parts(spark, folder, after, size)[1]


def tfidf_matrix(spark: SparkSession, folder: str, after: str = DEFAULT_AFTER,
                 size: int = X.DEFAULT_VOCAB_SIZE) -> DataFrame:
    positions, vocab, doc_ids = _matrix_parts(spark, folder, after, size)
    return X.tfidf(positions, doc_ids, vocab)


def fit_model(spark: SparkSession, folder: str, after: str = DEFAULT_AFTER,
              size: int = X.DEFAULT_VOCAB_SIZE, k: int = L.DEFAULT_K) -> L.LsaModel:
    """Fit (or reuse) the LSA model of ``folder`` for these parameters."""
    key = (spark.sparkContext.applicationId, folder, after, size, k)
    versions = [table_version(spark, folder, name) for name in _TABLES]
    if key not in _MODELS or _MODELS[key][0] != versions:
        positions, vocab, doc_ids = _matrix_parts(spark, folder, after, size)
        location = new_work_dir(spark, "lsa-model")
        vocab.write.mode("overwrite").parquet(f"{location}/vocab_in")
        vocab = spark.read.parquet(f"{location}/vocab_in")
        doc_ids.write.mode("overwrite").parquet(f"{location}/doc_ids")
        doc_ids = spark.read.parquet(f"{location}/doc_ids")
        matrix = X.tfidf(positions, doc_ids, vocab)
        _MODELS[key] = versions, L.fit(spark, vocab, matrix, doc_ids, k, location)
    return _MODELS[key][1]


def lsa_singular_values(spark: SparkSession, folder: str, k: int = L.DEFAULT_K) -> DataFrame:
    return fit_model(spark, folder, k=k).singular_values


def concept_terms(spark: SparkSession, folder: str, concepts: int = 10, n: int = 10) -> DataFrame:
    return L.concept_terms(fit_model(spark, folder), concepts, n)


def document_concepts(spark: SparkSession, folder: str) -> DataFrame:
    return L.document_concepts(fit_model(spark, folder))


def _queries(spark, queries):
    rows = DEFAULT_QUERIES if queries is None else list(queries)
    return spark.createDataFrame(rows, "query_id string, text string")


def query_vectors(spark: SparkSession, folder: str, queries=None,
                  after: str = DEFAULT_AFTER) -> DataFrame:
    """Vocabulary term weights (idf) of each query's distinct known terms."""
    vocab = review_vocabulary(spark, folder, after)
    return X.query_terms(_queries(spark, queries), inputs.stopwords(spark, folder),
                         inputs.lemmas(spark, folder), vocab)


def lsa_search(spark: SparkSession, folder: str, queries=None, n: int = 10) -> DataFrame:
    model = fit_model(spark, folder)
    weights = X.query_terms(_queries(spark, queries), inputs.stopwords(spark, folder),
                            inputs.lemmas(spark, folder), model.vocab)
    return L.search(model, weights, n)


def review_semantic_search(spark: SparkSession, folder: str, queries=None,
                           report: str | None = None) -> DataFrame:
    """Whole job: fit the 50-concept model, report top concept terms, answer queries.

    The report, a table of the strongest concepts' top terms, is written to the
    new path ``report``, by default below the shared checkpoint folder.
    """
    write_table(concept_terms(spark, folder), report or new_work_dir(spark, "concept-terms"))
    return lsa_search(spark, folder, queries, 10)


_TERMS_BASE = r"""
WITH docs AS (
  SELECT review_id, text FROM (
    SELECT review_id, text, row_number() OVER (PARTITION BY review_id
           ORDER BY arrived_at DESC, text DESC NULLS LAST) AS rn
    FROM reviews WHERE date > '2016-07-01') WHERE rn = 1
), arrs AS (
  SELECT review_id, list_transform(regexp_extract_all(text, '[\p{L}\p{N}'']+'), lambda x: lower(x)) AS arr
  FROM docs
), runs AS (
  SELECT review_id, unnest(arr) AS run, generate_subscripts(arr, 1) AS pos FROM arrs
), lem AS (
  SELECT r.review_id, r.pos, coalesce(l.lemma, r.run) AS term
  FROM runs r LEFT JOIN lemmas l ON l.form = r.run
), kept AS (
  SELECT review_id, pos, term FROM lem
  WHERE length(term) >= 3 AND regexp_full_match(term, '\p{L}+')
    AND term NOT IN (SELECT lower(trim(word)) FROM stopwords)
), lists AS (
  SELECT d.review_id, coalesce(list(k.term ORDER BY k.pos) FILTER (WHERE k.term IS NOT NULL),
                               CAST([] AS VARCHAR[])) AS terms
  FROM docs d LEFT JOIN kept k ON d.review_id = k.review_id GROUP BY d.review_id
), mdocs AS (
  SELECT review_id FROM lists WHERE len(terms) > 1
), stats AS (
  SELECT term, count(*) AS n, count(DISTINCT review_id) AS df FROM kept
  WHERE review_id IN (SELECT review_id FROM mdocs) GROUP BY term
), vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS term_id, term, n, df,
         ln(((SELECT count(*) FROM mdocs) + 1.0) / (df + 1.0)) AS idf
  FROM stats ORDER BY n DESC, term LIMIT 200
)
"""

REVIEW_TERMS_SQL = _TERMS_BASE + "SELECT review_id, terms FROM lists"
MULTI_TERM_DOCUMENTS_SQL = _TERMS_BASE + "SELECT review_id, terms FROM lists WHERE len(terms) > 1"
REVIEW_VOCABULARY_SQL = _TERMS_BASE + "SELECT term_id, term, n, df, idf FROM vocab"
TFIDF_MATRIX_SQL = _TERMS_BASE + """
SELECT CAST(d.doc_id AS BIGINT) AS doc_id, t.review_id, v.term_id, t.term, t.tf, t.tf * v.idf AS weight
FROM (SELECT review_id, term, count(*) AS tf FROM kept GROUP BY review_id, term) t
JOIN vocab v ON v.term = t.term
JOIN (SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS doc_id FROM mdocs) d
  ON d.review_id = t.review_id
"""
QUERY_VECTORS_SQL = _TERMS_BASE + """
SELECT DISTINCT 'q1' AS query_id, v.term, v.idf AS weight FROM vocab v WHERE v.term IN ('good', 'service')
"""
