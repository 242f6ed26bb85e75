"""Latent semantic analysis over a sparse TF-IDF matrix.

The rank-k truncated SVD (not mean-centred) comes from the triangular factor R
of the document × term matrix A = QR, which has the same singular values and
term vectors. Its size is set by the vocabulary (at most a few hundred terms),
not by the corpus: every task reduces its documents to such a factor, a second
step combines the factors of many tasks, and only the few left are decomposed
on the driver. Unlike AᵀA, R keeps very small singular values exact. Document coordinates U·S = A·V are then computed task by task with V
shipped to the tasks, and search scores likewise with a per-task top-n before
the final per-query ranking. Larger vocabularies take another way to the same vectors,
see ``sparse_svd``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.sparse_svd import ROWS_TOGETHER, largest_singular, sparse_times
from quayside.session import ship_package

DEFAULT_K = 50
RELATIVE_CUTOFF = 1e-9
MAX_DENSE_TERMS = 2000
# Largest number of queries scored in one pass; more are taken in chunks.
QUERY_CHUNK = 10_000
# Queries scored at a time within a task, which bounds its score matrix.
SCORED_TOGETHER = 256
# Tasks that combine the factors of all others; each leaves one to the driver.
COMBINING_TASKS = 16


def document_rows(matrix: DataFrame, doc_ids: DataFrame, doc_col: str = "review_id") -> DataFrame:
    """One row per matrix document: ``doc_id, doc_col, term_ids, weights``.

    A row holds at most one entry per vocabulary term. Documents without any
    vocabulary term get empty lists (they still count as rows of A).
    """
    entries = matrix.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("__e"))
    return (doc_ids.join(entries, "doc_id", "left")
            .select("doc_id", doc_col,
                    F.coalesce(F.transform("__e", lambda x: x["term_id"]),
                               F.array().cast("array<int>")).alias("term_ids"),
                    F.coalesce(F.transform("__e", lambda x: x["weight"]),
                               F.array().cast("array<double>")).alias("weights")))


def _dense_block(pdf: pd.DataFrame, n_terms: int) -> np.ndarray:
    lengths = pdf["term_ids"].map(len).to_numpy()
    block = np.zeros((len(pdf), n_terms))
    if lengths.sum():
        rows = np.repeat(np.arange(len(pdf)), lengths)
        cols = np.concatenate([np.asarray(x, dtype=np.int64) for x in pdf["term_ids"]])
        vals = np.concatenate([np.asarray(x, dtype=np.float64) for x in pdf["weights"]])
        block[rows, cols] = vals
    return block


def _reduce(blocks: Iterable[np.ndarray], n_terms: int) -> np.ndarray:
    """R of the QR decomposition of all rows of ``blocks``, taken block by block."""
    r = np.zeros((0, n_terms))
    for block in blocks:
        if len(block):
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
    return r


def triangular_factor(rows: DataFrame, n_terms: int) -> np.ndarray:
    """R of A = QR: at most n_terms × n_terms."""
    if n_terms == 0:
        return np.zeros((0, 0))

    def reduce_documents(batches):
        r = _reduce((_dense_block(pdf, n_terms) for pdf in batches), n_terms)
        if len(r):
            yield pd.DataFrame({"row": list(r)})

    def combine(batches):
        r = _reduce((np.vstack(pdf["row"]) for pdf in batches if len(pdf)), n_terms)
        if len(r):
            yield pd.DataFrame({"row": list(r)})

    ship_package(rows.sparkSession)
    factors = (rows.select("term_ids", "weights").mapInPandas(reduce_documents, "row array<double>")
               .repartition(COMBINING_TASKS).mapInPandas(combine, "row array<double>"))
    # At most COMBINING_TASKS * n_terms rows reach the driver.
    return _reduce([np.array([r["row"] for r in factors.collect()])], n_terms)


def decompose(r: np.ndarray, k: int = DEFAULT_K) -> tuple[np.ndarray, np.ndarray]:
    """Singular values (descending) and term vectors V from the triangular factor.

    Keeps at most k values, dropping those below 1e-9 of the largest. Each
    vector is signed so that its largest-magnitude entry is positive.
    """
    if not r.any():  # no documents, or none with a weight
        return np.zeros(0), np.zeros((r.shape[1], 0))
    _, s, vt = np.linalg.svd(r, full_matrices=False)
    kept = min(k, int((s >= RELATIVE_CUTOFF * s[0]).sum()))
    return s[:kept], signed(vt[:kept].T)


def signed(v: np.ndarray) -> np.ndarray:
    """Vectors (columns) with a positive largest-magnitude entry."""
    lead = np.take_along_axis(v, np.abs(v).argmax(axis=0)[None], axis=0)
    return v * np.where(lead < 0, -1.0, 1.0)


def project(rows: DataFrame, v: np.ndarray, doc_col: str = "review_id") -> DataFrame:
    """``doc_id, doc_col, values``: each document's U·S = A·V coordinates."""
    shared = rows.sparkSession.sparkContext.broadcast(v)

    def apply(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(start, ROWS_TOGETHER)
                values = pa.array(list(sparse_times(part, shared.value)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column(doc_col),
                                                  values], ["doc_id", doc_col, "values"])

    ship_package(rows.sparkSession)
    return rows.select("doc_id", doc_col, "term_ids", "weights").mapInArrow(
        apply, f"doc_id bigint, {doc_col} string, values array<double>")


@dataclass
class LsaModel:
    vocab: DataFrame          # term_id, term, n, df, idf
    singular_values: DataFrame  # concept, singular_value
    term_vectors: DataFrame   # term_id, term, concept, weight
    documents: DataFrame      # doc_id, review_id, values
    s: np.ndarray
    v: np.ndarray


def fit(spark: SparkSession, vocab: DataFrame, matrix: DataFrame, doc_ids: DataFrame,
        k: int = DEFAULT_K, location: str | None = None,
        max_dense_terms: int = MAX_DENSE_TERMS) -> LsaModel:
    """Fit LSA and, with a ``location``, save every part of the model there.

    Vocabularies of more than ``max_dense_terms`` are never laid out as dense rows.
    """
    vocab_rows = vocab.orderBy("term_id").collect()  # at most the vocabulary size
    n_terms = len(vocab_rows)
    rows = document_rows(matrix, doc_ids)
    if location:
        rows.write.mode("overwrite").parquet(f"{location}/rows")
        rows = spark.read.parquet(f"{location}/rows")
    if n_terms <= max_dense_terms:
        s, v = decompose(triangular_factor(rows, n_terms), k)
    else:
        s, v = largest_singular(rows, n_terms, k)
        v = signed(v)
    values = spark.createDataFrame(
        [(int(c), float(x)) for c, x in enumerate(s)], "concept int, singular_value double")
    terms = spark.createDataFrame(
        [(t, vocab_rows[t]["term"], v[t].tolist()) for t in range(n_terms)],
        "term_id int, term string, weights array<double>").select(
        "term_id", "term", F.posexplode("weights").alias("concept", "weight"))
    docs = project(rows, v)
    if location:
        for name, df in (("vocab", vocab), ("singular_values", values),
                         ("term_vectors", terms), ("documents", docs)):
            df.write.mode("overwrite").parquet(f"{location}/{name}")
        vocab, values, terms, docs = (spark.read.parquet(f"{location}/{name}") for name in
                                      ("vocab", "singular_values", "term_vectors", "documents"))
    return LsaModel(vocab, values, terms, docs, s, v)


def concept_terms(model: LsaModel, concepts: int = 10, n: int = 10) -> DataFrame:
    """Per concept (the strongest ``concepts``), the ``n`` terms with the
    highest signed weight, ties by term."""
    w = Window.partitionBy("concept").orderBy(F.desc("weight"), F.asc("term"))
    return (model.term_vectors.filter(F.col("concept") < concepts)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("concept", F.col("rank").cast("int"), "term", "weight"))


def document_concepts(model: LsaModel) -> DataFrame:
    """``review_id, concept, value, unit_value`` for every matrix document."""
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))
    docs = model.documents.withColumn("__norm", norm)
    exploded = docs.select("review_id", "__norm", F.posexplode("values").alias("concept", "value"))
    return exploded.select(
        "review_id", F.col("concept").cast("int"), "value",
        F.when(F.col("__norm") > 0, F.col("value") / F.col("__norm")).otherwise(F.lit(0.0))
        .alias("unit_value"))


def search(model: LsaModel, query_weights: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` documents per query by Σ_c (U·S)[d,c] · (Vᵀq)[c], ties by review_id."""
    spark = model.documents.sparkSession
    ship_package(spark)
    v = model.v
    term_index = {r["term"]: r["term_id"] for r in model.vocab.select("term", "term_id").collect()}
    out_schema = "query_id string, review_id string, score double"
    query_ids = [r["query_id"] for r in query_weights.select("query_id").distinct()
                 .orderBy("query_id").toLocalIterator()]
    results = []
    for start in range(0, len(query_ids), QUERY_CHUNK):
        chunk = query_ids[start:start + QUERY_CHUNK]
        q = np.zeros((len(chunk), v.shape[0]))
        pos = {qid: i for i, qid in enumerate(chunk)}
        for r in query_weights.filter(F.col("query_id").isin(chunk)).collect():
            q[pos[r["query_id"]], term_index[r["term"]]] = r["weight"]
        qv = q @ v  # queries × concepts

        def score(batches, qv=qv, chunk=chunk):
            for pdf in batches:
                if not len(pdf):
                    continue
                vals = np.vstack([np.asarray(x, dtype=np.float64) if len(x) else
                                  np.zeros(qv.shape[1]) for x in pdf["values"]])
                ids = pdf["review_id"].to_numpy()
                for at in range(0, len(chunk), SCORED_TOGETHER):
                    scores = vals @ qv[at:at + SCORED_TOGETHER].T  # docs × queries
                    for qid, col in zip(chunk[at:at + SCORED_TOGETHER], scores.T):
                        keep = np.arange(len(col))
                        if len(col) > n:
                            # Everything tied with the n-th best stays in, so ties
                            # are broken by review id below, as in the final ranking.
                            cut = np.partition(col, len(col) - n)[len(col) - n]
                            keep = np.nonzero(col >= cut)[0]
                        order = keep[np.lexsort((ids[keep], -col[keep]))][:n]
                        yield pd.DataFrame({"query_id": qid, "review_id": ids[order],
                                            "score": col[order]})

        results.append(model.documents.mapInPandas(score, out_schema))
    if not results:
        return spark.createDataFrame([], "query_id string, rank int, review_id string, score double")
    scored = results[0]
    for r in results[1:]:
        scored = scored.unionByName(r)
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("review_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("query_id", F.col("rank").cast("int"), "review_id", "score"))
