"""Review texts → terms → vocabulary → TF-IDF matrix.

Terms are kept in exploded form (one row per document position) for the
counting steps, so term frequencies, document frequencies and the vocabulary
are plain grouped aggregations with partial aggregation before the shuffle.
Only the ``terms`` list output re-assembles a document's terms, and a
document's terms are bounded by its own length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import letters_only
from quayside.operators.changelog import latest_by_key
from quayside.operators.ids import dense_ids
from quayside.operators.joins import attach_totals, join_dimension

# A term is a maximal run of letters, digits and apostrophes.
RUN_PATTERN = r"[\p{L}\p{N}']+"
MIN_TERM_LENGTH = 3
DEFAULT_VOCAB_SIZE = 200


def documents(reviews: DataFrame, after: str = "2016-07-01") -> DataFrame:
    """One document per review_id dated after ``after``: the row with the
    latest arrival, ties to the greatest text."""
    recent = reviews.filter(F.col("date") > F.lit(after)).select("review_id", "arrived_at", "text")
    return latest_by_key(recent, "review_id", ["arrived_at", "text"]).select("review_id", "text")


def stop_list(stopwords: DataFrame) -> DataFrame:
    """Stop words trimmed and lower-cased, one row each."""
    return stopwords.select(F.lower(F.trim("word")).alias("term")).distinct()


def lemma_table(lemmas: DataFrame) -> DataFrame:
    return lemmas.select(F.col("form").alias("run"), F.col("lemma")).dropDuplicates(["run"])


def term_positions(docs: DataFrame, stopwords: DataFrame, lemmas: DataFrame | None = None,
                   doc_col: str = "review_id", text_col: str = "text") -> DataFrame:
    """``doc_col, pos, term``: the kept terms of each document, in text order.

    Each run is lower-cased (so a text's case never changes its terms), mapped
    to their lemma when the lemma table has the run as a form, and kept when
    longer than two characters, letters only and not a stop word.
    """
    runs = docs.select(doc_col, F.posexplode(F.transform(
        F.regexp_extract_all(F.col(text_col), F.lit(RUN_PATTERN), 0), F.lower)).alias("pos", "run"))
    if lemmas is not None:
        table = lemma_table(lemmas)
        runs = join_dimension(runs, table, "run", how="left", dim_rows=lemmas.count())
        term = F.coalesce(F.col("lemma"), F.col("run"))
    else:
        term = F.col("run")
    terms = runs.select(doc_col, "pos", term.alias("term")).filter(
        (F.length("term") >= MIN_TERM_LENGTH) & letters_only("term"))
    stops = stop_list(stopwords)
    return join_dimension(terms, stops, "term", how="left_anti", dim_rows=stopwords.count()) \
        .select(doc_col, "pos", "term")


def term_lists(docs: DataFrame, positions: DataFrame, doc_col: str = "review_id") -> DataFrame:
    """``doc_col, terms``: every document with its terms in order ([] if none)."""
    lists = positions.groupBy(doc_col).agg(
        F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("__t"))
    return (docs.select(doc_col).join(lists, doc_col, "left")
            .select(doc_col, F.coalesce(F.transform("__t", lambda x: x["term"]),
                                        F.array().cast("array<string>")).alias("terms")))


def multi_term(positions: DataFrame, doc_col: str = "review_id") -> DataFrame:
    """Documents with more than one term (repeats count): ``doc_col`` only."""
    return (positions.groupBy(doc_col).agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > 1).select(doc_col))


def vocabulary(positions: DataFrame, matrix_docs: DataFrame, size: int = DEFAULT_VOCAB_SIZE,
               doc_col: str = "review_id") -> DataFrame:
    """The ``size`` most frequent terms of the matrix documents.

    ``term_id, term, n, df, idf`` with term ids 0.. by count then term, and
    idf = ln((N + 1) / (df + 1)) over the N matrix documents. At most
    ``size`` rows, so later steps may broadcast it.
    """
    in_matrix = positions.join(matrix_docs, doc_col, "left_semi")
    stats = in_matrix.groupBy("term").agg(F.count(F.lit(1)).alias("n"),
                                          F.countDistinct(doc_col).alias("df"))
    top = stats.orderBy(F.desc("n"), F.asc("term")).limit(size)
    n_docs = matrix_docs.agg(F.count(F.lit(1)).alias("__N"))
    ranked = top.select(
        (F.row_number().over(Window.orderBy(F.desc("n"), F.asc("term"))) - 1).cast("int")
        .alias("term_id"), "term", "n", "df")
    return (attach_totals(ranked, n_docs)
            .select("term_id", "term", "n", "df",
                    F.log((F.col("__N") + 1) / (F.col("df") + 1)).alias("idf")))


def matrix_documents(matrix_docs: DataFrame, doc_col: str = "review_id") -> DataFrame:
    """Dense document ids 0..N-1 by ``doc_col``: ``doc_id, doc_col``."""
    ids = dense_ids(matrix_docs, doc_col, "doc_id")
    return ids.select(F.col("doc_id").cast("bigint").alias("doc_id"), doc_col)


def tfidf(positions: DataFrame, doc_ids: DataFrame, vocab: DataFrame,
          doc_col: str = "review_id") -> DataFrame:
    """``doc_id, doc_col, term_id, term, tf, weight`` for every (document,
    vocabulary term in it); weight = tf × idf."""
    counts = positions.groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    # The vocabulary holds at most ``size`` rows.
    weighted = counts.join(F.broadcast(vocab.select("term", "term_id", "idf")), "term")
    return (weighted.join(doc_ids, doc_col)
            .select("doc_id", doc_col, "term_id", "term", "tf",
                    (F.col("tf") * F.col("idf")).alias("weight")))


def query_terms(queries: DataFrame, stopwords: DataFrame, lemmas: DataFrame | None,
                vocab: DataFrame) -> DataFrame:
    """``query_id, term, weight``: each distinct vocabulary term of a query,
    weighted by its idf; other terms are skipped."""
    positions = term_positions(queries, stopwords, lemmas, doc_col="query_id")
    distinct = positions.select("query_id", "term").distinct()
    return distinct.join(F.broadcast(vocab.select("term", F.col("idf").alias("weight"))), "term") \
        .select("query_id", "term", "weight")
