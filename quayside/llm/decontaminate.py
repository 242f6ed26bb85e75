"""Finding benchmark text in training documents with a positional index.

The index stores a posting (document, position) for every occurrence of a
benchmark word in the corpus. Each task writes the postings of its own
documents, so no word's list ends up in one place, however common the word.

Phrases are looked up from their rarest words: the postings of a window's
rarest word, moved back by its offset in the phrase, give the few places where
the window can start; the lists of its other words, moved alike, are then
intersected there.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
case. Defined results: a null text has no words. Benchmark items without id or
words match nothing. Rows without an id of their own are judged by their own text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import by_own_ids, copied_if_small, drop_rows, keep_ids
from quayside.session import materialize
from quayside.sources.tables import read_table

WINDOW_WORDS = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A document is contaminated if at least one word in so many is in a match.
CLEAN_WORDS_PER_HIT = 20


def split_words(text: str) -> Column:
    """A text's words in order; the first and the last may be empty strings."""
    body = F.coalesce(text, F.lit(""))
    # lower() also changes other letters, so it is only used on plain ASCII.
    lowered = (F.when(F.octet_length(body) == F.char_length(body), F.lower(body))
               .otherwise(F.translate(body, ascii_uppercase, ascii_lowercase)))
    return F.split(lowered, SEPARATORS)


def phrase_words(items: DataFrame) -> DataFrame:
    """The words of benchmark items: phrase, item_id, n (the phrase's words), offset, term."""
    words = F.filter(split_words("text"), lambda w: w != "")
    phrases = materialize(
        items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
        .filter("item_id IS NOT NULL AND size(words) > 0").distinct()
        .withColumn("phrase", F.monotonically_increasing_id()), "phrases")
    return phrases.select("phrase", "item_id", F.size("words").alias("n"),
                          F.posexplode("words").alias("offset", "term"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of ``terms`` in ``docs``: doc_id, position, term and n_words.

    The row at a document's position 0 is always there and carries its number of
    words; its term is null unless it is one of ``terms``.
    """
    known = copied_if_small(materialize(terms.select("term").distinct(), "terms")
                            .withColumn("known", F.lit(True)))
    words = docs.select("doc_id", split_words("text").alias("words"))
    empty = (F.element_at("words", 1) == "").cast("long") + (
        (F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("long")
    tokens = words.select("doc_id", (F.size("words") - empty).alias("n_words"),
                          F.posexplode("words").alias("position", "term"))
    return materialize(
        tokens.join(known, "term", "left").filter("known OR position = 0")
        .select("doc_id", "position", F.when(F.col("known"), F.col("term")).alias("term"),
                F.when(F.col("position") == 0, F.col("n_words")).alias("n_words")), "postings")


def _frequencies(index: DataFrame) -> DataFrame:
    return index.filter("term IS NOT NULL").groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))


def _anchors(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """The rarest word of each window of each phrase; windows with an unseen word are left out."""
    words = (phrases.join(_frequencies(index), "term", "left")
             .groupBy("phrase", "n")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "offset", F.coalesce("frequency", F.lit(0)).alias("frequency"), "term")))
                 .alias("words"))
             .withColumn("words", F.transform("words", lambda w: F.struct(
                 w["frequency"].alias("frequency"), w["offset"].alias("anchor"),
                 w["term"].alias("term")))))
    starts = F.sequence(F.lit(1), F.greatest(F.col("n") - WINDOW_WORDS + 1, F.lit(1)))
    return (words.select("phrase", F.explode(F.array_distinct(F.transform(
        starts, lambda s: F.array_min(F.slice("words", s, WINDOW_WORDS))))).alias("word"))
        .filter("word.frequency > 0").select("phrase", "word.anchor", "word.term"))


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact matches of at least ``WINDOW_WORDS`` words in a row, or of a whole shorter phrase.

    ``phrases`` comes from :func:`phrase_words`, ``index`` from :func:`build_index`.
    Returns doc_id, item_id and the first and last position of each match.
    """
    anchors = copied_if_small(materialize(_anchors(index, phrases), "anchors"))
    starts = materialize(
        index.join(anchors, "term")
        .select("doc_id", "phrase", "anchor", (F.col("position") - F.col("anchor")).alias("shift")),
        "phrase-starts")
    expected = (starts.join(phrases, "phrase")
                .filter(F.abs(F.col("offset") - F.col("anchor")) < WINDOW_WORDS)
                .select("doc_id", "phrase", "item_id", "n", "shift", "offset", "term",
                        (F.col("shift") + F.col("offset")).alias("position"))
                .distinct())
    places = keep_ids(index.select("doc_id", "position", "term"),
                      materialize(starts.select("doc_id").distinct(), "candidates"), "doc_id")
    found = expected.join(places, ["doc_id", "position", "term"])
    in_phrase = Window.partitionBy("doc_id", "phrase", "shift").orderBy("offset")
    return (found.withColumn("run", F.col("offset") - F.row_number().over(in_phrase))
            .groupBy("doc_id", "phrase", "shift", "run", "item_id", "n")
            .agg(F.min("position").alias("first"), F.max("position").alias("last"))
            .filter(F.col("last") - F.col("first") + 1 >= F.least("n", F.lit(WINDOW_WORDS)))
            .select("doc_id", "item_id", "first", "last"))


def proximity_matches(index: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """Places where all words of a phrase stand close together, in any order.

    Returns doc_id, item_id and the position of the phrase's rarest word, around
    which every other word occurs at most ``within`` words away.
    """
    words = phrases.select("phrase", "item_id", "term").distinct()
    rarest = (words.join(_frequencies(index), "term", "left").groupBy("phrase")
              .agg(F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "term"))
                   .alias("word"), F.count(F.lit(1)).alias("needed"))
              .filter("word.frequency > 0").select("phrase", "needed", "word.term"))
    places = (index.join(rarest, "term")
              .select("doc_id", "phrase", "needed", F.col("position").alias("around")))
    others = index.select("doc_id", "term", "position")
    return (places.join(words, "phrase").join(others, ["doc_id", "term"])
            .filter(F.abs(F.col("position") - F.col("around")) <= within)
            .groupBy("doc_id", "phrase", "item_id", "around", "needed")
            .agg(F.count_distinct("term").alias("terms")).filter("terms = needed")
            .select("doc_id", "item_id", F.col("around").alias("position")))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per document: doc_id, n_words, n_hit (words inside a match),
    n_items, item_ids (sorted) and contaminated.
    """
    phrases = phrase_words(items)
    return by_own_ids(docs.select("doc_id", "text"), lambda rows: _overlap(rows, phrases))


def _overlap(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    index = build_index(docs, phrases)
    matches = materialize(phrase_matches(index, phrases), "matches")
    hits = (matches.select("doc_id", F.explode(F.sequence("first", "last")).alias("position"))
            .distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    named = matches.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (index.filter("position = 0").select("doc_id", "n_words")
            .join(hits.join(named, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("n_items", F.size("item_ids").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") * CLEAN_WORDS_PER_HIT >= F.col("n_words"))))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, all its columns unchanged."""
    return drop_rows(docs, lambda rows: contamination(rows, items).filter("contaminated"), "contaminated")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document of a folder of tables."""
    found = contamination(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
                        .alias("items_sha256"), "contaminated")
