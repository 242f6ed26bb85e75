"""Q&A post dumps: parsing XML record lines and the post reports.

A dump is read as text lines. A record line holds one ``<row …/>`` element;
its attributes are parsed with Spark's XML reader (entities decoded, values
not trimmed) and validated: decimal ``Id`` and ``PostTypeId`` and a real
``CreationDate`` instant in ``yyyy-MM-ddTHH:mm:ss.SSS`` (UTC, no rollover).
Lines that fail are kept apart as rejects rather than dropped silently.
"""

from __future__ import annotations

from math import gcd

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import (POST_DATE_PATTERN, contains_ci, month_bounds_ms,
                                        split_tags, to_epoch_ms, year_month)
from quayside.operators.medians import exact_medians
from quayside.session import materialize

RECORD_MARK = "<row "
# One element on the line, self-closing or with content of any kind. Attribute
# values hold no raw '<' in well-formed XML, so a second row element or a cut-off
# line fails this test.
ONE_ELEMENT = r"(?s)^\s*<row\s[^<]*(/>|[^</]>((?!<row\s|</row>).)*</row>)\s*\z"
DECIMAL = r"^-?[0-9]+\z"
ROW_ATTRIBUTES = ("_Id STRING, _PostTypeId STRING, _ParentId STRING, _CreationDate STRING, _Tags STRING, "
                  "_Title STRING")
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

QUESTION, ANSWER = 1, 2
HOUR_MS = 3_600_000
TYPE_LABELS = {QUESTION: "Question", ANSWER: "Answer"}


def record_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines holding a row element; the XML header and wrapper lines drop out."""
    return lines.filter(F.col(col).contains(RECORD_MARK))


def parse_records(lines: DataFrame, col: str = "value") -> DataFrame:
    """Record lines with their parsed fields and an ``accepted`` flag.

    Adds ``postid``, ``typeid``, ``parentid``, ``creationdate``, ``raw_tags``, ``raw_title``
    and ``accepted``; the input columns are kept.
    """
    attrs = F.from_xml(F.col(col), ROW_ATTRIBUTES, XML_OPTIONS)
    # A generated column is computed once, however many fields are read from it.
    parsed = record_lines(lines, col).withColumn("__r", F.explode(F.array(attrs)))
    r = F.col("__r")
    postid = F.when(r["_Id"].rlike(DECIMAL), r["_Id"].try_cast("bigint"))
    typeid = F.when(r["_PostTypeId"].rlike(DECIMAL), r["_PostTypeId"].try_cast("int"))
    created = F.when(r["_CreationDate"].rlike(POST_DATE_PATTERN), to_epoch_ms(r["_CreationDate"]))
    out = (parsed
           .withColumn("postid", postid)
           .withColumn("typeid", typeid)
           .withColumn("parentid", F.when(r["_ParentId"].rlike(DECIMAL), r["_ParentId"].try_cast("bigint")))
           .withColumn("creationdate", created)
           .withColumn("raw_tags", r["_Tags"])
           .withColumn("raw_title", r["_Title"])
           .drop("__r"))
    accepted = (F.col(col).rlike(ONE_ELEMENT) & F.col("postid").isNotNull()
                & F.col("typeid").isNotNull() & F.col("creationdate").isNotNull())
    return out.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def tagged_posts(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted record lines as ``postid, typeid, tags, creationdate``."""
    parsed = parse_records(lines).filter("accepted")
    return parsed.select("postid", "typeid", split_tags("raw_tags").alias("tags"),
                         "creationdate", *(keep or []))


def titled_posts(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted record lines as ``postid, typeid, title, creationdate``; an
    absent title is ``""``."""
    parsed = parse_records(lines).filter("accepted")
    return parsed.select("postid", "typeid", F.coalesce("raw_title", F.lit("")).alias("title"),
                         "creationdate", *(keep or []))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Record lines that cannot become posts, with ``line_no`` and ``value``."""
    return parse_records(lines).filter(~F.col("accepted")).select("line_no", "value")


def with_month(posts: DataFrame) -> DataFrame:
    return posts.withColumn("month", year_month("creationdate"))


def posts_in_month(posts: DataFrame, month: str) -> DataFrame:
    """Posts of any type created in ``yyyy-MM`` (UTC), as a range on creationdate."""
    lo, hi = month_bounds_ms(month)
    return posts.filter((F.col("creationdate") >= lo) & (F.col("creationdate") < hi))


def has_tag(tag: str) -> Column:
    return F.array_contains(F.col("tags"), F.lit(tag))


def questions_with_tag(posts: DataFrame, tag: str) -> DataFrame:
    """Questions whose tags hold ``tag`` exactly (case and spaces matter)."""
    return posts.filter((F.col("typeid") == QUESTION) & has_tag(tag))


def monthly_counts(posts: DataFrame) -> DataFrame:
    """Posts per creation month; months without posts are absent."""
    return with_month(posts).groupBy("month").agg(F.count(F.lit(1)).alias("n"))


def tag_timeline(posts: DataFrame, tag: str) -> DataFrame:
    """Monthly count of questions with ``tag``, in month order."""
    return monthly_counts(questions_with_tag(posts, tag)).orderBy("month")


def busiest_month(timeline: DataFrame) -> DataFrame:
    """The month with the largest count; the earliest month wins ties."""
    return timeline.orderBy(F.desc("n"), F.asc("month")).limit(1)


def quietest_month(timeline: DataFrame) -> DataFrame:
    """The month with the smallest count among months present; earliest wins ties."""
    return timeline.orderBy(F.asc("n"), F.asc("month")).limit(1)


def tag_month_counts(posts: DataFrame) -> DataFrame:
    """Questions per (tag, month) for every tag at once."""
    questions = with_month(posts.filter(F.col("typeid") == QUESTION))
    return (questions.select(F.explode("tags").alias("tag"), "month")
            .groupBy("tag", "month").agg(F.count(F.lit(1)).alias("n")))


def answer_times(lines: DataFrame) -> DataFrame:
    """Per tag and month of asking: questions, how many have an answer, and the exact
    median of the milliseconds to the first one.

    The last line of a post counts. A tag counts once in a question, and an answer
    may be older than its question.
    """
    detail = F.struct("line_no", "typeid", "parentid", "creationdate", split_tags("raw_tags").alias("tags"))
    posts = (parse_records(lines).filter("accepted").groupBy("postid").agg(F.max(detail).alias("post"))
             .select("postid", "post.*"))
    first = (posts.filter((F.col("typeid") == ANSWER) & F.col("parentid").isNotNull())
             .groupBy(F.col("parentid").alias("postid")).agg(F.min("creationdate").alias("answered_at")))
    questions = with_month(posts.filter(F.col("typeid") == QUESTION)).join(first, "postid", "left")
    asked = (questions.select(F.explode(F.array_distinct("tags")).alias("tag"), "month",
                              (F.col("answered_at") - F.col("creationdate")).alias("wait"))
             .filter(F.col("tag") != ""))
    asked = materialize(asked, "answer-times")
    counts = asked.groupBy("tag", "month").agg(F.count(F.lit(1)).alias("questions"), F.count("wait").alias("answered"))
    medians = exact_medians(asked, ["tag", "month"], "wait", HOUR_MS).withColumnRenamed("median", "median_wait")
    return counts.join(medians, ["tag", "month"], "left")


def explode_tags(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per tag occurrence; a post without tags gives none."""
    return posts.select(F.explode("tags").alias("tag"), *(keep or []))


def tag_counts(posts: DataFrame) -> DataFrame:
    """All-time posts per tag, any type."""
    return explode_tags(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def type_label(typeid: Column | str = "typeid") -> Column:
    c = F.col(typeid) if isinstance(typeid, str) else typeid
    return (F.when(c == QUESTION, F.lit(TYPE_LABELS[QUESTION]))
            .when(c == ANSWER, F.lit(TYPE_LABELS[ANSWER])))


def post_type_mix(posts: DataFrame) -> DataFrame:
    return (posts.groupBy("typeid").agg(F.count(F.lit(1)).alias("n"))
            .select("typeid", type_label().alias("label"), "n"))


def first_ranked(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows under ``order`` with ``rank`` 1..n.

    The limit runs as a distributed top-k; the rank is numbered over the at
    most ``n`` rows left, so the un-partitioned window is tiny.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def search_by_tag(posts: DataFrame, tag: str, n: int = 5) -> DataFrame:
    """The ``n`` distinct posts with the smallest postid carrying ``tag``, any type."""
    found = posts.filter(has_tag(tag)).distinct()
    return first_ranked(found, n, [F.col("postid"), F.col("creationdate"), F.col("typeid"),
                                   F.col("tags")])


def search_by_month(posts: DataFrame, month: str, n: int = 5) -> DataFrame:
    """The ``n`` distinct posts with the smallest postid created in ``month``."""
    found = posts_in_month(posts, month).distinct()
    return first_ranked(found, n, [F.col("postid"), F.col("tags"), F.col("creationdate"),
                                   F.col("typeid")])


def sliding_counts(rows: DataFrame, key: str, time_col: str, size: str, slide: str,
                   watermark: str | None = None) -> DataFrame:
    """Rows per ``key`` in each sliding window: ``window_start, window_end``, the key and ``n``.

    Rows are counted once, in slices that lie wholly inside or outside of every window; only
    the counts of slices are copied into windows. On a stream this chains two
    aggregations, which takes a ``watermark`` and append mode. A stream without a
    watermark copies each row into its windows instead.
    """
    if watermark:
        rows = rows.withWatermark(time_col, watermark)
    count = F.count(F.lit(1))
    if rows.isStreaming and not watermark:
        windows = F.window(time_col, size, slide)
    else:
        width = gcd(*(pd.Timedelta(span) // pd.Timedelta(microseconds=1) for span in (size, slide)))
        rows = rows.groupBy(F.window(time_col, f"{width} microseconds").alias("slice"), key).agg(count.alias("n"))
        windows, count = F.window(F.window_time("slice"), size, slide), F.sum("n")
    return (rows.groupBy(windows.alias("w"), key).agg(count.alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "n"))


def sliding_tag_months(posts: DataFrame, tag: str, time_col: str = "arrived_at",
                       size: str = "60 seconds", slide: str = "10 seconds",
                       watermark: str | None = None) -> DataFrame:
    """Questions with ``tag`` per sliding arrival window and creation month.

    On a stream, windows stay open (and in state) for late rows unless a
    ``watermark`` delay is given; see :func:`sliding_counts`.
    """
    return sliding_counts(with_month(questions_with_tag(posts, tag)), "month", time_col, size, slide, watermark)


def trending_tags(posts: DataFrame, time_col: str = "arrived_at", size: str = "60 seconds",
                  slide: str = "10 seconds", at_least: int = 10,
                  watermark: str | None = None) -> DataFrame:
    """Tags seen at least ``at_least`` times within a sliding arrival window.

    On a stream, late rows still count unless a ``watermark`` delay is given; see
    :func:`sliding_counts`.
    """
    tags = explode_tags(posts, keep=[time_col])
    return sliding_counts(tags, "tag", time_col, size, slide, watermark).filter(F.col("n") >= at_least)


def label_posts(titled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Questions and answers with a label and a normalised title.

    Other post types are dropped. A title that is not exactly ``""`` is
    upper-cased as is (no trimming); an empty or null title becomes
    ``no subject``.
    """
    kept = titled.filter(F.col("typeid").isin(QUESTION, ANSWER))
    title = F.col("title")
    normal = F.when(title.isNull() | (title == ""), F.lit("no subject")).otherwise(F.upper(title))
    return kept.select("postid", type_label().alias("posttype"), normal.alias("title"),
                       "creationdate", *(keep or []))


def search_titles(store: DataFrame, keyword: str, n: int = 10) -> DataFrame:
    """Up to ``n`` posts whose title holds ``keyword`` (literal, any case)."""
    found = store.filter(contains_ci("title", keyword))
    return first_ranked(found, n, [F.col("postid")])


def count_by_type(store: DataFrame, posttype: str) -> DataFrame:
    """One row: ``posttype`` as given and the number of stored posts with it."""
    return (store.filter(F.col("posttype") == F.lit(posttype))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(posttype).alias("posttype"), "n"))


def most_common_question_tag(posts: DataFrame) -> str | None:
    """The tag on the most questions (ties by tag); used when no tag is given."""
    top = (explode_tags(posts.filter(F.col("typeid") == QUESTION))
           .groupBy("tag").count().orderBy(F.desc("count"), F.asc("tag")).first())
    return top["tag"] if top else None
