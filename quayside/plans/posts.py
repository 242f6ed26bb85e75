"""Q&A post jobs over the ``post_lines`` table (lines of XML post dumps).

The ``*_SQL`` constants restate each result in plain SQL over ``post_lines``:
attributes are pulled out with regular expressions and the five XML entities
decoded, an independent route to the same rows as the XML reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.sql import register_functions, register_table, sql
from quayside.operators import posts as O
from quayside.operators.changelog import latest_by_key, semi_lookup
from quayside.plans import inputs
from quayside.session import materialize, new_work_dir
from quayside.sources.keyed_table import KeyedTable

DEFAULT_MONTH = "2014-07"


def _tagged(spark, folder, keep=None) -> DataFrame:
    return O.tagged_posts(inputs.post_lines(spark, folder), keep=keep)


def _tag_or_default(posts: DataFrame, tag: str | None) -> str:
    """The given tag, or the dump's most used question tag when none is given."""
    if tag is not None:
        return tag
    found = O.most_common_question_tag(posts)
    return found if found is not None else ""


def _posts_and_tag(spark, folder, tag, keep=None) -> tuple[DataFrame, str]:
    """Parsed posts and the tag to report on. When the tag must be derived
    from the posts, they are parsed once and kept in the shared folder."""
    posts = _tagged(spark, folder, keep)
    if tag is None:
        posts = materialize(posts, "posts")
    return posts, _tag_or_default(posts, tag)


def tagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines parsed into tagged posts."""
    return _tagged(spark, folder)


def titled_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines parsed into titled posts."""
    return O.titled_posts(inputs.post_lines(spark, folder))


def rejected_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines that cannot become posts."""
    return O.rejected_lines(inputs.post_lines(spark, folder))


def posts_in_month(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return O.posts_in_month(_tagged(spark, folder), month)


def questions_with_tag(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    posts, tag = _posts_and_tag(spark, folder, tag)
    return O.questions_with_tag(posts, tag)


def tag_timeline(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    posts, tag = _posts_and_tag(spark, folder, tag)
    return O.tag_timeline(posts, tag)


def busiest_month(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    return O.busiest_month(tag_timeline(spark, folder, tag))


def quietest_month(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    return O.quietest_month(tag_timeline(spark, folder, tag))


def monthly_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    return O.monthly_counts(_tagged(spark, folder))


def tag_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    return O.tag_month_counts(_tagged(spark, folder))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return O.tag_counts(_tagged(spark, folder))


def post_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return O.post_type_mix(_tagged(spark, folder))


def search_posts_by_tag(spark: SparkSession, folder: str, tag: str | None = None,
                        n: int = 5) -> DataFrame:
    posts, tag = _posts_and_tag(spark, folder, tag)
    return O.search_by_tag(posts, tag, n)


def search_posts_by_month(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                          n: int = 5) -> DataFrame:
    return O.search_by_month(_tagged(spark, folder), month, n)


def sliding_tag_months(spark: SparkSession, folder: str, tag: str | None = None,
                       size: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    posts, tag = _posts_and_tag(spark, folder, tag, keep=["arrived_at"])
    return O.sliding_tag_months(posts, tag, size=size, slide=slide)


def trending_tags(spark: SparkSession, folder: str, size: str = "60 seconds",
                  slide: str = "10 seconds", at_least: int = 10) -> DataFrame:
    return O.trending_tags(_tagged(spark, folder, keep=["arrived_at"]), size=size, slide=slide,
                           at_least=at_least)


def labelled_posts(spark: SparkSession, folder: str) -> DataFrame:
    return O.label_posts(O.titled_posts(inputs.post_lines(spark, folder)))


def post_store(lines: DataFrame) -> DataFrame:
    """The post store built from dump lines: one labelled post per postid,
    the one from the greatest line_no."""
    labelled = O.label_posts(O.titled_posts(lines, keep=["line_no"]), keep=["line_no"])
    return latest_by_key(labelled, "postid", "line_no").drop("line_no")


def stored_posts(spark: SparkSession, folder: str) -> DataFrame:
    return post_store(inputs.post_lines(spark, folder))


def lookup_posts(spark: SparkSession, folder: str, ids: list[int] | None = None) -> DataFrame:
    """Stored posts for a list of ids. Without ids, every stored id is looked
    up, so all stored posts come back."""
    store = stored_posts(spark, folder)
    if ids is None:
        keys = store.select("postid")
    else:
        keys = spark.createDataFrame([(int(i),) for i in ids], "postid bigint")
    return semi_lookup(store, keys, "postid")


def search_titles(spark: SparkSession, folder: str, keyword: str = "how",
                  n: int = 10) -> DataFrame:
    return O.search_titles(stored_posts(spark, folder), keyword, n)


def count_by_type(spark: SparkSession, folder: str, posttype: str = "Question") -> DataFrame:
    return O.count_by_type(stored_posts(spark, folder), posttype)


POSTS_TABLE = "tagged_posts"
MONTH_QUERY = (f"SELECT postid, year_month(creationdate) AS month FROM {POSTS_TABLE} "
               "WHERE year_month(creationdate) = :month")


def posts_sql_view(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Tagged posts registered for SQL with a ``year_month`` function, and a
    month query whose month is bound as a parameter."""
    register_functions(spark)
    register_table(_tagged(spark, folder), POSTS_TABLE)
    return sql(spark, MONTH_QUERY, month=month)


@dataclass
class DumpReport:
    posts: DataFrame
    rejected: DataFrame
    month_total: DataFrame
    tag_total: DataFrame
    timeline: DataFrame
    busiest: DataFrame


def dump_report(lines: DataFrame, output: str, month: str, tag: str | None = None) -> DumpReport:
    """Parse a dump once, store its posts, and report on the stored posts.

    Accepted posts are written as a new Parquet snapshot of ``output`` (the
    newest snapshot is the current one, so a rerun replaces what readers
    see without deleting anything); rejected record lines go to
    ``output/rejected``. The reports read the stored posts, not the XML.
    """
    spark = lines.sparkSession
    if "line_no" not in lines.columns:  # a raw text dump carries no line numbers
        lines = lines.withColumn("line_no", F.lit(None).cast("bigint"))
    parsed = materialize(O.parse_records(lines), "parsed-lines")
    store = KeyedTable(spark, f"{output}/posts", schemas.TAGGED_POST, "postid")
    store.write(parsed.filter("accepted").select(
        "postid", "typeid", O.split_tags("raw_tags").alias("tags"), "creationdate"))
    rejects = KeyedTable(spark, f"{output}/rejected", schemas.POST_LINE, "line_no")
    rejects.write(parsed.filter(~F.col("accepted")).select(
        "line_no", "value", *(["arrived_at"] if "arrived_at" in lines.columns else
                              [F.lit(None).cast("timestamp").alias("arrived_at")])))
    posts = store.read()
    tag = _tag_or_default(posts, tag)
    timeline = O.tag_timeline(posts, tag)
    return DumpReport(
        posts=posts, rejected=rejects.read(),
        month_total=O.posts_in_month(posts, month).agg(F.count(F.lit(1)).alias("n")),
        tag_total=O.questions_with_tag(posts, tag).agg(F.count(F.lit(1)).alias("n")),
        timeline=timeline, busiest=O.busiest_month(timeline))


def tag_answer_times(spark: SparkSession, folder: str) -> DataFrame:
    """How many questions each tag got in each month, and how fast they were answered."""
    return O.answer_times(inputs.post_lines(spark, folder))


def post_dump_report(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                     tag: str | None = None, output: str | None = None) -> DataFrame:
    """Whole batch job over a dump; returns the stored posts."""
    report = dump_report(inputs.post_lines(spark, folder), output or new_work_dir(spark, "dump"),
                         month, tag)
    for side in (report.month_total, report.tag_total, report.timeline, report.busiest):
        side.collect()
    return report.posts


def _decoded(x: str) -> str:
    return (f"replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), "
            f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')")


POSTS_BASE_SQL = f"""
WITH rec AS (
  SELECT line_no, value, arrived_at FROM post_lines WHERE contains(value, '<row ')
), attrs AS (
  SELECT line_no, value, arrived_at,
    regexp_matches(value, '^\\s*<row\\s[^<]*(/>|>[^<]*</row>)\\s*$') AS one_element,
    regexp_extract(value, '\\sId="([^"]*)"', 1) AS id_s,
    regexp_extract(value, '\\sPostTypeId="([^"]*)"', 1) AS type_s,
    regexp_extract(value, '\\sCreationDate="([^"]*)"', 1) AS date_s,
    {_decoded("regexp_extract(value, '\\sTags=\"([^\"]*)\"', 1)")} AS tags_s,
    {_decoded("regexp_extract(value, '\\sTitle=\"([^\"]*)\"', 1)")} AS title_s
  FROM rec
), checked AS (
  SELECT *, coalesce(one_element
     AND regexp_matches(id_s, '^-?[0-9]+$') AND TRY_CAST(id_s AS BIGINT) IS NOT NULL
     AND regexp_matches(type_s, '^-?[0-9]+$') AND TRY_CAST(type_s AS INTEGER) IS NOT NULL
     AND regexp_matches(date_s, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}$')
     AND try_strptime(date_s, '%Y-%m-%dT%H:%M:%S.%g') IS NOT NULL, false) AS accepted
  FROM attrs
), posts AS (
  SELECT line_no, arrived_at, CAST(id_s AS BIGINT) AS postid, CAST(type_s AS INTEGER) AS typeid,
    CASE WHEN length(tags_s) <= 2 THEN CAST([] AS VARCHAR[])
         ELSE string_split(substr(tags_s, 2, length(tags_s) - 2), '><') END AS tags,
    epoch_ms(strptime(date_s, '%Y-%m-%dT%H:%M:%S.%g')) AS creationdate,
    title_s AS title,
    strftime(strptime(date_s, '%Y-%m-%dT%H:%M:%S.%g'), '%Y-%m') AS month
  FROM checked WHERE accepted
), top_tag AS (
  SELECT coalesce((SELECT tag FROM (SELECT unnest(tags) AS tag FROM posts WHERE typeid = 1)
                   GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1), '') AS tag
), labelled AS (
  SELECT line_no, postid, CASE typeid WHEN 1 THEN 'Question' ELSE 'Answer' END AS posttype,
    CASE WHEN title = '' THEN 'no subject' ELSE upper(title) END AS title, creationdate
  FROM posts WHERE typeid IN (1, 2)
), store AS (
  SELECT postid, posttype, title, creationdate FROM (
    SELECT *, row_number() OVER (PARTITION BY postid ORDER BY line_no DESC) AS rn FROM labelled)
  WHERE rn = 1
)
"""

TAGGED_POSTS_SQL = POSTS_BASE_SQL + "SELECT postid, typeid, tags, creationdate FROM posts"
TITLED_POSTS_SQL = POSTS_BASE_SQL + "SELECT postid, typeid, title, creationdate FROM posts"
REJECTED_POST_LINES_SQL = POSTS_BASE_SQL + "SELECT line_no, value FROM checked WHERE NOT accepted"
POSTS_IN_MONTH_SQL = POSTS_BASE_SQL + f"""
SELECT postid, typeid, tags, creationdate FROM posts WHERE month = '{DEFAULT_MONTH}'"""
QUESTIONS_WITH_TAG_SQL = POSTS_BASE_SQL + """
SELECT postid, typeid, tags, creationdate FROM posts
WHERE typeid = 1 AND list_contains(tags, (SELECT tag FROM top_tag))"""
TAG_TIMELINE_SQL = POSTS_BASE_SQL + """
SELECT month, count(*) AS n FROM posts
WHERE typeid = 1 AND list_contains(tags, (SELECT tag FROM top_tag)) GROUP BY month"""
BUSIEST_MONTH_SQL = f"SELECT * FROM ({TAG_TIMELINE_SQL}) ORDER BY n DESC, month LIMIT 1"
QUIETEST_MONTH_SQL = f"SELECT * FROM ({TAG_TIMELINE_SQL}) ORDER BY n, month LIMIT 1"
MONTHLY_POST_COUNTS_SQL = POSTS_BASE_SQL + "SELECT month, count(*) AS n FROM posts GROUP BY month"
TAG_MONTH_COUNTS_SQL = POSTS_BASE_SQL + """
SELECT tag, month, count(*) AS n FROM (SELECT unnest(tags) AS tag, month FROM posts WHERE typeid = 1)
GROUP BY tag, month"""
TAG_COUNTS_SQL = POSTS_BASE_SQL + """
SELECT tag, count(*) AS n FROM (SELECT unnest(tags) AS tag FROM posts) GROUP BY tag"""
POST_TYPE_MIX_SQL = POSTS_BASE_SQL + """
SELECT typeid, CASE typeid WHEN 1 THEN 'Question' WHEN 2 THEN 'Answer' END AS label, count(*) AS n
FROM posts GROUP BY typeid"""
SEARCH_POSTS_BY_TAG_SQL = POSTS_BASE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY postid, creationdate, typeid, tags) AS INTEGER) AS rank, *
FROM (SELECT DISTINCT postid, typeid, tags, creationdate FROM posts
      WHERE list_contains(tags, (SELECT tag FROM top_tag)))
ORDER BY postid, creationdate, typeid, tags LIMIT 5"""
SEARCH_POSTS_BY_MONTH_SQL = POSTS_BASE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY postid, tags, creationdate, typeid) AS INTEGER) AS rank, *
FROM (SELECT DISTINCT postid, typeid, tags, creationdate FROM posts WHERE month = '{DEFAULT_MONTH}')
ORDER BY postid, tags, creationdate, typeid LIMIT 5"""
SLIDING_TAG_MONTHS_SQL = POSTS_BASE_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, month,
       count(*) AS n
FROM (SELECT (epoch_us(arrived_at) // 10000000) * 10000000 - k * 10000000 AS ws, month
      FROM posts, range(0, 6) AS t(k)
      WHERE typeid = 1 AND list_contains(tags, (SELECT tag FROM top_tag)))
GROUP BY ws, month"""
TRENDING_TAGS_SQL = POSTS_BASE_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, tag,
       count(*) AS n
FROM (SELECT (epoch_us(arrived_at) // 10000000) * 10000000 - k * 10000000 AS ws, tag
      FROM (SELECT arrived_at, unnest(tags) AS tag FROM posts), range(0, 6) AS t(k))
GROUP BY ws, tag HAVING count(*) >= 10"""
LABELLED_POSTS_SQL = POSTS_BASE_SQL + "SELECT postid, posttype, title, creationdate FROM labelled"
STORED_POSTS_SQL = POSTS_BASE_SQL + "SELECT * FROM store"
LOOKUP_POSTS_SQL = STORED_POSTS_SQL
SEARCH_TITLES_SQL = POSTS_BASE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY postid) AS INTEGER) AS rank, *
FROM store WHERE contains(upper(title), 'HOW') ORDER BY postid LIMIT 10"""
POST_DUMP_REPORT_SQL = TAGGED_POSTS_SQL
POSTS_SQL_VIEW_SQL = POSTS_BASE_SQL + f"""
SELECT postid, month FROM posts WHERE month = '{DEFAULT_MONTH}'"""
COUNT_BY_TYPE_SQL = POSTS_BASE_SQL + """
SELECT 'Question' AS posttype, count(*) AS n FROM store WHERE posttype = 'Question'"""

STREAM_TAGGED_POSTS_SQL = POSTS_BASE_SQL + "SELECT line_no, postid, typeid, tags, creationdate FROM posts"
RUNNING_TAG_COUNTS_SQL = f"SELECT * FROM ({TAG_COUNTS_SQL}) WHERE n > 30"
TAG_ANSWER_TIMES_SQL = POSTS_BASE_SQL + """
, latest AS (
  SELECT *, TRY_CAST(regexp_extract(value, '\\sParentId="(-?[0-9]+)"', 1) AS BIGINT) AS parentid
  FROM posts JOIN (SELECT line_no, value FROM rec) USING (line_no)
  QUALIFY row_number() OVER (PARTITION BY postid ORDER BY line_no DESC) = 1
), waits AS (
  SELECT list_distinct(q.tags) AS tags, q.month,
    (SELECT min(a.creationdate) FROM latest a WHERE a.typeid = 2 AND a.parentid = q.postid) - q.creationdate AS wait
  FROM latest q WHERE q.typeid = 1
)
SELECT tag, month, count(*) AS questions, count(wait) AS answered, CAST(median(wait) AS DOUBLE) AS median_wait
FROM (SELECT unnest(tags) AS tag, month, wait FROM waits) WHERE tag <> '' GROUP BY tag, month
"""
