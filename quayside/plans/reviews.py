"""Review analytics jobs: enrichment, established-author filter, star totals.

Each job reads ``reviews``, ``businesses`` and ``reviewers`` from a folder of
Parquet tables. The ``*_SQL`` constants state the same results in plain SQL
over tables of those names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import dimensions as D
from quayside.operators import reviews as R
from quayside.plans import inputs


def _enriched(spark: SparkSession, folder: str, keep=None) -> DataFrame:
    return R.enrich(inputs.reviews(spark, folder), inputs.businesses(spark, folder),
                    inputs.users(spark, folder), keep=keep)


def reviews_with_business(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with the reviewed business's address, city, name and review count."""
    return R.with_business(inputs.reviews(spark, folder), inputs.businesses(spark, folder))


def enriched_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with business and author details (17 columns)."""
    return _enriched(spark, folder)


def established_reviews(spark: SparkSession, folder: str, joined_before: str = "2016") -> DataFrame:
    """Enriched reviews by authors who joined before 2016 at businesses with reviews."""
    return R.established_reviews(_enriched(spark, folder), joined_before)


def stars_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Total stars per city from established authors at reviewed businesses."""
    return R.stars_by_city(R.established_reviews(_enriched(spark, folder)))


def city_stars(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    """The current star total of one city; 0 for an unknown city.

    Without a city, the job reports the city with the largest total (ties by
    name), so a plain run shows a real figure.
    """
    totals = stars_by_city(spark, folder)
    if city is None:
        top = totals.orderBy(F.desc("stars"), F.asc_nulls_last("city")).first()
        city = top["city"] if top else ""
    return R.city_total(totals, city)


def stars_by_business_window(spark: SparkSession, folder: str,
                             size: str = "10 seconds") -> DataFrame:
    """Stars per business name in tumbling windows of the review's arrival time."""
    return R.stars_by_business_window(_enriched(spark, folder, keep=["arrived_at"]),
                                      size=size)


def business_stars_range(spark: SparkSession, folder: str, name: str | None = None,
                         lo=dt.datetime(2017, 6, 1), hi=dt.datetime(2017, 6, 8, 23, 59, 59)
                         ) -> DataFrame:
    """One business name's windows with a start in [lo, hi].

    Without a name, the job reports the business name with the most reviews
    in the folder (ties by name), so a plain run shows a real timeline.
    """
    windows = stars_by_business_window(spark, folder)
    if name is None:
        name = busiest_business_name(spark, folder)
    return R.business_stars_range(windows, name, lo, hi)


def busiest_business_name(spark: SparkSession, folder: str) -> str:
    row = (R.with_business(inputs.reviews(spark, folder), inputs.businesses(spark, folder))
           .groupBy("business_name").count()
           .orderBy(F.desc("count"), F.asc_nulls_last("business_name")).first())
    return row["business_name"] if row else ""


def enriched_reviews_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews enriched with the business and user versions current at their
    arrival: the table rows as first versions, then the changelog messages of
    the 'businesses' and 'users' topics."""

    messages = inputs.feed_messages(spark, folder)
    biz = D.business_versions(inputs.businesses(spark, folder),
                              messages.filter(F.col("topic") == "businesses"))
    usr = D.user_versions(inputs.users(spark, folder), messages.filter(F.col("topic") == "users"))
    return D.enrich_asof(inputs.reviews(spark, folder), biz, usr)


def business_rating_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stated and actual stars and review counts of every business."""
    return R.rating_audit(inputs.reviews(spark, folder), inputs.businesses(spark, folder))


def friend_picks(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Businesses that a user's friends rated; it also serves users without ratings."""
    return R.friend_picks(inputs.reviews(spark, folder), inputs.businesses(spark, folder),
                          inputs.users(spark, folder), n)


def training_ratings(spark: SparkSession, folder: str, min_useful: int = 3,
                     after: str = "2007-01-01") -> DataFrame:
    return R.training_ratings(inputs.reviews(spark, folder), min_useful, after)


def recent_review_texts(spark: SparkSession, folder: str, after: str = "2016-07-01") -> DataFrame:
    return R.recent_texts(inputs.reviews(spark, folder), after)


def first_n_reviews(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """The first n reviews by arrival, review id, then every other column."""
    df = inputs.reviews(spark, folder)
    order = ["arrived_at", "review_id"] + [c for c in df.columns
                                           if c not in ("arrived_at", "review_id")]
    return R.first_n(df, n, order)


_BIZ = "(SELECT DISTINCT business_id, address, city, latitude, longitude, name AS business_name, postal_code, review_count FROM businesses)"
_USR = "(SELECT DISTINCT user_id, average_stars, fans, name AS user_name, yelping_since FROM reviewers)"

REVIEWS_WITH_BUSINESS_SQL = f"""
SELECT r.business_id, r.date, r.review_id, r.stars, r.text, r.user_id,
       b.address, b.city, b.latitude, b.longitude, b.business_name, b.postal_code, b.review_count
FROM reviews r JOIN {_BIZ} b ON r.business_id = b.business_id
"""

ENRICHED_REVIEWS_SQL = f"""
SELECT r.business_id, r.date, r.review_id, r.stars, r.text, r.user_id,
       b.address, b.city, b.latitude, b.longitude, b.business_name, b.postal_code, b.review_count,
       u.average_stars, u.fans, u.user_name, u.yelping_since
FROM reviews r JOIN {_BIZ} b ON r.business_id = b.business_id
JOIN {_USR} u ON r.user_id = u.user_id
"""

ESTABLISHED_REVIEWS_SQL = f"""
SELECT * FROM ({ENRICHED_REVIEWS_SQL}) e
WHERE e.yelping_since < '2016' AND e.review_count > 0
"""

STARS_BY_CITY_SQL = f"""
SELECT city, CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars
FROM ({ESTABLISHED_REVIEWS_SQL}) q GROUP BY city
"""

CITY_STARS_SQL = f"""
SELECT city, stars FROM ({STARS_BY_CITY_SQL}) t
ORDER BY stars DESC, city NULLS LAST LIMIT 1
"""

STARS_BY_BUSINESS_WINDOW_SQL = f"""
SELECT make_timestamp((epoch_us(arrived_at) // 10000000) * 10000000) AS window_start, business_name,
       CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars
FROM (SELECT r.arrived_at, r.stars, b.business_name
      FROM reviews r JOIN {_BIZ} b ON r.business_id = b.business_id
      JOIN {_USR} u ON r.user_id = u.user_id) q
GROUP BY 1, 2
"""

def _versions_sql(topic: str, key: str, cols: list[str], table: str) -> str:
    spec = ", ".join(f'"{c}": "{t}"' for c, t in cols)
    names = ", ".join(c for c, _ in cols)
    return f"""(
  SELECT {key}, -9223372036854775807 AS vt, -1 AS vo, true AS present, {names}
  FROM (SELECT DISTINCT {key}, {names} FROM {table})
  UNION ALL
  SELECT decode(key) AS {key}, epoch_us(timestamp) AS vt, "offset" AS vo, value IS NOT NULL AS present,
         {", ".join("j." + c for c, _ in cols)}
  FROM (SELECT *, json_transform(decode(value), '{{{spec}}}') AS j
        FROM (SELECT DISTINCT * FROM feed_messages WHERE topic = '{topic}'))
)"""


_BIZ_V = _versions_sql("businesses", "business_id", [
    ("address", "VARCHAR"), ("city", "VARCHAR"), ("latitude", "DOUBLE"), ("longitude", "DOUBLE"),
    ("name", "VARCHAR"), ("postal_code", "VARCHAR"), ("review_count", "BIGINT")], "businesses")
_USR_V = _versions_sql("users", "user_id", [
    ("average_stars", "DOUBLE"), ("fans", "BIGINT"), ("name", "VARCHAR"),
    ("yelping_since", "VARCHAR")], "reviewers")

ENRICHED_REVIEWS_ASOF_SQL = f"""
SELECT r.business_id, r.date, r.review_id, r.stars, r.text, r.user_id,
       b.address, b.city, b.latitude, b.longitude, b.name AS business_name, b.postal_code,
       b.review_count, u.average_stars, u.fans, u.name AS user_name, u.yelping_since, r.arrived_at
FROM reviews r
JOIN LATERAL (SELECT * FROM {_BIZ_V} v WHERE v.business_id = r.business_id
              AND v.vt <= epoch_us(r.arrived_at) ORDER BY v.vo DESC LIMIT 1) b ON true
JOIN LATERAL (SELECT * FROM {_USR_V} v WHERE v.user_id = r.user_id
              AND v.vt <= epoch_us(r.arrived_at) ORDER BY v.vo DESC LIMIT 1) u ON true
WHERE b.present AND u.present
"""

STARS_BY_CITY_ASOF_SQL = f"""
SELECT city, CAST(coalesce(sum(stars), 0) AS BIGINT) AS stars
FROM ({ENRICHED_REVIEWS_ASOF_SQL}) e
WHERE e.yelping_since < '2016' AND e.review_count > 0 GROUP BY city
"""

TRAINING_RATINGS_SQL = """
SELECT user_id, business_id, stars FROM reviews WHERE useful > 3 AND date > '2007-01-01'
"""

RECENT_REVIEW_TEXTS_SQL = """
SELECT review_id, text FROM reviews WHERE date > '2016-07-01'
"""

BUSINESS_STARS_RANGE_SQL = f"""
WITH top AS (
  SELECT business_name FROM (
    SELECT b.business_name, count(*) AS c
    FROM reviews r JOIN {_BIZ} b ON r.business_id = b.business_id
    GROUP BY b.business_name) ORDER BY c DESC, business_name NULLS LAST LIMIT 1)
SELECT * FROM ({STARS_BY_BUSINESS_WINDOW_SQL}) w
WHERE w.business_name = (SELECT business_name FROM top)
  AND w.window_start BETWEEN TIMESTAMP '2017-06-01 00:00:00' AND TIMESTAMP '2017-06-08 23:59:59'
"""

FIRST_N_REVIEWS_SQL = """
SELECT business_id, cool, date, funny, review_id, stars, text, type, useful, user_id, arrived_at
FROM reviews
ORDER BY arrived_at NULLS FIRST, review_id NULLS FIRST, business_id NULLS FIRST, cool NULLS FIRST,
         date NULLS FIRST, funny NULLS FIRST, stars NULLS FIRST, text NULLS FIRST,
         type NULLS FIRST, useful NULLS FIRST, user_id NULLS FIRST
LIMIT 10000
"""

BUSINESS_RATING_AUDIT_SQL = """
WITH latest AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY
    arrived_at DESC NULLS LAST, stars DESC NULLS LAST, business_id DESC NULLS LAST) = 1)
SELECT b.*, avg(l.stars) AS actual_stars, count(l.review_id) AS actual_count
FROM (SELECT DISTINCT business_id, stars AS stated_stars, review_count AS stated_count FROM businesses) b
LEFT JOIN latest l USING (business_id) GROUP BY ALL
"""

FRIEND_PICKS_SQL = """
WITH friends AS (
  SELECT DISTINCT user_id, friend FROM (SELECT user_id, unnest(friends) AS friend FROM reviewers) WHERE friend <> user_id
), picks AS (
  SELECT f.user_id, r.business_id, count(DISTINCT f.friend) AS friends, avg(r.stars) AS stars
  FROM friends f JOIN reviews r ON r.user_id = f.friend
  WHERE r.useful > 3 AND r.date > '2007-01-01' AND r.stars IS NOT NULL
    AND r.business_id IN (SELECT business_id FROM businesses)
    AND NOT EXISTS (SELECT 1 FROM reviews o WHERE o.user_id = f.user_id AND o.business_id = r.business_id)
  GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, stars DESC, business_id) AS rank,
  business_id, friends, stars
FROM picks QUALIFY rank <= 5
"""
