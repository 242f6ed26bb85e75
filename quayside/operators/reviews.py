"""Review enrichment and star totals.

Reviews are joined to the business they rate and to their author, filtered to
established authors at businesses that have reviews, and summed per city or
per business name in tumbling windows of message time. Every function takes
and returns DataFrames, so the same code runs on a batch table or inside a
streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import join_dimension
from quayside.session import materialize

REVIEW_COLUMNS = ["business_id", "date", "review_id", "stars", "text", "user_id"]
BUSINESS_DETAIL_COLUMNS = ["address", "city", "latitude", "longitude", "business_name",
                           "postal_code", "review_count"]
USER_DETAIL_COLUMNS = ["average_stars", "fans", "user_name", "yelping_since"]
WITH_BUSINESS_COLUMNS = REVIEW_COLUMNS + BUSINESS_DETAIL_COLUMNS
ENRICHED_COLUMNS = WITH_BUSINESS_COLUMNS + USER_DETAIL_COLUMNS


def business_details(businesses: DataFrame) -> DataFrame:
    """One row per business_id with the columns enrichment adds.

    Repeated business rows are exact copies, so any one of them will do.
    """
    return (businesses
            .select("business_id", "address", "city", "latitude", "longitude",
                    F.col("name").alias("business_name"), "postal_code", "review_count")
            .dropDuplicates(["business_id"]))


def user_details(users: DataFrame) -> DataFrame:
    """One row per user_id with the author columns enrichment adds."""
    return (users
            .select("user_id", "average_stars", "fans", F.col("name").alias("user_name"),
                    "yelping_since")
            .dropDuplicates(["user_id"]))


def with_business(reviews: DataFrame, businesses: DataFrame,
                  business_rows: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Reviews joined to their business; reviews of unknown businesses drop out.

    ``stars`` stays the review's; ``review_count`` is the business's and the
    business ``name`` becomes ``business_name``. ``keep`` names extra review
    columns (such as ``arrived_at``) carried through.
    """
    extra = list(keep or [])
    facts = reviews.select(*REVIEW_COLUMNS, *extra)
    rows = businesses.count() if business_rows is None else business_rows
    joined = join_dimension(facts, business_details(businesses), "business_id", dim_rows=rows)
    return joined.select(*WITH_BUSINESS_COLUMNS, *extra)


def with_user(with_biz: DataFrame, users: DataFrame, user_rows: int | None = None,
              keep: list[str] | None = None) -> DataFrame:
    """Add author details by ``user_id``; reviews by unknown users drop out."""
    extra = list(keep or [])
    rows = users.count() if user_rows is None else user_rows
    joined = join_dimension(with_biz, user_details(users), "user_id", dim_rows=rows)
    return joined.select(*ENRICHED_COLUMNS, *extra)


def enrich(reviews: DataFrame, businesses: DataFrame, users: DataFrame,
           keep: list[str] | None = None) -> DataFrame:
    """Both joins: the 17-column enriched review."""
    return with_user(with_business(reviews, businesses, keep=keep), users, keep=keep)


def is_established(joined_before: str = "2016", min_business_reviews: int = 0) -> Column:
    """Author joined before ``joined_before`` (text comparison) and the
    business has more than ``min_business_reviews`` reviews; nulls fail."""
    return ((F.col("yelping_since") < F.lit(joined_before))
            & (F.col("review_count") > F.lit(min_business_reviews)))


def established_reviews(enriched: DataFrame, joined_before: str = "2016") -> DataFrame:
    return enriched.filter(is_established(joined_before))


def rekey(df: DataFrame, key: str, value: str = "stars") -> DataFrame:
    """Project to the (key, value) pair the next aggregation groups on."""
    return df.select(key, value)


def stars_by_city(established: DataFrame, key: str = "city") -> DataFrame:
    """All-time sum of stars per city (exact text); null stars add nothing.

    The aggregation is partial per task before the shuffle, so a city holding
    a large share of reviews costs one row per task on the wire.
    """
    return (rekey(established, key)
            .groupBy(key)
            .agg(F.coalesce(F.sum("stars"), F.lit(0)).cast("bigint").alias("stars")))


def city_total(totals: DataFrame, city: str) -> DataFrame:
    """One row: ``city`` as given and its total, 0 when the city is unknown."""
    found = totals.filter(F.col("city") == F.lit(city))
    return found.agg(F.coalesce(F.sum("stars"), F.lit(0)).cast("bigint").alias("stars")) \
        .select(F.lit(city).alias("city"), "stars")


def stars_by_business_window(enriched: DataFrame, time_col: str = "arrived_at",
                             size: str = "10 seconds", key: str = "business_name") -> DataFrame:
    """Sum of stars per business name in tumbling windows of ``time_col``.

    Windows are aligned to the epoch in UTC. Late rows update their window.
    """
    return (enriched
            .groupBy(F.window(time_col, size).start.alias("window_start"), key)
            .agg(F.coalesce(F.sum("stars"), F.lit(0)).cast("bigint").alias("stars")))


def business_stars_range(windows: DataFrame, name: str, lo, hi,
                         key: str = "business_name") -> DataFrame:
    """Windows of one business name whose start lies in [lo, hi], in start order."""
    lo_c = F.lit(lo).cast("timestamp")
    hi_c = F.lit(hi).cast("timestamp")
    return (windows
            .filter((F.col(key) == F.lit(name)) & F.col("window_start").between(lo_c, hi_c))
            .orderBy("window_start"))


def training_ratings(reviews: DataFrame, min_useful: int = 3,
                     after: str = "2007-01-01") -> DataFrame:
    """Reviews marked useful more than ``min_useful`` times, dated after ``after``."""
    return (reviews
            .filter((F.col("useful") > F.lit(min_useful)) & (F.col("date") > F.lit(after)))
            .select("user_id", "business_id", "stars"))


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Each review once, as last edited: ``review_id, business_id, stars``."""
    return (reviews.groupBy("review_id").agg(F.max(F.struct("arrived_at", "stars", "business_id")).alias("r"))
            .select("review_id", "r.business_id", "r.stars"))


def rating_audit(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each business's stated stars and review count beside those of its current reviews."""
    actual = current_reviews(reviews).groupBy("business_id").agg(
        F.avg("stars").alias("actual_stars"), F.count(F.lit(1)).alias("actual_count"))
    stated = businesses.dropDuplicates(["business_id"]).select(
        "business_id", F.col("stars").alias("stated_stars"), F.col("review_count").alias("stated_count"))
    return stated.join(actual, "business_id", "left").select(
        "business_id", "stated_stars", "stated_count", "actual_stars",
        F.coalesce("actual_count", F.lit(0)).alias("actual_count"))


def friend_picks(reviews: DataFrame, businesses: DataFrame, users: DataFrame, n: int = 5,
                 many_followers: int = 1000, many_rated: int = 20) -> DataFrame:
    """For each user, the ``n`` businesses that most friends rated and the user has not reviewed.

    Ties go by the mean of the friends' stars, then by business id.

    Friends with many followers and many rated businesses are stars. Giving all they rated to every
    follower would grow with the square of the input, so users who follow the same
    stars share one ranked list of it. A user reads only the start of that list: ``n``
    places more than there are businesses that the user reviewed or that other friends rated. The
    latter are looked up in the list by their id.
    """
    friend = F.explode(F.array_distinct("friends")).alias("friend")
    friends = materialize(users.dropDuplicates(["user_id"]).select("user_id", friend)
                          .filter(F.col("friend") != F.col("user_id")), "friends")
    rated = materialize(training_ratings(reviews).filter(F.col("stars").isNotNull())
                        .groupBy(F.col("user_id").alias("friend"), "business_id")
                        .agg(F.sum("stars").alias("stars"), F.count(F.lit(1)).alias("ratings"))
                        .join(businesses.select("business_id").distinct(), "business_id", "left_semi"),
                        "rated-by-friends")
    reviewed = reviews.select("user_id", "business_id").distinct()

    def totals(pairs: DataFrame) -> DataFrame:
        return pairs.join(rated, "friend").groupBy("user_id", "business_id").agg(
            F.count(F.lit(1)).alias("friends"), F.sum("stars").alias("stars"), F.sum("ratings").alias("ratings"))

    def frequent(rows: DataFrame, above: int) -> DataFrame:
        return rows.groupBy("friend").count().filter(F.col("count") > above).select("friend")

    stars = materialize(frequent(rated, many_rated).join(frequent(friends, many_followers), "friend"), "stars")
    near = materialize(totals(friends.join(stars, "friend", "left_anti")), "near-picks")
    followed = friends.join(stars, "friend", "left_semi")
    followers = materialize(followed.groupBy("user_id").agg(F.sort_array(F.collect_set("friend")).alias("stars")),
                            "followers")
    # The list of those who follow the same stars goes by the smallest id among them.
    lists = followers.groupBy("stars").agg(F.min("user_id").alias("list"))
    readers = followers.join(lists, "stars").select("user_id", "list")
    best = [F.desc("friends"), F.desc(F.col("stars") / F.col("ratings")), F.asc("business_id")]
    listed = materialize(
        totals(followed.join(lists.select(F.col("list").alias("user_id")), "user_id", "left_semi"))
        .withColumn("place", F.row_number().over(Window.partitionBy("user_id").orderBy(*best)))
        .withColumnRenamed("user_id", "list"), "picks-of-stars")

    sums = ["friends", "stars", "ratings"]
    known = near.join(readers, "user_id", "left").join(
        listed.select("list", "business_id", *[F.col(c).alias(f"listed_{c}") for c in sums]),
        ["list", "business_id"], "left").select(
        "user_id", "business_id", *[(F.col(c) + F.coalesce(f"listed_{c}", F.lit(0))).alias(c) for c in sums])
    passed = (near.select("user_id").unionByName(reviewed.select("user_id"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("passed")))
    places = F.explode(F.sequence(F.lit(1), (F.coalesce("passed", F.lit(0)) + n).cast("int"))).alias("place")
    others = (readers.join(passed, "user_id", "left").select("user_id", "list", places)
              .join(listed, ["list", "place"]).select("user_id", "business_id", *sums)
              .join(near, ["user_id", "business_id"], "left_anti"))
    candidates = known.unionByName(others).join(reviewed, ["user_id", "business_id"], "left_anti")
    return (candidates.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*best)))
            .filter(F.col("rank") <= n)
            .select("user_id", "rank", "business_id", "friends", (F.col("stars") / F.col("ratings")).alias("stars")))


def recent_texts(reviews: DataFrame, after: str = "2016-07-01") -> DataFrame:
    """Review ids and texts dated after ``after`` (text comparison)."""
    return reviews.filter(F.col("date") > F.lit(after)).select("review_id", "text")


def first_n(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows under a total order (nulls first), as a top-k."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
