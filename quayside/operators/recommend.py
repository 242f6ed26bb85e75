"""Business recommendations with implicit-feedback ALS.

Ratings keep their string keys until training; dense integer ids (in key
order, see ``ids``) replace them for MLlib's ALS and are joined back on the
way out, so every result names businesses and users by their own ids.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.ids import dense_ids
from quayside.operators.joins import join_dimension
from quayside.operators.top_items import top_items

# Model settings: implicit preferences from star ratings.
RANK, REG_PARAM, ALPHA, MAX_ITER, SEED = 10, 0.01, 1.0, 5, 42


def business_ids(businesses: DataFrame) -> DataFrame:
    return dense_ids(businesses, "business_id", "item")


def user_ids(users: DataFrame) -> DataFrame:
    return dense_ids(users, "user_id", "user")


def surrogate_ids(business_idx: DataFrame, user_idx: DataFrame) -> DataFrame:
    return (business_idx.select(F.lit("business").alias("kind"),
                                F.col("business_id").alias("key"), F.col("item").alias("id"))
            .unionByName(user_idx.select(F.lit("user").alias("kind"),
                                         F.col("user_id").alias("key"),
                                         F.col("user").alias("id"))))


def indexed_ratings(ratings: DataFrame, user_idx: DataFrame, business_idx: DataFrame) -> DataFrame:
    """``user, item, rating``: ratings of known users and businesses with stars."""
    rated = ratings.filter(F.col("stars").isNotNull()).select("user_id", "business_id", "stars")
    # Id tables have one row per key; broadcast after a row count, so a
    # business with a large share of the ratings never lands in one task.
    with_user = join_dimension(rated, user_idx, "user_id")
    with_item = join_dimension(with_user, business_idx, "business_id")
    return with_item.select("user", "item", F.col("stars").cast("double").alias("rating"))


def indexed_businesses(businesses: DataFrame, business_idx: DataFrame) -> DataFrame:
    details = businesses.select("business_id", "name", "address", "city") \
        .dropDuplicates(["business_id"])
    return business_idx.join(details, "business_id").select("item", "business_id", "name",
                                                            "address", "city")


def fit(ratings: DataFrame, seed: int = SEED) -> ALSModel:
    als = ALS(rank=RANK, regParam=REG_PARAM, alpha=ALPHA, maxIter=MAX_ITER, seed=seed,
              implicitPrefs=True, userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="drop", nonnegative=False, checkpointInterval=2)
    return als.fit(ratings)


def factors(model: ALSModel) -> DataFrame:
    return (model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
            .unionByName(model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")))


def recommend(model: ALSModel, users: DataFrame, n: int = 5) -> DataFrame:
    """``user, rank, item, score``: the top ``n`` items per requested user.

    Users unknown to the model give no rows; already-rated items are not
    excluded. Scores are non-increasing with rank.
    """
    asked = model.userFactors.join(users.select(F.col("user").alias("id")).distinct(), "id", "left_semi")
    return top_items(asked, model.itemFactors, n).drop("compared")


def describe(recs: DataFrame, details: DataFrame) -> DataFrame:
    """Attach business name, address and city; unknown businesses drop out."""
    return (recs.join(details.select("business_id", "name", "address", "city"), "business_id")
            .select("user_id", "rank", "business_id", "score", "name", "address", "city"))


def indexed_users(users: DataFrame, user_idx: DataFrame) -> DataFrame:
    """User name and join date keyed by the users' dense ids."""
    details = users.select("user_id", "name", "yelping_since").dropDuplicates(["user_id"])
    return user_idx.join(details, "user_id").select("user", "user_id", "name", "yelping_since")
