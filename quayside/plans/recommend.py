"""Recommendation jobs: dense ids, indexed ratings, ALS model, top businesses.

The fitted model is saved with its id mappings under the shared checkpoint
folder and reused by later queries of the same session, until one of the
tables it was fitted on changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from quayside.operators import recommend as R
from quayside.operators.reviews import training_ratings
from quayside.plans import inputs
from quayside.session import new_work_dir
from quayside.sources.tables import table_version


@dataclass
class Recommender:
    model: ALSModel
    users: DataFrame       # user_id, user
    businesses: DataFrame  # business_id, item
    ratings: DataFrame     # user, item, rating
    location: str


_TABLES = ("reviews", "businesses", "reviewers")
_FITTED: dict[tuple, tuple[list, Recommender]] = {}  # with the versions of its tables


def _ids(spark, folder):
    return (R.business_ids(inputs.businesses(spark, folder)),
            R.user_ids(inputs.users(spark, folder)))


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids of every business and user key, in key order."""
    biz, usr = _ids(spark, folder)
    return R.surrogate_ids(biz, usr)


def indexed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    biz, usr = _ids(spark, folder)
    ratings = training_ratings(inputs.reviews(spark, folder))
    return R.indexed_ratings(ratings, usr, biz)


def indexed_businesses(spark: SparkSession, folder: str) -> DataFrame:
    businesses = inputs.businesses(spark, folder)
    return R.indexed_businesses(businesses, R.business_ids(businesses))


def indexed_users(spark: SparkSession, folder: str) -> DataFrame:
    users = inputs.users(spark, folder)
    return R.indexed_users(users, R.user_ids(users))


def fit_recommender_model(spark: SparkSession, folder: str, seed: int = R.SEED) -> Recommender:
    key = (spark.sparkContext.applicationId, folder, seed)
    versions = [table_version(spark, folder, name) for name in _TABLES]
    if key not in _FITTED or _FITTED[key][0] != versions:
        location = new_work_dir(spark, "recommender")
        biz, usr = _ids(spark, folder)
        biz.write.mode("overwrite").parquet(f"{location}/business_ids")
        usr.write.mode("overwrite").parquet(f"{location}/user_ids")
        biz = spark.read.parquet(f"{location}/business_ids")
        usr = spark.read.parquet(f"{location}/user_ids")
        ratings = R.indexed_ratings(training_ratings(inputs.reviews(spark, folder)), usr, biz)
        ratings.write.mode("overwrite").parquet(f"{location}/ratings")
        ratings = spark.read.parquet(f"{location}/ratings")
        model = R.fit(ratings, seed)
        model.write().overwrite().save(f"{location}/model")
        _FITTED[key] = versions, Recommender(ALSModel.load(f"{location}/model"), usr, biz, ratings,
                                             location)
    return _FITTED[key][1]


def fit_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Train the recommender; returns its user and item factors."""
    return R.factors(fit_recommender_model(spark, folder).model)


def _recommend(spark, folder, users, n):
    rec = fit_recommender_model(spark, folder)
    if users is None:
        wanted = rec.ratings.select("user").distinct()
    else:
        asked = spark.createDataFrame([(u,) for u in users], "user_id string")
        wanted = asked.join(rec.users, "user_id").select("user")
    recs = R.recommend(rec.model, wanted, n)
    return (recs.join(rec.users, "user").join(rec.businesses, "item")
            .select("user_id", "rank", "business_id", "score"))


def recommend_businesses(spark: SparkSession, folder: str, users: list[str] | None = None,
                         n: int = 5) -> DataFrame:
    """Top ``n`` businesses for each requested user (default: every rated user)."""
    return _recommend(spark, folder, users, n)


def describe_recommendations(spark: SparkSession, folder: str, recs: DataFrame | None = None
                             ) -> DataFrame:
    """Recommendations with business name, address and city attached."""
    if recs is None:
        recs = recommend_businesses(spark, folder)
    return R.describe(recs, indexed_businesses(spark, folder))


def business_recommendations(spark: SparkSession, folder: str, users: list[str] | None = None,
                             n: int = 5) -> DataFrame:
    """Whole job: ratings → ids → ALS → described top businesses per user."""
    return R.describe(_recommend(spark, folder, users, n), indexed_businesses(spark, folder))


SURROGATE_IDS_SQL = """
SELECT 'business' AS kind, business_id AS key,
       CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS id
FROM (SELECT DISTINCT business_id FROM businesses WHERE business_id IS NOT NULL)
UNION ALL
SELECT 'user', user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT user_id FROM reviewers WHERE user_id IS NOT NULL)
"""

INDEXED_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user, user_id, name, yelping_since
FROM (SELECT DISTINCT user_id, name, yelping_since FROM reviewers WHERE user_id IS NOT NULL)
"""

INDEXED_RATINGS_SQL = """
WITH b AS (SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS item
           FROM (SELECT DISTINCT business_id FROM businesses WHERE business_id IS NOT NULL)),
u AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS "user"
      FROM (SELECT DISTINCT user_id FROM reviewers WHERE user_id IS NOT NULL))
SELECT u."user", b.item, CAST(r.stars AS DOUBLE) AS rating
FROM reviews r JOIN u ON r.user_id = u.user_id JOIN b ON r.business_id = b.business_id
WHERE r.useful > 3 AND r.date > '2007-01-01' AND r.stars IS NOT NULL
"""

INDEXED_BUSINESSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS item,
       business_id, name, address, city
FROM (SELECT DISTINCT business_id, name, address, city FROM businesses WHERE business_id IS NOT NULL)
"""
