import pytest

from quayside.plans import reviews as P
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (P.reviews_with_business, P.REVIEWS_WITH_BUSINESS_SQL),
    (P.enriched_reviews, P.ENRICHED_REVIEWS_SQL),
    (P.established_reviews, P.ESTABLISHED_REVIEWS_SQL),
    (P.stars_by_city, P.STARS_BY_CITY_SQL),
    (P.city_stars, P.CITY_STARS_SQL),
    (P.stars_by_business_window, P.STARS_BY_BUSINESS_WINDOW_SQL),
    (P.training_ratings, P.TRAINING_RATINGS_SQL),
    (P.recent_review_texts, P.RECENT_REVIEW_TEXTS_SQL),
    (P.business_rating_audit, P.BUSINESS_RATING_AUDIT_SQL),
    (P.friend_picks, P.FRIEND_PICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), sql)


def test_shuffle_fallback_on_skewed_reviews(spark, sf_small):
    from quayside.operators import reviews as R
    from quayside.operators.joins import BROADCAST_CONF
    from quayside.plans import inputs
    from pyspark.sql import functions as F
    reviews = inputs.reviews(spark, sf_small)
    hot = reviews.first()["business_id"]
    # Made-up skew: the reviews again, all moved onto one business.
    skewed = reviews.unionByName(reviews.withColumn("business_id", F.lit(hot)))
    businesses, users = inputs.businesses(spark, sf_small), inputs.users(spark, sf_small)
    broadcast = sorted(map(tuple, R.stars_by_city(R.established_reviews(
        R.enrich(skewed, businesses, users))).collect()))
    spark.conf.set(BROADCAST_CONF, "0")
    try:
        shuffled = sorted(map(tuple, R.stars_by_city(R.established_reviews(
            R.enrich(skewed, businesses, users))).collect()))
    finally:
        spark.conf.unset(BROADCAST_CONF)
    assert shuffled == broadcast


def test_friend_picks_share_what_popular_friends_rated(spark, sf_small):
    from quayside.operators import reviews as R
    from quayside.plans import inputs
    tables = (inputs.reviews(spark, sf_small), inputs.businesses(spark, sf_small), inputs.users(spark, sf_small))
    # With these bounds most friends count as popular.
    assert_same(R.friend_picks(*tables, many_followers=1, many_rated=0), duck(sf_small), P.FRIEND_PICKS_SQL)


def test_friend_picks_read_on_past_reviewed_businesses(spark):
    from pyspark.sql import functions as F
    from quayside.operators import reviews as R
    # Made up for the test: 2,000 users with one friend, who rated 500 businesses. One of them reviewed the first 20.
    businesses = spark.range(500).select(F.format_string("b%03d", "id").alias("business_id"))
    reviews = businesses.select(F.lit("star").alias("user_id"), "business_id", F.lit(5).alias("useful"),
                                F.lit("2010-01-01").alias("date"), F.lit(4).cast("long").alias("stars"))
    reviews = reviews.unionByName(reviews.filter("business_id < 'b020'").withColumns(
        {"user_id": F.lit("u0007"), "useful": F.lit(0)}))
    users = spark.range(2000).select(F.format_string("u%04d", "id").alias("user_id"),
                                     F.array(F.lit("star")).alias("friends"))
    picks = R.friend_picks(reviews, businesses, users).collect()
    assert len(picks) == 10_000
    assert {r.business_id for r in picks if r.user_id != "u0007"} == {f"b{i:03d}" for i in range(5)}
    assert {r.business_id for r in picks if r.user_id == "u0007"} == {f"b{i:03d}" for i in range(20, 25)}
