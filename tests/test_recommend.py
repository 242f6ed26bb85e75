import os

import pytest

from quayside.operators import recommend as R
from quayside.plans import recommend as P
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("job,sql", [
    (P.surrogate_ids, P.SURROGATE_IDS_SQL),
    (P.indexed_ratings, P.INDEXED_RATINGS_SQL),
    (P.indexed_businesses, P.INDEXED_BUSINESSES_SQL),
], ids=["surrogate_ids", "indexed_ratings", "indexed_businesses"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), sql)


def test_planted_groups_rank_own_items_first(spark):
    # Two made-up user groups rating disjoint item sets, every user rating most of its set.
    rows = []
    for u in range(20):
        items = range(0, 10) if u < 10 else range(10, 20)
        rows += [(u, i, 5.0) for i in items if (u + i) % 4]
    ratings = spark.createDataFrame(rows, "user int, item int, rating double")
    model = R.fit(ratings)
    users = spark.createDataFrame([(0,), (15,), (99,)], "user int")
    recs = R.recommend(model, users, 5).collect()
    assert {r["user"] for r in recs} == {0, 15}
    for r in recs:
        own = range(0, 10) if r["user"] < 10 else range(10, 20)
        assert r["item"] in own
    for u in (0, 15):
        scores = [r["score"] for r in sorted((r for r in recs if r["user"] == u),
                                             key=lambda r: r["rank"])]
        assert scores == sorted(scores, reverse=True) and len(scores) == 5


def test_recommend_job_laws(spark, sf_small):
    out = P.business_recommendations(spark, sf_small).collect()
    assert out
    per_user = {}
    for r in out:
        per_user.setdefault(r["user_id"], []).append(r)
    for rows in per_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r["business_id"] for r in rows}) == len(rows)
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
