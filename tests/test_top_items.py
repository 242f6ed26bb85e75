"""The best items of each user against scoring every pair."""

import numpy as np
import pytest

from quayside.operators.top_items import top_items

FACTORS = "id int, features array<float>"


@pytest.mark.parametrize("chunk_items", [100_000, 700])
def test_best_items_equal_scoring_all_pairs(spark, chunk_items):
    chance = np.random.default_rng(1)
    users = chance.normal(size=(300, 6)).astype(np.float32)
    items = (chance.normal(size=(3000, 6)) * chance.exponential(size=(3000, 1))).astype(np.float32)
    items[:40] = items[40:80]  # equal scores
    users[7] = 0
    found = top_items(spark.createDataFrame(list(enumerate(users.tolist())), FACTORS),
                      spark.createDataFrame(list(enumerate(items.tolist())), FACTORS), 5, chunk_items).toPandas()
    scores = users.astype(float) @ items.astype(float).T
    for user, rows in found.sort_values("rank").groupby("user"):
        best = np.lexsort((np.arange(3000), -scores[user]))[:5]
        assert rows["item"].tolist() == best.tolist() and rows["rank"].tolist() == [1, 2, 3, 4, 5]
        np.testing.assert_allclose(rows["score"], scores[user][best], rtol=1e-12)
    assert found.user.nunique() == 300
    skipped = 1 - found.drop_duplicates("user").compared.mean() / 3000
    assert skipped > 0.3


def test_fewer_items_than_asked_for_and_none(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0])], FACTORS)
    items = spark.createDataFrame([(4, [2.0, 5.0]), (9, [-1.0, 0.0])], FACTORS)
    assert [(r.rank, r.item, r.score) for r in top_items(users, items, 5).orderBy("rank").collect()] == [
        (1, 4, 2.0), (2, 9, -1.0)]
    assert top_items(users, items.limit(0)).count() == 0 and top_items(users.limit(0), items).count() == 0
