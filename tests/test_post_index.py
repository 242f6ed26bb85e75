"""The title index and id lookups against scans of all posts."""

import random

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.plans.posts import stored_posts
from quayside.sources.post_index import PostIndex


def posts(spark, *rows):
    return spark.createDataFrame([(i, "Question", title, 0) for i, title in rows], schemas.LABELLED_POST)


@pytest.fixture(scope="module")
def index(spark, sf_small, tmp_path_factory):
    stored = PostIndex(spark, str(tmp_path_factory.mktemp("posts")))
    stored.upsert(stored_posts(spark, sf_small))
    return stored


def test_searches_find_what_a_scan_finds(index):
    titles = {row.postid: row.title.upper() for row in index.posts().collect()}
    chance, keywords = random.Random(2), ["", "%", "_", "é", "no subject", "How To", "zzz", "aaaa", "\\", "'"]
    for size in (1, 2, 3, 4, 9):
        for title in chance.sample(sorted(titles.values()), 8):
            at = chance.randrange(len(title))
            keywords.append(title[at:at + size].lower())
    found = {(row.keyword, row.postid) for row in index.search(keywords).collect()}
    assert found == {(k, i) for k in keywords for i, title in titles.items() if k.upper() in title}


def test_only_matching_postings_are_read(spark, index):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = index.candidates(["stream", "%"])._jdf.queryExecution().toString()
    assert "PushedFilters" in plan and "StringStartsWith(gram,%)" in plan and "EqualTo(gram,STR)" in plan
    assert index.candidates(["stream"]).count() < 0.2 * index.posts().count()


def test_lookups(spark, index):
    ids = [row.postid for row in index.posts().select("postid").orderBy("postid").collect()]
    asked = spark.createDataFrame([(i,) for i in [*ids[::9], ids[0], -5, None]], "postid bigint")
    found = index.lookup(asked)
    assert sorted(row.postid for row in found.collect()) == ids[::9]
    assert "In(postid" in found._jdf.queryExecution().toString()
    assert index.lookup(asked.limit(0)).count() == 0


def test_changes_keep_the_index_current(spark, tmp_path):
    far = 5_000_000_000
    stored = PostIndex(spark, str(tmp_path))
    assert stored.posts().count() == 0 and stored.search(["a"]).count() == 0
    stored.upsert(posts(spark, (1, "ONE TWO"), (2, "TWO"), (far, "TWO FAR")))
    stored.upsert(posts(spark, (2, "THREE"), (3, "ß")))
    stored.delete(spark.createDataFrame([(far,), (77,)], "postid bigint"))
    for _ in range(2):  # repeating a change alters nothing
        stored.upsert(posts(spark, (1, "ONE")))
        assert {(r.keyword, r.postid) for r in stored.search(["two", "one", "ee", "SS"]).collect()} == {
            ("one", 1), ("ee", 2), ("SS", 3)}
    again = PostIndex(spark, str(tmp_path))  # opening it again keeps the posts
    assert sorted(r.postid for r in again.posts().collect()) == [1, 2, 3]
    assert again.posts().filter(F.col("postid") == far).count() == 0
