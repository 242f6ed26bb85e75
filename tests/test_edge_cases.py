"""Hand-worked cases: post parsing, review totals and windows, changelogs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators import posts as O
from quayside.operators import reviews as R
from quayside.operators.changelog import latest_by_key

# A small made-up dump: header, wrapper and record lines, some of them broken.
DUMP = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="1" PostTypeId="1" CreationDate="2014-07-01T00:00:00.000" Title="Q &amp; a" Tags="&lt;storm&gt;&lt;c#&gt;" />',
    '  <row Id="2" PostTypeId="2" CreationDate="2014-07-31T23:59:59.999" />',
    '  <row Id="3" PostTypeId="1" CreationDate="2014-08-01T00:00:00.000" Title=" x " Tags="&lt;storm&gt;" />',
    '  <row Id="4" PostTypeId="1" CreationDate="2014-08-02T00:00:00.000" Title="" Tags="&lt;storm&gt;" />',
    '  <row Id="5" PostTypeId="5" CreationDate="2014-08-03T00:00:00.000" Tags="&lt;storm&gt;" />',
    '  <row Id="6" PostTypeId="1" CreationDate="2014-08-04T00:00:00.000" Title="y" Tags="&lt;apache-storm&gt;" />',
    '  <row Id="x" PostTypeId="1" CreationDate="2014-08-05T00:00:00.000" />',
    '  <row Id="8" PostTypeId="1" CreationDate="2014-13-01T00:00:00.000" />',
    '  <row Id="9" PostTy',
    '  <row Id="10" PostTypeId="1" CreationDate="2014-08-06T00:00:00.000" /> trailing',
    '  <row Id="11" PostTypeId="1" CreationDate="2014-08-06 00:00:00" />',
    "</posts>",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(DUMP)], "line_no bigint, value string")


def test_parse_accepts_and_rejects(lines):
    posts = {r["postid"]: r for r in O.tagged_posts(lines).collect()}
    assert sorted(posts) == [1, 2, 3, 4, 5, 6]
    assert posts[1]["tags"] == ["storm", "c#"]
    assert posts[2]["tags"] == []
    assert posts[1]["creationdate"] == int(dt.datetime(2014, 7, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rejected = sorted(r["line_no"] for r in O.rejected_lines(lines).collect())
    assert rejected == [9, 10, 11, 12, 13]


def test_month_tag_and_timeline(lines):
    posts = O.tagged_posts(lines)
    assert sorted(r["postid"] for r in O.posts_in_month(posts, "2014-07").collect()) == [1, 2]
    assert sorted(r["postid"] for r in O.questions_with_tag(posts, "storm").collect()) == [1, 3, 4]
    assert [r["postid"] for r in O.search_by_tag(posts, "storm").collect()] == [1, 3, 4, 5]
    timeline = O.tag_timeline(posts, "storm")
    assert [tuple(r) for r in timeline.collect()] == [("2014-07", 1), ("2014-08", 2)]
    assert [tuple(r) for r in O.busiest_month(timeline).collect()] == [("2014-08", 2)]
    assert [tuple(r) for r in O.quietest_month(timeline).collect()] == [("2014-07", 1)]
    assert O.busiest_month(O.tag_timeline(posts, "nothing")).count() == 0


def test_labels_and_titles(lines):
    labelled = O.label_posts(O.titled_posts(lines)).orderBy("postid").collect()
    assert [r["title"] for r in labelled] == ["Q & A", "no subject", " X ", "no subject", "Y"]
    assert {r["posttype"] for r in labelled} == {"Question", "Answer"}


def test_trending_tags_six_windows(spark):
    at = dt.datetime(2017, 6, 1, 0, 0, 5)
    rows = [(i, 1, ["x"], 0, at) for i in range(9)] + [(100 + i, 1, ["y"], 0, at) for i in range(10)]
    posts = spark.createDataFrame(rows, "postid bigint, typeid int, tags array<string>, creationdate bigint, arrived_at timestamp")
    out = O.trending_tags(posts).collect()
    assert {r["tag"] for r in out} == {"y"} and len(out) == 6


def _review_fixture(spark):
    businesses = spark.createDataFrame(
        [("b1", "Cafe", "Leeds", 5), ("b2", "Cafe", "York", 0)],
        "business_id string, name string, city string, review_count bigint") \
        .withColumn("address", F.lit("")).withColumn("latitude", F.lit(0.0)) \
        .withColumn("longitude", F.lit(0.0)).withColumn("postal_code", F.lit(""))
    users = spark.createDataFrame([("u1", "2015-12-31"), ("u2", "2016-01-01")],
                                  "user_id string, yelping_since string") \
        .withColumn("average_stars", F.lit(4.0)).withColumn("fans", F.lit(1).cast("bigint")) \
        .withColumn("name", F.lit("someone"))
    epoch = dt.datetime(1970, 1, 1)
    rows = [("r1", "b1", "u1", 5, 0), ("r2", "b1", "u2", 4, 9999), ("r3", "b2", "u1", 3, 10000),
            ("r4", "b9", "u1", 2, 10001), ("r5", "b1", "u9", 1, 10002), ("r6", "b1", "u1", 2, 19999)]
    reviews = spark.createDataFrame(
        [(r, b, u, s, epoch + dt.timedelta(milliseconds=ms), "2017-01-01", "t")
         for r, b, u, s, ms in rows],
        "review_id string, business_id string, user_id string, stars bigint, arrived_at timestamp, date string, text string")
    return reviews, businesses, users


def test_city_totals_and_windows(spark):
    reviews, businesses, users = _review_fixture(spark)
    enriched = R.enrich(reviews, businesses, users, keep=["arrived_at"])
    assert sorted(r["review_id"] for r in enriched.collect()) == ["r1", "r2", "r3", "r6"]
    totals = R.stars_by_city(R.established_reviews(enriched))
    assert [tuple(r) for r in totals.collect()] == [("Leeds", 7)]
    assert [tuple(r) for r in R.city_total(totals, "York").collect()] == [("York", 0)]
    windows = R.stars_by_business_window(enriched)
    got = sorted((r["window_start"], r["business_name"], r["stars"]) for r in windows.collect())
    assert got == [(dt.datetime(1970, 1, 1), "Cafe", 9), (dt.datetime(1970, 1, 1, 0, 0, 10), "Cafe", 5)]
    both = R.business_stars_range(windows, "Cafe", dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1, 0, 0, 10))
    assert both.count() == 2
    none = R.business_stars_range(windows, "Cafe", dt.datetime(1970, 1, 1, 0, 0, 0, 1000),
                                  dt.datetime(1970, 1, 1, 0, 0, 9, 999000))
    assert none.count() == 0


def test_latest_by_key_applies_deletes(spark):
    changes = spark.createDataFrame([("a", 1, "v1"), ("a", 2, "v2"), ("b", 1, "v1"), ("b", 2, None)],
                                    "k string, o int, v string")
    out = latest_by_key(changes, "k", "o", deleted=F.col("v").isNull())
    assert [tuple(r) for r in out.collect()] == [("a", 2, "v2")]


def test_business_list_fields_round_trip(spark):
    from quayside.operators import messages as M
    rows = [("b1", None), ("b2", []), ("b3", ["a"])]
    df = spark.createDataFrame(rows, "business_id string, categories array<string>")
    for c in schemas.BUSINESS_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(schemas.BUSINESS[c].dataType))
    msgs = M.to_messages(df, "business_id", schemas.BUSINESS_FIELDS, schemas.BUSINESS_LIST_FIELDS)
    back, bad = M.decode_entities(msgs, schemas.BUSINESS, schemas.BUSINESS_LIST_FIELDS)
    assert bad.count() == 0
    got = {r["business_id"]: r["categories"] for r in back.collect()}
    assert got == {"b1": None, "b2": None, "b3": ["a"]}


def test_asof_paths_agree(spark):
    from quayside.operators import asof
    # Made-up versions: key k1 changes often (a hot key), k2 twice, k3 is deleted.
    base = [("k1", asof.BEGINNING, -1, True, "k1-base"), ("k2", asof.BEGINNING, -1, True, "k2-base")]
    msgs = [("k1", i * 1_000_000, i, True, f"k1-v{i}") for i in range(1, 40)]
    msgs += [("k1", 5_000_000, 100, True, "k1-late"),  # newest offset, older time
             ("k2", 30_000_000, 3, True, "k2-v3"), ("k2", 20_000_000, 7, False, None),
             ("k3", 0, 1, True, "k3-v1"), ("k3", 10_000_000, 2, False, None)]
    versions = spark.createDataFrame(base + msgs, "k string, __vt bigint, __vo bigint, present boolean, p string")
    epoch = dt.datetime(1970, 1, 1)
    facts = spark.createDataFrame(
        [(f"f{i}", k, epoch + dt.timedelta(seconds=s)) for i, (k, s) in enumerate(
            [(k, s) for k in ("k1", "k2", "k3", "k9") for s in (0, 4, 5, 12, 25, 35, 100)])],
        "fid string, k string, at timestamp")
    fast = asof.asof_join(facts, versions, "k", "at", "__vt", "__vo", ["p"], bucket_seconds=7)
    slow = asof.asof_join(facts, versions, "k", "at", "__vt", "__vo", ["p"], bucket_seconds=7,
                          max_broadcast_rows=0)
    got = sorted(map(tuple, fast.collect()))
    assert got == sorted(map(tuple, slow.collect()))
    seen = {(r[1], int((r[2] - epoch).total_seconds())): r[3] for r in got}
    assert seen[("k1", 4)] == "k1-v4" and seen[("k1", 5)] == "k1-late" and seen[("k1", 100)] == "k1-late"
    assert seen[("k2", 12)] == "k2-base" and ("k2", 25) not in seen and ("k2", 35) not in seen
    assert seen[("k3", 4)] == "k3-v1" and ("k3", 12) not in seen
    assert not any(k == "k9" for k, _ in seen)
