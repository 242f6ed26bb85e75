import os

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators import messages as M
from quayside.plans import inputs
from quayside.plans import messages as P
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

CASES = [
    (P.latest_businesses, P.LATEST_BUSINESSES_SQL),
    (P.latest_users, P.LATEST_USERS_SQL),
    (P.decode_versioned_employees, P.DECODE_VERSIONED_EMPLOYEES_SQL),
    (P.read_topic, P.READ_TOPIC_SQL),
    (P.business_topic_sync, P.BUSINESS_TOPIC_SYNC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_business_round_trip(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    msgs = P.business_messages(spark, path).withColumn("topic", F.lit("businesses"))
    back, bad = M.decode_entities(msgs, schemas.BUSINESS, schemas.BUSINESS_LIST_FIELDS)
    assert bad.count() == 0
    src = inputs.businesses(spark, path).select(
        *[M.empty_to_null(F.col(c), c) if c in schemas.BUSINESS_LIST_FIELDS else F.col(c)
          for c in schemas.BUSINESS_FIELDS])
    assert spark_rows(back) == spark_rows(src)


@pytest.mark.parametrize("job,table,schema", [
    (P.review_messages, "reviews", schemas.REVIEW),
    (P.user_messages, "reviewers", schemas.USER),
])
def test_entity_round_trip(spark, job, table, schema):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    msgs = job(spark, path)
    back, bad = M.decode_values(msgs, schema)
    assert bad.count() == 0
    src = spark.read.parquet(os.path.join(path, f"{table}.parquet")).select(*schema.fieldNames())
    assert spark_rows(back) == spark_rows(src)


def test_employee_frames_round_trip(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    framed = P.versioned_employee_messages(spark, path)
    rows, bad = P.decode_employees(framed.withColumn("offset", F.lit(0)).withColumn(
        "partition", F.lit(0)))
    assert bad.count() == 0
    fields = schemas.EMPLOYEE_V2.fieldNames()
    assert spark_rows(rows.select(*fields)) == spark_rows(
        P.decode_versioned_employees(spark, path).select(*fields))


def test_employee_quarantine(spark):
    # Made-up frames: wrong magic byte, unknown schema id, broken body, good one.
    good = b"\x00\x00\x00\x00\x01" + b'{"firstName": "A", "lastName": "B", "age": 3, "phoneNumber": "1"}'
    rows = [(b"\x01\x00\x00\x00\x01{}",), (b"\x00\x00\x00\x00\x63{}",), (b"\x00\x00\x00\x00\x02{oops",),
            (good,), (None,)]
    df = spark.createDataFrame(rows, "value binary").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(0).cast("bigint").alias("offset"),
        F.lit(0).alias("partition"))
    out, bad = P.decode_employees(df)
    assert [r["firstName"] for r in out.collect()] == ["A"]
    assert sorted(r["reason"] for r in bad.collect()) == [
        "bad header", "bad header", "undecodable body", "unknown schema id"]


def test_published_changes_leave_nothing_to_change(spark, odd_dir, tmp_path):
    P.business_topic_sync(spark, odd_dir, str(tmp_path))
    businesses = inputs.businesses(spark, odd_dir)
    topic = inputs.feed_messages(spark, odd_dir).filter("topic = 'businesses'")
    # The published messages come after those that the topic had before.
    published = spark.read.parquet(str(tmp_path / "businesses")).select(*topic.columns)
    later = published.withColumn("offset", F.col("offset") + 1_000_000)
    assert later.count() > 0
    assert M.entity_changes(businesses, topic.unionByName(later), schemas.BUSINESS, "business_id").count() == 0


def test_tips_and_checkins_come_back_unchanged(spark, tmp_path):
    tips = [("b", "2017-01-01", 2, "  two\nlines é ", "tip", "u"), ("b", None, None, "", "tip", None)]
    checkins = [("b", ["Mon 9", None, "Fri 1"], "checkin"), ("c", [], "checkin"), ("c", [], "checkin")]
    rows = P.publish_visits(spark.createDataFrame(tips, schemas.TIP),
                            spark.createDataFrame(checkins, schemas.CHECKIN), str(tmp_path)).collect()
    assert all(bytes(r.key).decode() == r.business_id for r in rows)
    of_kind = {kind: sorted((tuple(r[f] for f in schema.fieldNames()) for r in rows if r.topic == kind), key=repr)
               for kind, schema in (("tip", schemas.TIP), ("checkin", schemas.CHECKIN))}
    assert of_kind == {"tip": sorted(tips, key=repr), "checkin": sorted(checkins, key=repr)}
