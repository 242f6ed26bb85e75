"""Streaming jobs over made-up files, stopped and restarted from their checkpoints."""

import datetime as dt

from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.messages import to_messages
from quayside.streaming import orders as SO
from quayside.streaming import reviews as SR
from quayside.streaming.common import read_files_stream


def _line(i, tags):
    tag_text = "".join(f"&lt;{t}&gt;" for t in tags)
    return f'<row Id="{i}" PostTypeId="1" CreationDate="2014-07-01T00:00:00.000" Tags="{tag_text}" />'


def _write_lines(spark, path, start, values):
    at = dt.datetime(2017, 6, 1)
    rows = [(start + i, v, at) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.POST_LINE).write.mode("append").parquet(path)


def test_order_stream_waits_for_missing_seq(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def cmds(rows):
        at = dt.datetime(2017, 6, 1)
        return spark.createDataFrame(
            [(o, s, k, "someone", q, "thing" if q else None, p, at) for o, s, k, q, p in rows],
            schemas.ORDER_COMMAND)

    cmds([("o1", 1, "initialize", None, None), ("o1", 3, "submit", None, None)]) \
        .write.mode("append").parquet(source)
    SO.decisions_job(read_files_stream(spark, source, schemas.ORDER_COMMAND), out, ckpt)
    first = SO.read_decisions(spark, out).collect()
    assert [(r["seq"], r["outcome"]) for r in first] == [(1, "accepted")]
    cmds([("o1", 2, "add", 2, 10.0), ("o1", 1, "initialize", None, None)]) \
        .write.mode("append").parquet(source)
    SO.decisions_job(read_files_stream(spark, source, schemas.ORDER_COMMAND), out, ckpt)
    got = sorted((r["seq"], r["outcome"], r["status"], r["total"])
                 for r in SO.read_decisions(spark, out).collect())
    assert got == [(1, "accepted", "open", 0.0), (2, "accepted", "open", 20.0),
                   (3, "accepted", "submitted", 20.0)]


def test_sliding_windows_stream_equals_batch(spark, tmp_path, sf_small):
    from quayside.operators import posts as O
    from quayside.plans import inputs
    lines = inputs.post_lines(spark, sf_small)
    source = str(tmp_path / "src")
    lines.write.parquet(source)
    stream = O.tagged_posts(read_files_stream(spark, source, schemas.POST_LINE),
                            keep=["arrived_at"])
    windows = O.trending_tags(stream, at_least=1)
    query = (windows.writeStream.outputMode("complete").format("memory")
             .queryName("trending_check").option("checkpointLocation", str(tmp_path / "ck"))
             .start())
    query.processAllAvailable()
    query.stop()
    got = sorted(map(tuple, spark.table("trending_check").collect()))
    want = sorted(map(tuple, O.trending_tags(O.tagged_posts(lines, keep=["arrived_at"]),
                                             at_least=1).collect()))
    assert got == want and got


def test_windows_with_a_watermark_equal_the_batch(spark, tmp_path):
    from quayside.operators import posts as O
    start = dt.datetime(2017, 6, 1)
    seconds = [0, 1, 9, 14, 15, 29, 30, 31, 59, 61, 90]
    rows = spark.createDataFrame([(["x", "y"][:1 + s % 2], start + dt.timedelta(seconds=s)) for s in seconds],
                                 "tags array<string>, arrived_at timestamp")
    rows.write.parquet(str(tmp_path / "src"))
    # A slide that does not divide the size, so that slices are shorter than both.
    windows = dict(size="25 seconds", slide="10 seconds", at_least=2)
    SR.run_available(O.trending_tags(read_files_stream(spark, str(tmp_path / "src"), rows.schema),
                                     watermark="5 seconds", **windows),
                     str(tmp_path / "ck"), fmt="parquet", path=str(tmp_path / "out"))
    want = {}
    for s in seconds:
        for w in range(-20, 100, 10):
            if w <= s < w + 25:
                for tag in ["x", "y"][:1 + s % 2]:
                    want[w, tag] = want.get((w, tag), 0) + 1
    want = {(start + dt.timedelta(seconds=w), tag, n) for (w, tag), n in want.items() if n >= 2}
    got = {(r.window_start, r.tag, r.n) for r in O.trending_tags(rows, **windows).collect()}
    closed = {(r.window_start, r.tag, r.n) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == want
    assert closed == {r for r in want if r[0] + dt.timedelta(seconds=25) <= start + dt.timedelta(seconds=85)}


def test_lookups_on_kept_tables(spark, tmp_path):
    from quayside.streaming import reviews as SR
    cities = SR.city_table(spark, str(tmp_path / "cities"), additive=True)
    cities.create()
    cities.add(spark.createDataFrame([("Leeds", 5)], SR.CITY_TOTAL), batch=1)
    cities.add(spark.createDataFrame([("Leeds", 2)], SR.CITY_TOTAL), batch=2)
    cities.add(spark.createDataFrame([("Leeds", 2)], SR.CITY_TOTAL), batch=2)  # replayed
    assert [tuple(r) for r in SR.lookup_city(cities, "Leeds").collect()] == [("Leeds", 7)]
    assert [tuple(r) for r in SR.lookup_city(cities, "York").collect()] == [("York", 0)]
    windows = SR.window_table(spark, str(tmp_path / "windows"))
    windows.create()
    start = dt.datetime(1970, 1, 1)
    rows = [(start, "Cafe", 9), (start + dt.timedelta(seconds=10), "Cafe", 5),
            (start, "Deli", 1)]
    windows.upsert(spark.createDataFrame(rows, SR.WINDOW_TOTAL), batch=1)
    both = SR.lookup_windows(windows, "Cafe", start, start + dt.timedelta(seconds=10))
    assert [r["stars"] for r in both.collect()] == [9, 5]
    none = SR.lookup_windows(windows, "Cafe", start + dt.timedelta(seconds=1),
                             start + dt.timedelta(seconds=9))
    assert none.count() == 0


def test_order_stream_in_scrambled_order_equals_batch(spark, tmp_path, sf_small):
    import random
    from quayside.operators import orders as O
    from quayside.plans import inputs
    cmds = inputs.order_commands(spark, sf_small)
    rows = cmds.collect()
    rng = random.Random(7)
    scrambled = rows + rng.sample(rows, len(rows) // 10)  # some delivered twice
    rng.shuffle(scrambled)
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    third = len(scrambled) // 3
    for part in (scrambled[:third], scrambled[third:2 * third], scrambled[2 * third:]):
        spark.createDataFrame(part, schemas.ORDER_COMMAND).write.mode("append").parquet(source)
        SO.decisions_job(read_files_stream(spark, source, schemas.ORDER_COMMAND), out, ckpt)
    got = sorted(map(tuple, SO.read_decisions(spark, out).collect()))
    want = O.decide(cmds, 100.0).collect()
    # Only commands whose lower seqs all exist can be decided by the stream.
    seqs = {}
    for r in cmds.select("order_id", "seq").distinct().collect():
        seqs.setdefault(r["order_id"], set()).add(r["seq"])
    decidable = [tuple(r) for r in want if all(s in seqs[r["order_id"]] for s in range(1, r["seq"]))]
    assert got == sorted(decidable)


def test_latest_table_orders_tombstones_by_offset(spark, tmp_path):
    from quayside.streaming import reviews as SR
    source = str(tmp_path / "src")
    at = dt.datetime(2017, 6, 1)

    def msgs(rows):
        # Made-up changelog messages: (key, value or None for a tombstone, offset).
        return spark.createDataFrame(
            [(k.encode(), None if v is None else v.encode(), "businesses", 0, o, at)
             for k, v, o in rows], schemas.MESSAGE)

    doc = '{{"business_id": "{k}", "name": "{n}", "type": "business"}}'
    msgs([("b1", doc.format(k="b1", n="new"), 10), ("b2", doc.format(k="b2", n="x"), 3)]) \
        .write.mode("append").parquet(source)
    job = SR.dimension_history_job
    job(read_files_stream(spark, source, schemas.MESSAGE), "businesses", str(tmp_path / "h"),
        str(tmp_path / "ck"), latest_path=str(tmp_path / "latest"))
    # A late tombstone for b1 (older offset) and a newer one for b2.
    msgs([("b1", None, 5), ("b2", None, 4)]).write.mode("append").parquet(source)
    job(read_files_stream(spark, source, schemas.MESSAGE), "businesses", str(tmp_path / "h"),
        str(tmp_path / "ck"), latest_path=str(tmp_path / "latest"))
    rows = SR.latest_table(spark, "businesses", str(tmp_path / "latest")).read().collect()
    assert [(r["business_id"], r["name"], r["offset"]) for r in rows] == [("b1", "new", 10)]


def test_late_review_updates_its_window(spark, tmp_path):
    from quayside.plans.inputs import REVIEW_TABLE
    from quayside.streaming import reviews as SR
    businesses = spark.createDataFrame([("b1", "Cafe", "Leeds", 5)],
                                       "business_id string, name string, city string, review_count bigint")
    for c, t in (("address", "string"), ("latitude", "double"), ("longitude", "double"),
                 ("postal_code", "string")):
        businesses = businesses.withColumn(c, F.lit(None).cast(t))
    users = spark.createDataFrame([("u1", "2015-01-01", 4.0, 1, "someone")],
                                  "user_id string, yelping_since string, average_stars double, fans bigint, name string")
    start = dt.datetime(2017, 6, 1)

    def reviews(rows):
        return spark.createDataFrame(
            [("b1", 0, "2017-01-01", 0, rid, stars, "t", "review", 0, "u1", start + dt.timedelta(seconds=s))
             for rid, stars, s in rows], REVIEW_TABLE)

    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "ck")
    reviews([("r1", 5, 1), ("r2", 4, 25)]).write.mode("append").parquet(source)
    SR.business_windows_job(read_files_stream(spark, source, REVIEW_TABLE), businesses, users, table, ckpt)
    reviews([("r3", 3, 2)]).write.mode("append").parquet(source)  # arrives late for window 0
    SR.business_windows_job(read_files_stream(spark, source, REVIEW_TABLE), businesses, users, table, ckpt)
    got = sorted((r["window_start"], r["stars"]) for r in SR.window_table(spark, table).read().collect())
    assert got == [(start, 8), (start + dt.timedelta(seconds=20), 4)]


def test_review_totals_follow_a_business_that_moves(spark, tmp_path):
    def path(name):
        return str(tmp_path / name)

    def at(minute):
        return dt.datetime(2017, 6, 1, 12, minute)

    def row(schema, **values):
        return tuple(values.get(name) for name in schema.fieldNames())

    shop = dict(business_id="b", name="Shop", review_count=5)
    businesses = spark.createDataFrame([row(schemas.BUSINESS, city="Old Town", **shop)], schemas.BUSINESS)
    users = spark.createDataFrame([row(schemas.USER, user_id="u", yelping_since="2010-01-01")], schemas.USER)
    moved = spark.createDataFrame([row(schemas.BUSINESS, city="New Town", **shop)], schemas.BUSINESS)
    message = [F.lit("businesses").alias("topic"), F.lit(0).alias("partition"),
               F.lit(1).cast("long").alias("offset"), F.lit(at(30)).alias("timestamp")]
    to_messages(moved, "business_id", schemas.BUSINESS.fieldNames(), extra=message) \
        .write.parquet(path("business-topic"))
    changes = spark.read.parquet(path("business-topic"))
    SR.dimension_history_job(read_files_stream(spark, path("business-topic"), changes.schema), "businesses",
                             path("business-history"), path("history-checkpoint"))

    def arrive(minute, review_id, stars, value=None):
        review = spark.createDataFrame([row(schemas.REVIEW, review_id=review_id, business_id="b", user_id="u",
                                            stars=stars)], schemas.REVIEW)
        sent = to_messages(review, "business_id", schemas.REVIEW.fieldNames(),
                           extra=[F.lit(at(minute)).alias("timestamp")])
        if value is not None:
            sent = sent.withColumn("value", F.lit(value))
        sent.write.mode("append").parquet(path("review-topic"))
        SR.review_totals_job(read_files_stream(spark, path("review-topic"), sent.schema), businesses, users,
                             path("business-history"), path("user-history"), path("enriched"),
                             path("rejected"), path("cities"), path("windows"), path("checkpoint"))

    arrive(10, "r1", 3)
    arrive(40, "r2", 4)
    arrive(20, "r3", 1)  # late, but sent before the move
    arrive(50, "r4", 1, value=bytearray(b"not JSON"))
    cities = SR.city_table(spark, path("cities"), additive=True).read()
    assert sorted(tuple(r) for r in cities.collect()) == [("New Town", 4), ("Old Town", 4)]
    assert spark.read.parquet(path("rejected")).count() == 1
