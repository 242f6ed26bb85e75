"""Sources and sinks: topic folders, JSON-lines files, SQL registration."""

from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.sql import register_functions, register_table, sql
from quayside.sources.files import read_entity
from quayside.sources.tables import table_version
from quayside.sources.topics import read_topic, write_topic, write_topic_stream
from quayside.streaming.common import read_files_stream


def _messages(spark, n, prefix="k"):
    rows = [((f"{prefix}{i % 5}").encode(), f"v{i}".encode()) for i in range(n)]
    rows.append((None, b"no key"))
    return spark.createDataFrame(rows, "key binary, value binary")


def test_topic_round_trip_and_partitions(spark, tmp_path):
    location = str(tmp_path / "topics")
    msgs = _messages(spark, 40)
    write_topic(msgs, location, "t1", partitions=4)
    write_topic(_messages(spark, 10, "z"), location, "t1", partitions=4)
    back = read_topic(spark, location, "t1")
    assert back.count() == 52
    by_key = back.filter(F.col("key").isNotNull()).groupBy("key").agg(
        F.countDistinct("partition").alias("p"))
    assert by_key.filter("p > 1").count() == 0
    assert back.select("partition", "offset").distinct().count() == 52
    assert sorted(map(tuple, back.select("key", "value").collect()), key=repr) == sorted(
        map(tuple, msgs.unionByName(_messages(spark, 10, "z")).collect()), key=repr)


def test_latest_stream_sees_only_new_messages(spark, tmp_path):
    location = str(tmp_path / "topics")
    write_topic(_messages(spark, 8), location, "t2", partitions=2)
    stream = read_topic(spark, location, "t2", start="latest", stream=True)
    query = (stream.writeStream.format("memory").queryName("latest_check")
             .option("checkpointLocation", str(tmp_path / "ck")).start())
    query.processAllAvailable()
    write_topic(_messages(spark, 3, "new"), location, "t2", partitions=2)
    query.processAllAvailable()
    query.stop()
    values = sorted(bytes(r["value"]).decode() for r in spark.table("latest_check").collect())
    assert values == ["no key", "v0", "v1", "v2"]


def test_stream_write_survives_restart(spark, tmp_path):
    source, location = str(tmp_path / "src"), str(tmp_path / "topics")
    _messages(spark, 6).write.parquet(source)
    for batch in range(2):
        query = write_topic_stream(read_files_stream(spark, source, _messages(spark, 1).schema),
                                   location, "t3", str(tmp_path / "ck"),
                                   trigger={"availableNow": True})
        query.awaitTermination()
        if batch == 0:
            _messages(spark, 4, "late").write.mode("append").parquet(source)
    assert read_topic(spark, location, "t3").count() == 7 + 5


def test_json_lines_set_aside_broken_lines(spark, tmp_path):
    path = str(tmp_path / "reviews")
    # Made-up lines: two good records, then broken ones.
    lines = ['{"review_id": "r1", "stars": 5, "extra": 1}', '{"review_id": "r2"}',
             '{"review_id": "r3", "stars": "five"}', "not json", '[{"review_id": "r4"}]', ""]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    good, bad = read_entity(spark, path, "review")
    assert sorted((r["review_id"], r["stars"]) for r in good.collect()) == [("r1", 5), ("r2", None)]
    assert bad.count() == 3
    assert good.columns == schemas.REVIEW_FIELDS


def test_sql_binds_parameters(spark):
    register_functions(spark)
    posts = spark.createDataFrame([(1, 1404172800000), (2, 1406851200000)], "postid bigint, creationdate bigint")
    register_table(posts, "posts_check")
    q = "SELECT postid, year_month(creationdate) AS month FROM posts_check WHERE year_month(creationdate) = :m"
    assert [tuple(r) for r in sql(spark, q, m="2014-07").collect()] == [(1, "2014-07")]
    assert sql(spark, q, m="2014-07' OR '1'='1").count() == 0


def test_topic_stream_resumes_after_restart(spark, tmp_path):
    from quayside.streaming.common import append_batch, read_batches, run_available
    from quayside.schemas import MESSAGE
    location, out, ckpt = str(tmp_path / "topics"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_topic(_messages(spark, 6), location, "t4", partitions=2)

    def copy(batch, batch_id):
        append_batch(batch, out, batch_id)

    run_available(read_topic(spark, location, "t4", stream=True), ckpt, batch_fn=copy)
    write_topic(_messages(spark, 4, "more"), location, "t4", partitions=2)
    run_available(read_topic(spark, location, "t4", stream=True), ckpt, batch_fn=copy)
    seen = read_batches(spark, out, MESSAGE)
    assert seen.count() == 7 + 5
    assert seen.select("partition", "offset").distinct().count() == 12


def test_table_version_changes_with_new_rows(spark, tmp_path):
    rows = spark.range(3)
    rows.write.parquet(str(tmp_path / "numbers.parquet"))
    before = table_version(spark, str(tmp_path), "numbers")
    assert before == table_version(spark, str(tmp_path), "numbers")
    rows.write.mode("append").parquet(str(tmp_path / "numbers.parquet"))
    assert before != table_version(spark, str(tmp_path), "numbers")
