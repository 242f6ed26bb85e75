"""Several writers, restarts and bad input: nothing is lost, nothing stops a job."""

from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators import messages as M
from quayside.operators import posts as P
from quayside.sources.files import read_entity
from quayside.sources.topics import read_topic, write_topic, write_topic_stream
from quayside.streaming.common import read_files_stream


def line(number, post_id, extra=""):
    return (number, f'<row Id="{post_id}" PostTypeId="1" Title="t{post_id}" '
                    f'CreationDate="2014-01-01T00:00:00.000"{extra} />', None)


def arrive(spark, inbox, *lines):
    spark.createDataFrame(list(lines), schemas.POST_LINE).write.mode("append").parquet(inbox)
    return read_files_stream(spark, inbox, schemas.POST_LINE)


def test_two_streams_append_to_one_topic(spark, tmp_path):
    topics = str(tmp_path / "topics")
    for i in (1, 2):
        inbox = str(tmp_path / f"in{i}")
        spark.createDataFrame([(b"k", b"v%d" % i)], "key binary, value binary").write.parquet(inbox)
        stream = read_files_stream(spark, inbox, spark.read.parquet(inbox).schema)
        write_topic_stream(stream, topics, "t", str(tmp_path / f"c{i}"),
                           trigger={"availableNow": True}).awaitTermination()
    assert sorted(bytes(r.value) for r in read_topic(spark, topics, "t").collect()) == [b"v1", b"v2"]


def test_restart_from_latest_sees_what_came_meanwhile(spark, tmp_path):
    topics, checkpoint, out = (str(tmp_path / name) for name in ("topics", "checkpoint", "out"))
    for value in (b"old", b"new"):
        write_topic(spark.createDataFrame([(b"k", value)], "key binary, value binary"), topics, "t")
        stream = read_topic(spark, topics, "t", start="latest", stream=True, checkpoint=checkpoint)
        (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out).awaitTermination())
    assert [bytes(r.value) for r in spark.read.schema(schemas.MESSAGE).parquet(out).collect()] == [b"new"]


def test_undecodable_messages_go_to_the_quarantine(spark):
    schema = schemas.BUSINESS
    bad = [(b"\xff\xfe", "undecodable value"), (b"{", "undecodable value")]
    rows, quarantine = M.decode_values(spark.createDataFrame([(v,) for v, _ in bad], "value binary"), schema)
    assert rows.count() == 0 and sorted((bytes(r.value), r.reason) for r in quarantine.collect()) == sorted(bad)
    employee = spark.createDataFrame([], "firstName string").schema
    framed = spark.createDataFrame([(b"\0\xff\xff\xff\xff{}",), (b"\0\0\0\0\1\xff",)], "value binary")
    rows, quarantine = M.from_versioned_messages(framed, {1: employee}, employee)
    assert rows.count() == 0
    assert sorted(r.reason for r in quarantine.collect()) == ["undecodable body", "unknown schema id"]


def test_json_lines_hold_one_record_each(spark, tmp_path):
    path = str(tmp_path / "lines")
    lines = ['{"review_id":"a"}', '{"review_id":"b"} trailing', '{"review_id":"c"} {"review_id":"d"}']
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    good, bad = read_entity(spark, path, "review")
    assert [r.review_id for r in good.collect()] == ["a"] and bad.count() == 2


def test_lines_with_content_and_odd_ids(spark):
    date = 'PostTypeId="1" CreationDate="2014-01-01T00:00:00.000"'
    lines = [f'<row Id="1" {date}><b>x</b></row>', f'<row Id="2" {date}><![CDATA[x]]></row>',
             f'<row Id="3&#10;" {date} />', f'<row Id="4" {date} /><row Id="5" {date} />']
    table = spark.createDataFrame([(v,) for v in lines], "value string")
    posts = P.tagged_posts(table)
    assert sorted(r.postid for r in posts.collect()) == [1, 2]
    assert P.posts_in_month(posts, "2014-13").count() == 0
    assert P.posts_in_month(posts, "2014-01").count() == 2
    plan = posts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") + plan.count("xmltostructs") <= 1
