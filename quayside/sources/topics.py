"""Topics: reading and appending keyed messages.

With ``fmt="kafka"`` these use Spark's Kafka source and sink (the connector
package must be on the classpath). Otherwise a topic is stored as files with
the message columns: either one message table holding many topics (a
``*.parquet`` path) or a folder per topic below ``location``, where every
append is one ``batch=<name>`` sub-folder committed by Spark's ``_SUCCESS``
marker. A streaming append names it by stream and micro-batch and skips a
batch already committed, so a restart neither loses nor repeats messages.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.schemas import MESSAGE
from quayside.streaming.common import batch_names

MESSAGE_COLUMNS = MESSAGE.fieldNames()
# Partitions of a topic folder when none is given.
DEFAULT_PARTITIONS = 8


def _topic_path(location: str, topic: str) -> str:
    location = location.rstrip("/")
    return location if location.endswith(".parquet") else f"{location}/{topic}"


def read_topic(spark: SparkSession, location: str, topic: str, start: str = "earliest",
               stream: bool = False, fmt: str = "parquet",
               options: dict[str, str] | None = None,
               max_files_per_trigger: int | None = None,
               checkpoint: str | None = None) -> DataFrame:
    """Messages of ``topic`` from the ``earliest`` or ``latest`` position.

    For Kafka, ``location`` is the bootstrap server list. A stored topic
    stream that starts at ``latest`` sees only messages whose offset is above
    the highest stored offset of their partition when the stream is first defined.
    With the stream's ``checkpoint`` folder given, those offsets are kept beside it,
    so a restart also sees what was added while the stream was down. A batch read from ``latest`` is empty.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        if not stream and start == "latest":
            return spark.createDataFrame([], MESSAGE)
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", location)
                  .option("subscribe", topic).option("startingOffsets", start))
        if not stream:
            reader = reader.option("endingOffsets", "latest")
        return reader.options(**opts).load().select(*MESSAGE_COLUMNS)

    path = _topic_path(location, topic)
    of_topic = F.col("topic") == F.lit(topic)
    if not stream:
        if start == "latest":
            return spark.createDataFrame([], MESSAGE)
        return (spark.read.schema(MESSAGE).format(fmt).options(**opts).load(path)
                .filter(of_topic).select(*MESSAGE_COLUMNS))
    reader = spark.readStream.schema(MESSAGE).format(fmt).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    messages = reader.load(path).filter(of_topic).select(*MESSAGE_COLUMNS)
    if start == "latest":
        seen = (spark.read.schema(MESSAGE).format(fmt).load(path).filter(of_topic)
                .groupBy("partition").agg(F.max("offset").alias("__start")))
        if checkpoint is not None:
            kept = f"{checkpoint.rstrip('/')}.start-offsets"
            if not _committed(spark, kept):
                seen.write.mode("overwrite").parquet(kept)
            seen = spark.read.parquet(kept)
        # One row per topic partition: small by construction.
        messages = (messages.join(F.broadcast(seen), "partition", "left")
                    .filter(F.col("__start").isNull() | (F.col("offset") > F.col("__start")))
                    .select(*MESSAGE_COLUMNS))
    return messages


def key_partition(partitions: int) -> F.Column:
    """Partition of a message from its key alone; null keys spread by value."""
    by_key = F.pmod(F.xxhash64("key"), F.lit(partitions))
    by_value = F.pmod(F.xxhash64("value"), F.lit(partitions))
    return F.when(F.col("key").isNull(), by_value).otherwise(by_key).cast("int")


def _frame(messages: DataFrame, topic: str, partitions: int, base_offset: int) -> DataFrame:
    # Offsets rise in write order and stay above every stored offset; they are
    # unique per topic (and so per partition) without a global sort.
    return messages.select(
        "key", "value", F.lit(topic).alias("topic"), key_partition(partitions).alias("partition"),
        (F.lit(base_offset) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"))


def _next_offset(spark: SparkSession, path: str, fmt: str) -> int:
    jvm = spark.sparkContext._jvm
    stored = jvm.org.apache.hadoop.fs.Path(path)
    if not stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(stored):
        return 0
    row = spark.read.schema(MESSAGE).format(fmt).load(path).agg(F.max("offset")).first()
    return 0 if row[0] is None else int(row[0]) + 1


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def write_topic(messages: DataFrame, location: str, topic: str, fmt: str = "parquet",
                partitions: int = DEFAULT_PARTITIONS, options: dict[str, str] | None = None,
                batch_id: str | None = None) -> str:
    """Append ``key, value`` messages to ``topic``; returns the batch id.

    Kafka writes require acknowledgement from all in-sync replicas
    (``acks=all``); the connector partitions by key. Stored topics use the
    same rule: a key always lands in one partition.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        (messages.select("key", "value")
         .write.format("kafka").option("kafka.bootstrap.servers", location)
         .option("topic", topic).option("kafka.acks", "all").options(**opts).save())
        return ""
    spark = messages.sparkSession
    path = _topic_path(location, topic)
    batch_id = batch_id or f"{time.time_ns():020d}"
    target = f"{path}/batch={batch_id}"
    if _committed(spark, target):
        return batch_id
    framed = _frame(messages, topic, partitions, _next_offset(spark, path, fmt))
    framed.write.mode("overwrite").format(fmt).options(**opts).save(target)
    return batch_id


def write_topic_stream(messages: DataFrame, location: str, topic: str, checkpoint: str,
                       fmt: str = "parquet", partitions: int = DEFAULT_PARTITIONS,
                       trigger: dict | None = None):
    """Start a streaming append of ``key, value`` messages to ``topic``."""
    if fmt == "kafka":
        writer = (messages.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", location).option("topic", topic)
                  .option("kafka.acks", "all").option("checkpointLocation", checkpoint))
    else:
        name = batch_names(messages.sparkSession, checkpoint)

        def append(batch: DataFrame, batch_id: int) -> None:
            write_topic(batch, location, topic, fmt, partitions, batch_id=name(batch_id))
        writer = (messages.select("key", "value").writeStream.foreachBatch(append)
                  .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
