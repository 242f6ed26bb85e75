"""Starting streaming jobs and writing their micro-batches exactly once.

Every job runs on Structured Streaming with a checkpoint location, so its
source offsets and operator state survive a stop or the loss of an executor.
Sinks written from ``foreachBatch`` name each write by the stream that makes it
and its micro-batch: a batch replayed after a failure finds its output already
committed and skips it, which turns Spark's at-least-once batch calls into
exactly-once output, while other streams can write to the same place.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def committed(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def has_entries(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path`` that holds something."""
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def batch_names(spark: SparkSession, checkpoint: str) -> Callable[[int], str]:
    """Names for the micro-batches of the stream that keeps its state at ``checkpoint``.

    Spark stores an id with every checkpoint. It survives restarts and differs
    between checkpoints, also between two that used the same path.
    """
    stream: list[str] = []

    def name(batch_id: int) -> str:
        if not stream:
            stored = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
            stream.append(json.loads(stored)["id"].replace("-", ""))
        return f"{stream[0]}-{batch_id:012d}"

    return name


def batch_path(path: str, batch: str | int) -> str:
    return f"{path.rstrip('/')}/{BATCH_PREFIX}{batch}"


def append_batch(df: DataFrame, path: str, batch: str | int) -> bool:
    """Write ``df`` as the micro-batch named ``batch`` of the table at ``path``.

    Returns False (and writes nothing) when that batch is already committed.
    """
    target = batch_path(path, batch)
    if committed(df.sparkSession, target):
        return False
    df.write.mode("overwrite").parquet(target)
    return True


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All committed micro-batches of an appended table (empty if none)."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p) or not any(
            s.getPath().getName().startswith(BATCH_PREFIX) for s in fs.listStatus(p)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def start(stream: DataFrame, checkpoint: str,
          batch_fn: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", trigger: dict | None = None,
          fmt: str | None = None, path: str | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with its checkpoint; a batch function or a sink format.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``).
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format(fmt or "console")
        if path:
            writer = writer.option("path", path)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Keyed state on the executors' disks instead of in their memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this, every small state partition reserves disk space in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession, parts: int | None = None) -> Iterator[None]:
    """Let streams started in the block keep their state on disk, in at most ``parts`` parts if given."""
    shuffled = "spark.sql.shuffle.partitions"
    settings = DISK_STATE | ({shuffled: str(min(parts, int(spark.conf.get(shuffled))))} if parts else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_available(stream: DataFrame, checkpoint: str, **kwargs) -> None:
    """Process everything available now, then stop."""
    query = start(stream, checkpoint, trigger={"availableNow": True}, **kwargs)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def read_files_stream(spark: SparkSession, source: str, schema: T.StructType,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Follow a folder of arriving files (new files only; appends to a file
    already seen are not re-read)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)
