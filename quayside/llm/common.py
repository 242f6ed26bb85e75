"""Running Python steps over Arrow batches, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import materialize, ship_package

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Very long texts come in smaller batches.
MAX_BATCH_BYTES = 16 << 20
# Largest table, measured as JSON text, that is copied to every task.
MAX_BROADCAST_BYTES = 32 << 20


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python at most ``rows`` rows and some MB at a time while the block runs."""
    before = {name: spark.conf.get(name) for name in (BATCH_ROWS, BATCH_BYTES)}
    spark.conf.set(BATCH_ROWS, str(rows))
    spark.conf.set(BATCH_BYTES, str(MAX_BATCH_BYTES))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def map_batches(df: DataFrame, step: Callable, schema: str, purpose: str,
                rows: int = 1000) -> DataFrame:
    """Run ``step`` over the Arrow batches of ``df`` and write what it returns.

    Texts differ widely in length, so batches hold few rows; the written result
    spares later readers the Python work.
    """
    ship_package(df.sparkSession)
    with small_batches(df.sparkSession, rows):
        return materialize(df.mapInArrow(step, schema), purpose)


def copied_if_small(table: DataFrame) -> DataFrame:
    """Mark a written ``table`` for a broadcast if its measured size allows it.

    Wide or numerous rows joined to it then stay where they are. A larger table is
    returned as it is: Spark shuffles both sides and splits hot keys.
    """
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= MAX_BROADCAST_BYTES else table


def keep_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids``, a written table of distinct ids."""
    return df.join(copied_if_small(ids), key, "left_semi")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until ``df`` has no such column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def _has_own_ids(docs: DataFrame) -> bool:
    return docs.agg(F.count(F.lit(1)) == F.count_distinct("doc_id")).first()[0]


def _numbered(docs: DataFrame, number: str) -> DataFrame:
    """``docs`` with row numbers in the order of their ids."""
    return materialize(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
                       .withColumn(number, F.monotonically_increasing_id()), "numbered-documents")


def by_own_ids(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` returns for ``docs``: a row for each document, with its doc_id.

    Where ids are missing or repeated, ``work`` gets row numbers instead, so that each row is
    treated by its own text. The rows returned have the ids of ``docs`` again.
    """
    if _has_own_ids(docs):
        return work(docs)
    number = free_name(docs, "row_number")
    numbered = _numbered(docs, number)
    done = work(numbered.withColumn("doc_id", F.col(number)).drop(number))
    ids = numbered.select(F.col(number).alias("doc_id"), F.struct("doc_id").alias(number))
    return ids.join(done, "doc_id").select(
        *(F.col(number)["doc_id"].alias(c) if c == "doc_id" else F.col(c) for c in done.columns))


def drop_rows(docs: DataFrame, find: Callable[[DataFrame], DataFrame], purpose: str) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in what ``find`` returns for them.

    ``find`` gets a table with doc_id and text. Where ids are missing or repeated, it gets
    row numbers in the order of the ids instead, so each row goes or stays by its own text.
    """
    if _has_own_ids(docs):
        return docs.join(materialize(find(docs).select("doc_id").distinct(), purpose),
                         "doc_id", "left_anti").select(docs.columns)
    number = free_name(docs, "row_number")
    numbered = _numbered(docs, number)
    found = find(numbered.select(F.col(number).alias("doc_id"), "text"))
    dropped = materialize(found.select(F.col("doc_id").alias(number)).distinct(), purpose)
    return numbered.join(dropped, number, "left_anti").select(docs.columns)


def fit_in_one_task(rows: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Fit a small model on ``rows``, a written sample whose size the caller bounds."""
    def step(batches):
        table = pa.Table.from_batches(list(batches))
        yield pa.RecordBatch.from_arrays([pa.array([fit(table)], pa.binary())], ["model"])

    if rows.isEmpty():
        return fit(rows.toArrow())
    ship_package(rows.sparkSession)
    return bytes(rows.coalesce(1).mapInArrow(step, "model binary").first()[0])
