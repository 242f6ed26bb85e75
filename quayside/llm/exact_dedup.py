"""Exact deduplication with streaming state that never expires.

Every text's digest is a key in a disk-backed state store (RocksDB). The
state of a digest holds the identifier of the copy that stays, a locator
saying which file holds it, and the number of copies. New documents may
arrive at any time, in any number of runs: a run resumes from its checkpoint
and only updates the digests that arrived.

A digest only says that texts are probably equal, so every digest seen more
than once is checked on the full bytes, and texts that merely share a digest
are told apart.

Defined results: a null text counts as empty, so null and empty texts are
copies of each other. Rows that repeat a ``doc_id`` with the same text share
one decision. A row without ``doc_id`` never stays when a copy has one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import materialize, new_work_dir
from quayside.sources.tables import read_table

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many partitions hold little state each; do not reserve megabytes of disk for all of them.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def sha256(body: Column) -> Column:
    return F.unhex(F.sha2(body.cast("binary"), 256))


def arrivals(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """What the state needs of each document: identifier, digest and content locator."""
    return docs.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("digest"),
                       F.input_file_name().alias("locator"))


def remember(stream: DataFrame, checkpoint: str) -> None:
    """Fold all arrivals available on ``stream`` into the state kept at ``checkpoint``."""
    spark = stream.sparkSession
    state = stream.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
        F.count(F.lit(1)).alias("copies"))
    with _state_on_disk(spark):
        query = (state.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def known_digests(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state, written as a table: digest, keep_id, locator and group_size."""
    with _state_on_disk(spark):
        state = materialize(spark.read.format("statestore").load(checkpoint), "digests")
    keeper, copies = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    return state.select(F.col("key.digest").alias("digest"), keeper["doc_id"].alias("keep_id"),
                        keeper["locator"].alias("locator"), copies.alias("group_size"))


def _colliding(docs: DataFrame, known: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests that stand for more than one text.

    Only texts whose digest was seen more than once are compared. Equal texts are
    combined before the shuffle, so a text that a third of all rows hold is cheap.
    """
    body = F.coalesce("text", F.lit(""))
    repeated = known.filter("group_size > 1").select("digest")
    return (docs.select(digest(body).alias("digest"), body.alias("body"))
            .join(repeated, "digest")
            .groupBy("body").agg(F.first("digest").alias("digest"))
            .groupBy("digest").agg(F.count(F.lit(1)).alias("texts"))
            .filter("texts > 1").select("digest"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Decide for each document which copy of its text stays.

    ``docs`` needs the columns ``doc_id`` and ``text``. Of equal texts the largest
    ``doc_id`` stays. Returns one row per input row: doc_id, keep_id, group_size,
    kept, digest and locator (the file that holds the copy that stays).
    """
    spark = docs.sparkSession
    inbox, checkpoint = new_work_dir(spark, "arrivals"), new_work_dir(spark, "digest-state")
    arrivals(docs, digest).write.parquet(inbox)
    arrived = spark.read.parquet(inbox)
    remember(spark.readStream.schema(arrived.schema).parquet(inbox), checkpoint)
    known = known_digests(spark, checkpoint)
    decided = arrived.drop("locator").join(known, "digest")
    colliding = materialize(_colliding(docs, known, digest), "collisions")
    if not colliding.isEmpty():
        body = F.coalesce("text", F.lit(""))
        unsure = (docs.select("doc_id", digest(body).alias("digest"), body.alias("body"),
                              F.input_file_name().alias("locator"))
                  .join(colliding, "digest"))
        texts = unsure.groupBy("body").agg(F.max(F.struct("doc_id", "locator")).alias("keeper"),
                                           F.count(F.lit(1)).alias("group_size"))
        told_apart = (unsure.drop("locator").join(texts, "body")
                      .select("digest", "doc_id", F.col("keeper.doc_id").alias("keep_id"),
                              F.col("keeper.locator").alias("locator"), "group_size"))
        decided = decided.join(colliding, "digest", "left_anti").unionByName(told_apart)
    return decided.select("doc_id", "keep_id", "group_size",
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          "digest", "locator")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per text, all its columns unchanged.

    Ids may repeat: a row goes because of its own text, whatever else has its id.
    Of rows that repeat both the id and the text that stay, any one is kept.
    """
    copies = materialize(find_copies(docs).filter("group_size > 1")
                         .select("doc_id", F.xxhash64("digest").alias("text_key"), "kept"), "copies")
    dropped = materialize(copies.filter("NOT kept").drop("kept").distinct(), "dropped-copies")
    repeated = materialize(copies.filter("kept").groupBy("doc_id", "text_key")
                           .agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "repeated-rows")

    def listed(rows: DataFrame) -> Column:
        text_key = F.xxhash64(sha256(F.coalesce(docs["text"], F.lit(""))))
        return docs["doc_id"].eqNullSafe(rows["doc_id"]) & (text_key == rows["text_key"])

    kept = docs.join(dropped, listed(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    once = (docs.join(repeated, listed(repeated), "left_semi")
            .groupBy(F.coalesce(docs["text"], F.lit("")))
            .agg(F.first(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return kept.join(repeated, listed(repeated), "left_anti").unionByName(once)


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of a folder of tables: the copy of its text that stays."""
    copies = find_copies(read_table(spark, folder, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"), "locator")
