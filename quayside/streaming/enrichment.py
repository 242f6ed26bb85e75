"""Enriching the review stream with business and user details that keep changing.

Reviews and changes meet in one stateful operator per dimension, by business
and then by user. It holds the versions of each key, so a batch
costs what its own reviews and changes cost, however long the history is.

A review waits until the clock of the stream, its latest message time less
``wait``, has passed the review's arrival; changes that come up to ``wait`` late
are therefore still seen. A message without a value carries only its time: sent
to a quiet review topic, it releases the reviews that wait.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from quayside import schemas
from quayside.operators import dimensions as D
from quayside.operators.messages import text
from quayside.operators.reviews import ENRICHED_COLUMNS, REVIEW_COLUMNS
from quayside.session import ship_package
from quayside.streaming.common import append_batch, batch_names, run_available, start, state_on_disk

FACT, CHANGE, CLOCK = 0, 1, 2
BUCKETS = 256
# Each part of the state costs a batch about a second of one core, however little it holds.
STATE_PARTS = 48
PARTS = 4
SHELVES = 16
BLOCK_ROWS = 5000
VERSION = pa.schema({"key": pa.string(), "time": pa.int64(), "order": pa.int64(), "detail": pa.string()})
WAITING = pa.schema({"time": pa.int64(), "key": pa.string(), "fact": pa.string()})
NUMBER_STATE = T.StructType([T.StructField("number", T.LongType())])
BLOCK_STATE = T.StructType([T.StructField("block", T.BinaryType())])
QUEUE_STATE = T.StructType([T.StructField("blocks", T.ArrayType(T.StructType([
    T.StructField("first", T.LongType()), T.StructField("number", T.LongType())])))])
SEEN = "time long, fact string, detail string"
REVIEW_JSON = T.StructType([f for f in schemas.REVIEW.fields if f.name in REVIEW_COLUMNS])


def in_force(versions: list[tuple], keep_from: int) -> list[tuple]:
    """The versions that some time sees, in time order.

    The version seen at a time is the one of greatest order up to then, so a version
    older in order than an earlier one is never seen. Of those before
    ``keep_from`` only the last stays, and holds from the time of the first.
    """
    kept: list[tuple] = []
    for version in sorted(versions, key=lambda v: v[:2]):
        if kept and version[1] <= kept[-1][1]:
            continue
        if kept and (kept[-1][0] == version[0] or version[0] <= keep_from):
            version = (kept.pop()[0], *version[1:])
        kept.append(version)
    return kept


def packed(rows: pd.DataFrame, schema: pa.Schema) -> bytes:
    batch = pa.RecordBatch.from_pandas(rows, schema=schema, preserve_index=False).replace_schema_metadata()
    block = pa.BufferOutputStream()
    with pa.ipc.new_stream(block, batch.schema) as writer:
        writer.write_batch(batch)
    return block.getvalue().to_pybytes()


def unpacked(block: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(block).read_pandas()


def shelves(keys: pd.Series) -> np.ndarray:
    return np.array([crc32(key.encode()) % SHELVES for key in keys], dtype=int)


class VersionLookup(StatefulProcessor):
    """Gives each fact the detail of its key's version in force at the fact's time.

    It works on a bucket of keys at a time, and its state holds blocks of many rows, as
    calls cost more than rows: the versions lie on shelves of keys, the waiting facts
    in numbered blocks. Facts without a version, or whose version is a delete, are
    dropped. Versions replaced more than ``history_ms`` before the stream's clock are
    forgotten: a fact that comes later than that sees the oldest version left.
    """

    def __init__(self, history_ms: int):
        self.history_ms = history_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getMapState("versions", NUMBER_STATE, BLOCK_STATE)
        self.waiting = handle.getMapState("waiting", NUMBER_STATE, BLOCK_STATE)
        self.queue = handle.getValueState("queue", QUEUE_STATE)

    def _shelve(self, new: pd.DataFrame, keep_from: int) -> None:
        for shelf, rows in new.groupby(shelves(new["key"])):
            changed, stored = rows["key"], self.versions.getValue((shelf,))
            if stored is not None:
                rows = pd.concat([unpacked(stored[0]), rows])
            several = rows["key"].isin(changed) & rows["key"].duplicated(keep=False)
            kept = [(key, *version) for key, of_key in rows[several].groupby("key")
                    for version in in_force(list(zip(of_key["time"], of_key["order"], of_key["detail"])), keep_from)]
            if kept:
                rows = pd.concat([rows[~several], pd.DataFrame(kept, columns=VERSION.names)])
            self.versions.updateValue((shelf,), (packed(rows, VERSION),))

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self._shelve(initialState[VERSION.names], -1)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        keep_from = (timerValues.getCurrentWatermarkInMs() - self.history_ms) * 1000
        before = self._queued()
        queue = list(before)
        for part in rows:
            facts = part[part["kind"] == FACT]
            for at in range(0, len(facts), BLOCK_ROWS):
                block = facts.iloc[at:at + BLOCK_ROWS]
                number = queue[-1][1] + 1 if queue else 0
                self.waiting.updateValue((number,), (packed(block, WAITING),))
                queue.append((int(block["time"].min()), number))
            changes = part[part["kind"] == CHANGE]
            if len(changes):
                self._shelve(changes[VERSION.names], keep_from)
        if len(queue) > len(before):
            if before:
                self.handle.deleteTimer(min(before)[0] // 1000)
            self._keep(queue)
        return iter(())

    def _queued(self) -> list[tuple[int, int]]:
        """The first time and the number of each block of waiting facts, by number."""
        return [tuple(block) for block in self.queue.get()[0]] if self.queue.exists() else []

    def _keep(self, queue: list[tuple[int, int]]) -> None:
        """Keep one timer for each bucket, at the time of its first waiting fact."""
        self.queue.update((queue,))
        self.handle.registerTimer(min(queue)[0] // 1000)

    def _seen(self, facts: pd.DataFrame) -> pd.DataFrame:
        stored = [self.versions.getValue((shelf,)) for shelf in np.unique(shelves(facts["key"])).tolist()]
        versions = pd.concat([VERSION.empty_table().to_pandas(), *(unpacked(s[0]) for s in stored if s is not None)])
        versions = versions[versions["key"].isin(facts["key"])].astype({"time": "int64"})
        found = pd.merge_asof(facts.sort_values("time"), versions.sort_values("time"), on="time", by="key")
        return found.loc[found["detail"].notna(), ["time", "fact", "detail"]]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = (timerValues.getCurrentWatermarkInMs() + 1) * 1000
        left = []
        for first, number in self._queued():
            if first < end:
                facts = unpacked(self.waiting.getValue((number,))[0])
                early = facts[facts["time"] >= end]
                seen = self._seen(facts[facts["time"] < end])
                if len(seen):
                    yield seen
                if early.empty:
                    self.waiting.removeKey((number,))
                    continue
                self.waiting.updateValue((number,), (packed(early, WAITING),))
                first = int(early["time"].min())
            left.append((first, number))
        if left:
            self._keep(left)
        else:
            self.queue.clear()

    def close(self) -> None:
        pass


def _bucket(key: Column, part: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key, part), F.lit(buckets)).cast("int").alias("bucket")


def _changes(versions: DataFrame, key: str, payload: list[str], buckets: int) -> DataFrame:
    """Versions, once for every bucket that has a part of their key; a delete has no detail."""
    parts = F.array_distinct(F.array(*[_bucket(F.col(key), F.lit(p), buckets) for p in range(PARTS)]))
    detail = F.when(F.col("present"), F.to_json(F.struct(*payload)))
    return versions.filter(F.col(key).isNotNull()).select(
        F.explode(parts).alias("bucket"), F.col(key).alias("key"), F.lit(CHANGE).alias("kind"),
        F.col("__vt").alias("time"), F.col("__vo").alias("order"),
        F.lit(None).cast("string").alias("fact"), detail.alias("detail"))


def _facts(key: Column, kind: Column, fact: Column, buckets: int) -> list[Column]:
    """Facts spread over the parts of their key, so that a hot key fills several buckets."""
    part = F.pmod(F.xxhash64(fact), F.lit(PARTS)).cast("int")
    return [_bucket(key, part, buckets), key.alias("key"), kind.alias("kind"), F.col("time"),
            F.lit(0).cast("bigint").alias("order"), fact.alias("fact"), F.lit(None).cast("string").alias("detail")]


def _look_up(rows: DataFrame, first: DataFrame, history_ms: int) -> DataFrame:
    known = first.select("bucket", "key", "time", "order", "detail")
    return rows.groupBy("bucket").transformWithStateInPandas(
        VersionLookup(history_ms), SEEN, "append", "eventTime", known.groupBy("bucket"))


def enrich_stream(reviews: DataFrame, business_changes: DataFrame, user_changes: DataFrame,
                  businesses: DataFrame, users: DataFrame, wait: str = "10 minutes",
                  history_days: int = 30, buckets: int = BUCKETS) -> DataFrame:
    """Reviews with the business and user details current at their arrival.

    ``reviews``, ``business_changes`` and ``user_changes`` are streams of messages;
    the rows of ``businesses`` and ``users`` are the first versions. Returns the enriched
    columns and ``arrived_at``. Messages that do not decode are left out. The keys are
    kept in ``buckets`` groups, the most tasks that can share the work; a
    checkpoint keeps its number. Start it within ``state_on_disk``.
    """
    ship_package(reviews.sparkSession)
    history_ms = history_days * 86_400_000
    business_rows, user_rows = (
        (_changes(D.versions(base, None, schema, key, payload), key, payload, buckets),
         _changes(D.changelog_versions(changes, schema, key, payload, distinct=False), key, payload, buckets))
        for base, changes, schema, key, payload in (
            (businesses, business_changes, schemas.BUSINESS, "business_id", D.BUSINESS_PAYLOAD),
            (users, user_changes, schemas.USER, "user_id", D.USER_PAYLOAD)))

    review = F.col("review")
    # A generated column is computed once, however many fields are read from it.
    decoded = reviews.select(F.unix_micros("timestamp").alias("time"), F.explode(F.array(F.from_json(text("value"), REVIEW_JSON))).alias("review"))
    placeable = review["business_id"].isNotNull() & review["user_id"].isNotNull()
    arrived = decoded.select(*_facts(review["business_id"], F.when(placeable, FACT).otherwise(CLOCK),
                                     F.to_json(review), buckets))
    clocked = (arrived.unionByName(business_rows[1])
               .withColumn("at", F.timestamp_micros("time")).withWatermark("at", wait))
    placed = _look_up(clocked.select(*arrived.columns), business_rows[0], history_ms)

    both = F.to_json(F.struct("fact", "detail"))
    author = F.get_json_object("fact", "$.user_id")
    by_author = placed.select(*_facts(author, F.lit(FACT), both, buckets))
    seen = _look_up(by_author.unionByName(user_rows[1]), user_rows[0], history_ms)

    parts = seen.select("time", "detail", F.explode(F.array(F.from_json(
        "fact", "fact string, detail string"))).alias("r"))
    parts = parts.select("time", F.explode(F.array(F.struct(
        F.from_json("r.fact", REVIEW_JSON).alias("r"),
        F.from_json("r.detail", _detail_type(schemas.BUSINESS, D.BUSINESS_PAYLOAD)).alias("b"),
        F.from_json("detail", _detail_type(schemas.USER, D.USER_PAYLOAD)).alias("u")))).alias("d"))
    parts = parts.select("time", "d.*")
    rows = parts.select("r.*", *[F.col(f"b.{c}").alias("business_name" if c == "name" else c)
                                 for c in D.BUSINESS_PAYLOAD],
                        *[F.col(f"u.{c}").alias("user_name" if c == "name" else c) for c in D.USER_PAYLOAD],
                        F.timestamp_micros("time").alias("arrived_at"))
    return rows.select(*ENRICHED_COLUMNS, "arrived_at")


def _detail_type(schema: T.StructType, payload: list[str]) -> T.StructType:
    return T.StructType([schema[c] for c in payload])


def enrichment_job(reviews: DataFrame, business_changes: DataFrame, user_changes: DataFrame,
                   businesses: DataFrame, users: DataFrame, path: str, checkpoint: str,
                   wait: str = "10 minutes", buckets: int = BUCKETS, trigger: dict | None = None,
                   state_parts: int = STATE_PARTS):
    """Append the enriched reviews of :func:`enrich_stream` to ``path``, once per micro-batch.

    Up to ``state_parts`` tasks share the work on the state; a checkpoint keeps their number.
    """
    enriched = enrich_stream(reviews, business_changes, user_changes, businesses, users, wait, buckets=buckets)
    name = batch_names(reviews.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, path, name(batch_id))

    with state_on_disk(reviews.sparkSession, state_parts):
        if trigger is None:
            return run_available(enriched, checkpoint, batch_fn=write)
        return start(enriched, checkpoint, batch_fn=write, trigger=trigger)
