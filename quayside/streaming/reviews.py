"""Streaming review jobs: city star totals and business-name windows kept in
keyed tables, dimension histories fed from changelog topics, and review
enrichment against the dimension versions current at each review's arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import schemas
from quayside.operators import dimensions as D
from quayside.operators import reviews as R
from quayside.operators.messages import decode_values, distinct_messages
from quayside.operators.messages import text as decode_text
from quayside.session import materialize, passing_tables
from quayside.sources.keyed_table import KeyedTable
from quayside.streaming.common import (batch_names, append_batch, batch_path, read_batches, run_available,
                                       start)

CITY_TOTAL = T.StructType([T.StructField("city", T.StringType()),
                           T.StructField("stars", T.LongType())])
WINDOW_TOTAL = T.StructType([T.StructField("window_start", T.TimestampType()),
                             T.StructField("business_name", T.StringType()),
                             T.StructField("stars", T.LongType())])
VERSION_COLUMNS = ["__vt", "__vo", "present"]
BATCH_COUNT = T.StructType([T.StructField("batch_id", T.LongType()),
                            T.StructField("n", T.LongType())])


def _run(stream, checkpoint, write, trigger, output_mode="append"):
    if trigger is None:
        return run_available(stream, checkpoint, batch_fn=write, output_mode=output_mode)
    return start(stream, checkpoint, batch_fn=write, output_mode=output_mode, trigger=trigger)


def city_table(spark: SparkSession, path: str, additive: bool = False) -> KeyedTable:
    """City totals keyed by city; ``additive`` tables take per-batch deltas."""
    return KeyedTable(spark, path, CITY_TOTAL, "city", additive="stars" if additive else None)


def window_table(spark: SparkSession, path: str, additive: bool = False) -> KeyedTable:
    """Business-name window totals keyed by (window_start, business_name)."""
    return KeyedTable(spark, path, WINDOW_TOTAL, ["window_start", "business_name"],
                      additive="stars" if additive else None)


def city_totals_job(reviews: DataFrame, businesses: DataFrame, users: DataFrame, table_path: str,
                    checkpoint: str, trigger: dict | None = None):
    """All-time stars per city over fixed dimensions, kept in stream state;
    each batch upserts the cities it changed into a table keyed by city."""
    table = city_table(reviews.sparkSession, table_path)
    table.create()
    totals = R.stars_by_city(R.established_reviews(R.enrich(reviews, businesses, users)))
    name = batch_names(reviews.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch=name(batch_id))

    return _run(totals, checkpoint, write, trigger, "update")


def business_windows_job(reviews: DataFrame, businesses: DataFrame, users: DataFrame,
                         table_path: str, checkpoint: str, size: str = "10 seconds",
                         watermark: str | None = None, trigger: dict | None = None):
    """Stars per business name in tumbling windows of arrival time.

    Without a watermark a late review still updates its window (state keeps
    every window); with one, windows older than the watermark are dropped
    from state and later rows for them are ignored.
    """
    table = window_table(reviews.sparkSession, table_path)
    table.create()
    enriched = R.enrich(reviews, businesses, users, keep=["arrived_at"])
    if watermark:
        enriched = enriched.withWatermark("arrived_at", watermark)
    windows = R.stars_by_business_window(enriched, size=size)
    name = batch_names(reviews.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch=name(batch_id))

    return _run(windows, checkpoint, write, trigger, "update")


def latest_table(spark: SparkSession, kind: str, path: str) -> KeyedTable:
    """The latest record per key of a dimension topic, with its offset."""
    schema, key, _payload = _kind(kind)
    stored = T.StructType(schema.fields + [T.StructField("offset", T.LongType())])
    return KeyedTable(spark, path, stored, key, order="offset")


def dimension_history_job(messages: DataFrame, kind: str, history_path: str, checkpoint: str,
                          latest_path: str | None = None, trigger: dict | None = None):
    """Append the versions carried by a changelog topic ('businesses' or
    'users') to a history table, once per micro-batch; with ``latest_path``,
    also keep the latest record per key (tombstones delete the key)."""
    schema, key, payload = _kind(kind)
    latest = latest_table(messages.sparkSession, kind, latest_path) if latest_path else None
    if latest is not None:
        latest.create()
    name = batch_names(messages.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(D.changelog_versions(batch, schema, key, payload), history_path, name(batch_id))
        if latest is not None:
            records, _quarantine = decode_values(
                distinct_messages(batch).filter(F.col("value").isNotNull()), schema,
                keep=[decode_text("key").alias("__key"), "offset"])
            records = records.withColumn(key, F.col("__key")).drop("__key")
            tombstones = (distinct_messages(batch).filter(F.col("value").isNull())
                          .select(decode_text("key").alias(key), "offset"))
            latest.merge(records, tombstones, order="offset", batch=name(batch_id))

    return _run(messages, checkpoint, write, trigger)


def _kind(kind: str):
    if kind == "businesses":
        return schemas.BUSINESS, "business_id", D.BUSINESS_PAYLOAD
    return schemas.USER, "user_id", D.USER_PAYLOAD


def history(spark: SparkSession, base: DataFrame, kind: str, history_path: str) -> DataFrame:
    """Base rows as first versions plus every stored changelog version."""
    schema, key, payload = _kind(kind)
    first = D.versions(base, None, schema, key, payload)
    return first.unionByName(read_batches(spark, history_path, first.schema))


def _versions_of(reviews: DataFrame, key: str, versions: DataFrame) -> DataFrame:
    """The versions of the keys that ``reviews`` refer to.

    The keys are written first, so their size is known and few of them are
    broadcast to the versions instead of shuffling every version.
    """
    return versions.join(materialize(reviews.select(key).distinct(), "batch-keys"), key, "left_semi")


def review_totals_job(messages: DataFrame, businesses: DataFrame, users: DataFrame,
                      business_history: str, user_history: str, enriched_path: str,
                      rejected_path: str, city_path: str, windows_path: str, checkpoint: str,
                      size: str = "10 seconds", trigger: dict | None = None):
    """Decode each batch of a review topic and enrich the reviews against the
    dimension versions current at their arrival (the message time), write the
    enriched rows once, then add the batch's qualifying stars to the city
    totals and its stars to the business-name windows (both additive tables: a
    batch appends only its deltas). Messages that do not decode are appended
    to ``rejected_path``. Each write is named by stream and batch, so a
    replayed batch adds nothing twice; stored totals are never cleared on start."""
    spark = messages.sparkSession
    cities = city_table(spark, city_path, additive=True)
    windows = window_table(spark, windows_path, additive=True)
    cities.create()
    windows.create()
    name = batch_names(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = decode_values(batch.filter(F.col("value").isNotNull()), schemas.REVIEW,
                                       keep=[F.col("timestamp").alias("arrived_at")])
        append_batch(rejected, rejected_path, name(batch_id))
        with passing_tables(spark):
            reviews = materialize(rows, "batch-reviews")
            biz = _versions_of(reviews, "business_id",
                               history(spark, businesses, "businesses", business_history))
            usr = _versions_of(reviews, "user_id", history(spark, users, "users", user_history))
            append_batch(D.enrich_asof(reviews, biz, usr), enriched_path, name(batch_id))
        enriched = spark.read.parquet(batch_path(enriched_path, name(batch_id)))
        cities.add(R.stars_by_city(R.established_reviews(enriched)), name(batch_id))
        windows.add(R.stars_by_business_window(enriched, size=size), name(batch_id))

    return _run(messages, checkpoint, write, trigger)


def batch_counts_job(messages: DataFrame, schema, table_path: str, checkpoint: str,
                     trigger: dict | None = None):
    """Decode a topic stream and record how many records each batch held, in one job a batch."""
    name = batch_names(messages.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, _quarantine = decode_values(batch.filter(F.col("value").isNotNull()), schema)
        counted = rows.agg(F.count(F.lit(1)).alias("n"))
        append_batch(counted.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "n"), table_path, name(batch_id))

    return _run(messages, checkpoint, write, trigger)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Every enriched review written so far (columns of the enriched rows)."""
    return spark.read.parquet(path).drop("batch")


def lookup_city(cities: KeyedTable, city: str) -> DataFrame:
    """Point lookup in the city totals kept by a job: one row, 0 when unknown."""
    return R.city_total(cities.read(), city)


def lookup_windows(windows: KeyedTable, name: str, lo, hi) -> DataFrame:
    """Range lookup in the business-name windows kept by a job: windows of
    ``name`` whose start lies in [lo, hi], in start order."""
    return R.business_stars_range(windows.read(), name, lo, hi)
