"""Dimensions that keep changing: version histories from changelog topics and
as-of enrichment of reviews against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators import asof
from quayside.operators import messages as M
from quayside.operators.reviews import ENRICHED_COLUMNS

BUSINESS_PAYLOAD = ["address", "city", "latitude", "longitude", "name", "postal_code",
                    "review_count"]
USER_PAYLOAD = ["average_stars", "fans", "name", "yelping_since"]


def changelog_versions(messages: DataFrame, schema, key: str, payload: list[str],
                       distinct: bool = True) -> DataFrame:
    """Versions from a changelog topic: one per distinct message, at its
    message time and offset; a null value is a delete. Values that do not
    decode are left out (they belong to the topic's quarantine). With
    ``distinct`` off, messages delivered twice give equal versions."""
    distinct = (M.distinct_messages(messages) if distinct else messages).select(
        M.text("key").alias("__key"), "offset", "timestamp", "value")
    tombstones = distinct.filter(F.col("value").isNull()).select(
        F.col("__key").alias(key), F.unix_micros("timestamp").alias("__vt"),
        F.col("offset").cast("bigint").alias("__vo"), F.lit(False).alias("present"),
        *[F.lit(None).cast(schema[c].dataType).alias(c) for c in payload])
    rows, _quarantine = M.decode_values(distinct.filter(F.col("value").isNotNull()), schema,
                                        keep=["__key", "offset", "timestamp"])
    values = asof.message_versions(rows.withColumn(key, F.col("__key")), key, payload)
    return values.unionByName(tombstones)


def versions(base: DataFrame, messages: DataFrame | None, schema, key: str,
             payload: list[str]) -> DataFrame:
    """Base rows (one per key; repeats are copies) plus changelog versions."""
    out = asof.base_versions(base.dropDuplicates([key]), key, payload)
    if messages is not None:
        out = out.unionByName(changelog_versions(messages, schema, key, payload))
    return out


def business_versions(businesses: DataFrame, messages: DataFrame | None) -> DataFrame:
    return versions(businesses, messages, schemas.BUSINESS, "business_id", BUSINESS_PAYLOAD)


def user_versions(users: DataFrame, messages: DataFrame | None) -> DataFrame:
    return versions(users, messages, schemas.USER, "user_id", USER_PAYLOAD)


def enrich_asof(reviews: DataFrame, business_hist: DataFrame, user_hist: DataFrame,
                time_col: str = "arrived_at",
                bucket_seconds: int = asof.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Reviews enriched with the business and user versions current at their
    arrival; reviews whose business or user is absent then are dropped."""
    facts = reviews.select("business_id", "date", "review_id", "stars", "text", "user_id", time_col)
    with_biz = asof.asof_join(facts, business_hist, "business_id", time_col, "__vt", "__vo",
                              BUSINESS_PAYLOAD, bucket_seconds=bucket_seconds) \
        .withColumnRenamed("name", "business_name")
    with_user = asof.asof_join(with_biz, user_hist, "user_id", time_col, "__vt", "__vo",
                               USER_PAYLOAD, bucket_seconds=bucket_seconds) \
        .withColumnRenamed("name", "user_name")
    return with_user.select(*ENRICHED_COLUMNS, time_col)
