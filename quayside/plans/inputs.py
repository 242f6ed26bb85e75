"""Loading the input tables of the jobs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside import schemas
from quayside.session import apply_job_conf
from quayside.sources.tables import read_table

ARRIVED = T.StructField("arrived_at", T.TimestampType(), True)
REVIEW_TABLE = T.StructType(schemas.REVIEW.fields + [ARRIVED])
POST_LINES_TABLE = schemas.POST_LINE


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, folder, "reviews", REVIEW_TABLE)


def businesses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "businesses", schemas.BUSINESS)


def users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviewers", schemas.USER)


def post_lines(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, folder, "post_lines", POST_LINES_TABLE)


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, folder, "feed_messages", schemas.MESSAGE)


def order_commands(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_commands", schemas.ORDER_COMMAND)


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts", schemas.ACCOUNT)


def signups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signups", schemas.SIGNUP)


def ingest_cursors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_cursors", schemas.INGEST_CURSOR)


def stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopwords")


def lemmas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lemmas")
