"""Reading raw files: XML dumps as text lines and JSON-lines entity files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.schemas import ENTITY_SCHEMAS

CORRUPT_RECORD = "_corrupt_record"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text dump as lines (``value``); large files split across tasks."""
    return spark.read.text(path)


def read_entity(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """JSON-lines records of ``kind`` (business, review, user, tip, checkin).

    The declared schema is applied, never inferred: missing fields are null
    and unknown fields ignored. Lines that are not a JSON object fitting the
    schema come back separately as ``(value)`` rows instead of being dropped.
    """
    schema = ENTITY_SCHEMAS[kind]
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_RECORD, T.StringType())])
    # Each line is parsed on its own, so a line holding a JSON list or two
    # objects is set aside rather than read as several records.
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = lines.withColumn("__r", F.from_json(
        "value", with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}))
    # As the only element of a list, a record can have no text after it.
    alone = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<string>")) == 1
    bad_row = (F.col("__r").isNull() | F.col(f"__r.{CORRUPT_RECORD}").isNotNull()
               | ~F.coalesce(alone, F.lit(False)))
    good = parsed.filter(~bad_row).select(*[F.col(f"__r.{c}").alias(c) for c in schema.fieldNames()])
    bad = parsed.filter(bad_row).select("value")
    return good, bad
