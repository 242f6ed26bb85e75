"""Message jobs: publishing records as keyed messages, decoding topics,
reducing changelog topics, and schema-id framed employee messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside import schemas
from quayside.operators import messages as M
from quayside.plans import inputs
from quayside.session import materialize, new_work_dir
from quayside.sources.topics import read_topic as read_topic_source
from quayside.sources.topics import write_topic

VISIT_COLUMNS = ["topic", "key", "business_id", "date", "likes", "text", "time", "type", "user_id"]
EMPLOYEE_SCHEMAS = {1: schemas.EMPLOYEE_V1, 2: schemas.EMPLOYEE_V2}
ENTITY_TOPICS = {"businesses": ("business_id", schemas.BUSINESS_FIELDS),
                 "reviews": ("business_id", schemas.REVIEW_FIELDS),
                 "users": ("user_id", schemas.USER_FIELDS)}


def business_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Business rows as messages keyed by business_id; absent lists written as []."""
    return M.to_messages(inputs.businesses(spark, folder), "business_id",
                         schemas.BUSINESS_FIELDS, empty_lists=schemas.BUSINESS_LIST_FIELDS)


def review_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows as messages keyed by business_id, stamped with their arrival."""
    return M.to_messages(inputs.reviews(spark, folder), "business_id", schemas.REVIEW_FIELDS,
                         extra=[F.col("arrived_at").alias("timestamp")])


def user_messages(spark: SparkSession, folder: str) -> DataFrame:
    """User rows as messages keyed by user_id."""
    return M.to_messages(inputs.users(spark, folder), "user_id", schemas.USER_FIELDS)


def entity_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every business, review and user row as a message of its topic."""
    parts = [
        business_messages(spark, folder).select(F.lit("businesses").alias("topic"), "key", "value"),
        review_messages(spark, folder).select(F.lit("reviews").alias("topic"), "key", "value"),
        user_messages(spark, folder).select(F.lit("users").alias("topic"), "key", "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_entities(spark: SparkSession, folder: str, target: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Publish business, review and user records, one topic per kind.

    Each kind is appended to its topic at ``target`` (a topic folder location
    or, with ``fmt="kafka"``, the Kafka servers; writes require
    acknowledgement from all replicas). Without a target the topics go to a
    new folder under the shared checkpoint folder. Returns what the topics
    hold afterwards (``topic, key, value``); for Kafka, the messages sent.
    """
    messages = entity_messages(spark, folder)
    location = target or new_work_dir(spark, "published")
    for topic in ENTITY_TOPICS:
        write_topic(messages.filter(F.col("topic") == topic), location, topic, fmt)
    if fmt == "kafka":
        return messages
    parts = [read_topic_source(spark, location, topic).select("topic", "key", "value")
             for topic in ENTITY_TOPICS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_visits(tips: DataFrame, checkins: DataFrame, location: str) -> DataFrame:
    """Publish tips and check-ins, keyed by business, to the topics 'tip' and 'checkin' at
    ``location``. Returns all that the topics hold as typed rows, with ``topic`` and ``key``."""
    kinds = {"tip": (tips, schemas.TIP), "checkin": (checkins, schemas.CHECKIN)}
    read = []
    for topic, (records, schema) in kinds.items():
        write_topic(M.to_messages(records, "business_id", schema.fieldNames()), location, topic)
        rows, _quarantine = M.decode_values(read_topic_source(records.sparkSession, location, topic), schema,
                                            keep=["topic", "key"])
        read.append(rows)
    return read[0].unionByName(read[1], allowMissingColumns=True).select(*VISIT_COLUMNS)


def business_topic_sync(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Publish what brings the business topic in line with the business records.

    The messages are appended to topic 'businesses' at ``location``, by default a new
    folder under the shared checkpoint folder. Returns a row for each of them.
    """
    changes = materialize(M.entity_changes(inputs.businesses(spark, folder), _topic(spark, folder, "businesses"),
                                           schemas.BUSINESS, "business_id"), "business-changes")
    value = F.when(F.col("record").isNotNull(), M.utf8(F.to_json("record")))
    write_topic(changes.select(M.utf8("business_id").alias("key"), value.alias("value")),
                location or new_work_dir(spark, "business-sync"), "businesses")
    return changes.drop("record")


def _topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return inputs.feed_messages(spark, folder).filter(F.col("topic") == topic)


def decode_business_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Business-topic values as typed rows (with offset); empty lists read as null."""
    values = _topic(spark, folder, "businesses").filter(F.col("value").isNotNull())
    rows, _quarantine = M.decode_entities(values, schemas.BUSINESS,
                                          empty_lists=schemas.BUSINESS_LIST_FIELDS,
                                          keep=["offset"])
    return rows


def business_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    values = _topic(spark, folder, "businesses").filter(F.col("value").isNotNull())
    return M.decode_entities(values, schemas.BUSINESS)[1]


def latest_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_entities(_topic(spark, folder, "businesses"), schemas.BUSINESS, "business_id")


def latest_users(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_entities(_topic(spark, folder, "users"), schemas.USER, "user_id")


def decode_employees(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    return M.from_versioned_messages(messages, EMPLOYEE_SCHEMAS, schemas.EMPLOYEE_V2,
                                     keep=["offset", "partition", "key"])


def decode_versioned_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employee messages read through their writer schema id, as schema-2 rows."""
    rows, _quarantine = decode_employees(_topic(spark, folder, "employees"))
    return rows.select("offset", "partition", "schema_id", *schemas.EMPLOYEE_V2.fieldNames())


def employee_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return decode_employees(_topic(spark, folder, "employees"))[1]


def versioned_employee_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded employees framed again: schema 2 when email is set, else 1."""
    rows, _quarantine = decode_employees(_topic(spark, folder, "employees"))
    sid = F.when(F.col("email").isNotNull(), F.lit(2)).otherwise(F.lit(1))
    return M.to_versioned_messages(rows, sid, EMPLOYEE_SCHEMAS, key=F.col("key"))


def read_topic(spark: SparkSession, folder: str, topic: str = "users",
               start: str = "earliest") -> DataFrame:
    """A topic's messages from the message table of the folder."""
    return read_topic_source(spark, f"{folder.rstrip('/')}/feed_messages.parquet", topic, start)


def _json_spec(schema: T.StructType) -> str:
    names = {T.StringType(): '"VARCHAR"', T.LongType(): '"BIGINT"', T.DoubleType(): '"DOUBLE"',
             T.IntegerType(): '"INTEGER"', T.ArrayType(T.StringType()): '["VARCHAR"]'}
    return "{" + ", ".join(f'"{f.name}": {names[f.dataType]}' for f in schema.fields) + "}"


def _latest_sql(topic: str, schema: T.StructType, key_field: str,
                with_timestamp: bool = True) -> str:
    cols = ", ".join(f"decode(key) AS {f}" if f == key_field else f"j.{f}"
                     for f in schema.fieldNames())
    stamp = ", timestamp" if with_timestamp else ""
    return f"""
WITH m AS (SELECT DISTINCT * FROM feed_messages WHERE topic = '{topic}'),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM m)
SELECT {cols}, "offset"{stamp}
FROM (SELECT *, json_transform(decode(value), '{_json_spec(schema)}') AS j
      FROM l WHERE rn = 1 AND value IS NOT NULL)
"""


LATEST_BUSINESSES_SQL = _latest_sql("businesses", schemas.BUSINESS, "business_id")
LATEST_USERS_SQL = _latest_sql("users", schemas.USER, "user_id")
# The latest-business table a streaming job keeps holds the offset, not the time.
LATEST_BUSINESSES_TABLE_SQL = _latest_sql("businesses", schemas.BUSINESS, "business_id",
                                          with_timestamp=False)

_EMP = _json_spec(schemas.EMPLOYEE_V2)
DECODE_VERSIONED_EMPLOYEES_SQL = f"""
WITH m AS (
  SELECT "offset", "partition", value,
    octet_length(value) >= 5 AND left(hex(value), 2) = '00' AS magic_ok
  FROM feed_messages WHERE topic = 'employees'
), f AS (
  SELECT *, CAST(('0x' || substr(hex(value), 3, 8))::BIGINT AS INTEGER) AS schema_id,
    try(json_transform(decode(unhex(substr(hex(value), 11))), '{_EMP}')) AS j
  FROM m WHERE magic_ok
)
SELECT "offset", "partition", schema_id, j.firstName, j.lastName, j.age, j.phoneNumber,
  CASE WHEN schema_id = 2 THEN j.email END AS email
FROM f WHERE schema_id IN (1, 2) AND j IS NOT NULL
"""

READ_TOPIC_SQL = "SELECT key, value, topic, \"partition\", \"offset\", timestamp FROM feed_messages WHERE topic = 'users'"

_BIZ_SPEC = _json_spec(schemas.BUSINESS)
DECODE_BUSINESS_MESSAGES_SQL = f"""
SELECT j.address, CASE WHEN len(j.attributes) > 0 THEN j.attributes END AS attributes,
       j.business_id, CASE WHEN len(j.categories) > 0 THEN j.categories END AS categories,
       j.city, CASE WHEN len(j.hours) > 0 THEN j.hours END AS hours, j.is_open, j.latitude,
       j.longitude, j.name, j.neighborhood, j.postal_code, j.review_count, j.stars, j.state,
       j.type, "offset"
FROM (SELECT *, try(json_transform(decode(value), '{_BIZ_SPEC}')) AS j
      FROM feed_messages WHERE topic = 'businesses' AND value IS NOT NULL)
WHERE j IS NOT NULL
"""

_LISTS_AS_NULL = ", ".join(f"CASE WHEN len({c}) > 0 THEN {c} END AS {c}" for c in schemas.BUSINESS_LIST_FIELDS)
_DIFFERENCES = ", ".join(f"CASE WHEN d.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in sorted(schemas.BUSINESS_FIELDS))
BUSINESS_TOPIC_SYNC_SQL = f"""
WITH d AS (SELECT DISTINCT * REPLACE ({_LISTS_AS_NULL}) FROM businesses),
t AS (SELECT * REPLACE ({_LISTS_AS_NULL}) FROM ({LATEST_BUSINESSES_SQL}) WHERE business_id IS NOT NULL)
SELECT business_id,
  CASE WHEN t.type IS NULL THEN 'new' WHEN d.type IS NULL THEN 'deleted' ELSE 'changed' END AS change,
  CASE WHEN t.type IS NULL OR d.type IS NULL THEN [] ELSE
    list_filter([{_DIFFERENCES}], lambda x: x IS NOT NULL) END AS changed_columns
FROM d FULL JOIN t USING (business_id)
WHERE change <> 'changed' OR len(changed_columns) > 0
"""
