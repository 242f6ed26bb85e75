"""Records ↔ keyed messages, and schema-id framed messages.

A message is a row of ``key, value`` (binary) plus topic, partition, offset
and timestamp when read from a topic. Values here are JSON documents: a
self-describing format that needs no extra package. Decoding always applies a
declared schema; a value that does not fit it goes to a quarantine frame with
the reason, never silently into the output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.changelog import latest_by_key

CORRUPT = "_corrupt_value"
MAGIC_BYTE = b"\x00"


def utf8(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.encode(c, "UTF-8")


def text(col: Column | str) -> Column:
    """Bytes read as UTF-8; null where they are something else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_validate_utf8(c.cast("string"))


def null_to_empty(col: str) -> Column:
    """An absent list is written as an empty list."""
    return F.coalesce(F.col(col), F.array().cast("array<string>")).alias(col)


def empty_to_null(col: Column, name: str) -> Column:
    """An empty list is read back as absent."""
    return F.when(F.size(col) > 0, col).alias(name)


def to_messages(df: DataFrame, key: str | None, fields: list[str],
                empty_lists: tuple[str, ...] = (), extra: list[Column] | None = None
                ) -> DataFrame:
    """One message per row: key = ``key`` as UTF-8 bytes (or null), value =
    the ``fields`` as a JSON object (null fields are left out)."""
    cols = [null_to_empty(f) if f in empty_lists else F.col(f) for f in fields]
    value = utf8(F.to_json(F.struct(*cols)))
    key_col = utf8(key) if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), value.alias("value"), *(extra or []))


def decode_values(messages: DataFrame, schema: T.StructType, value: Column | None = None,
                  keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse message values with ``schema``.

    Returns ``(rows, quarantine)``: rows carry the schema's fields plus
    ``keep``; the quarantine holds the original message columns and a reason.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    body = text("value") if value is None else value
    doc = F.from_json(body, with_corrupt,
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    # A generated column is computed once, however many fields are read from it.
    parsed = messages.withColumn("__doc", F.explode(F.array(doc)))
    bad = F.col("__doc").isNull() | F.col(f"__doc.{CORRUPT}").isNotNull()
    rows = parsed.filter(~bad).select(*[F.col(f"__doc.{f}").alias(f) for f in schema.fieldNames()],
                                      *(keep or []))
    quarantine = parsed.filter(bad).select(*messages.columns,
                                           F.lit("undecodable value").alias("reason"))
    return rows, quarantine


def decode_entities(messages: DataFrame, schema: T.StructType,
                    empty_lists: tuple[str, ...] = (), keep: list[str] | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Decode entity messages; empty lists named in ``empty_lists`` become null."""
    rows, quarantine = decode_values(messages, schema, keep=keep)
    if empty_lists:
        rows = rows.select(*[empty_to_null(F.col(c), c) if c in empty_lists else F.col(c)
                             for c in rows.columns])
    return rows, quarantine


def schema_header(schema_id: Column) -> Column:
    """Byte 0 followed by the schema id as 4 big-endian bytes."""
    id_bytes = F.unhex(F.lpad(F.hex(schema_id.cast("int")), 8, "0"))
    return F.concat(F.lit(MAGIC_BYTE), id_bytes)


def to_versioned_messages(df: DataFrame, schema_id: Column, schemas: dict[int, T.StructType],
                          key: Column | None = None) -> DataFrame:
    """Frame each row as header + JSON body written with its schema's fields."""
    body = None
    for sid, schema in schemas.items():
        doc = F.to_json(F.struct(*[F.col(f) for f in schema.fieldNames()]))
        body = F.when(schema_id == sid, doc) if body is None else body.when(schema_id == sid, doc)
    value = F.concat(schema_header(schema_id), utf8(body))
    key_col = key if key is not None else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), value.alias("value"),
                     schema_id.cast("int").alias("schema_id"))


def _reader_of(written: T.StructType, target: T.StructType) -> Callable[[Column], Column]:
    """Turn a record written with one schema into the fields of another."""
    names = set(written.fieldNames())

    def read(doc: Column) -> Column:
        fields = [(doc[f.name] if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in target.fields]
        return F.when(doc.isNotNull(), F.struct(*fields, doc[CORRUPT].alias(CORRUPT)))

    return read


def from_versioned_messages(messages: DataFrame, schemas: dict[int, T.StructType],
                            target: T.StructType, keep: list[str] | None = None
                            ) -> tuple[DataFrame, DataFrame]:
    """Read framed messages as rows of ``target``.

    Each body is parsed with the writer schema named by its id; target fields
    the writer schema lacks are null. Messages with another magic byte, an
    unknown id or a body that does not parse go to the quarantine.
    """
    v = F.col("value")
    magic_ok = (F.length(v) >= 5) & (F.substring(v, 1, 1) == F.lit(MAGIC_BYTE))
    sid = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).try_cast("int")
    body = text(F.substring(v, 6, 1 << 30))
    framed = messages.withColumn("schema_id", F.when(magic_ok, sid))
    parsed = None
    for schema_id, schema in schemas.items():
        with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
        doc = F.from_json(body, with_corrupt,
                          {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
        as_target = F.transform(F.array(doc), _reader_of(schema, target))[0]
        cond = F.col("schema_id") == schema_id
        parsed = F.when(cond, as_target) if parsed is None else parsed.when(cond, as_target)
    out = framed.withColumn("__doc", F.explode(F.array(parsed)))
    bad = F.col("__doc").isNull() | F.col(f"__doc.{CORRUPT}").isNotNull()
    rows = out.filter(~bad).select(*(keep or []), "schema_id",
                                   *[F.col(f"__doc.{f}").alias(f) for f in target.fieldNames()])
    reason = (F.when(~F.coalesce(magic_ok, F.lit(False)), F.lit("bad header"))
              .when(~F.coalesce(F.col("schema_id").isin(*schemas.keys()), F.lit(False)), F.lit("unknown schema id"))
              .otherwise(F.lit("undecodable body")))
    quarantine = out.filter(bad).select(*messages.columns, reason.alias("reason"))
    return rows, quarantine


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Rows equal in (topic, partition, offset) are one delivered message."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def latest_entities(messages: DataFrame, schema: T.StructType, key_field: str) -> DataFrame:
    """Newest message per key by offset; tombstones remove the key.

    Only the newest value of each key is decoded. The key field comes from
    the message key; offset and timestamp of the message are kept.
    """
    keyed = (messages
             .select(text("key").alias("__key"), "offset", "value", "timestamp"))
    newest = latest_by_key(keyed, "__key", "offset", deleted=F.col("value").isNull())
    rows, _quarantine = decode_values(newest, schema, keep=["__key", "offset", "timestamp"])
    cols = [F.col("__key").alias(f) if f == key_field else F.col(f) for f in schema.fieldNames()]
    return rows.select(*cols, "offset", "timestamp")


def entity_changes(records: DataFrame, messages: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """What a changelog topic lacks to agree with ``records``, one row per differing key.

    Returns the key, ``change`` ('new', 'deleted' or 'changed'), ``changed_columns`` and the
    ``record`` to publish, null for a delete. Repeated records are copies. Lists that are
    null and empty count as equal; a newest message that does not decode counts as no record.
    """
    columns = schema.fieldNames()
    known = latest_entities(messages.filter(F.col("key").isNotNull()), schema, key)
    both = (records.dropDuplicates([key]).select(key, F.struct(*columns).alias("record"))
            .join(known.select(key, F.struct(*columns).alias("known")), key, "full"))

    def differs(field: T.StructField) -> Column:
        old, new = F.col(f"known.{field.name}"), F.col(f"record.{field.name}")
        if isinstance(field.dataType, T.ArrayType):
            old, new = (F.when(F.size(side) > 0, side) for side in (old, new))
        return F.when(~old.eqNullSafe(new), F.lit(field.name))

    named = F.array_compact(F.array(*[differs(schema[c]) for c in sorted(columns)]))
    one_side = F.col("known").isNull() | F.col("record").isNull()
    change = (F.when(F.col("known").isNull(), "new").when(F.col("record").isNull(), "deleted").otherwise("changed"))
    return (both.select(key, change.alias("change"),
                        F.when(one_side, F.array().cast("array<string>")).otherwise(named).alias("changed_columns"),
                        "record")
            .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
