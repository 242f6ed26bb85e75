"""Removing passages that earlier documents already hold.

Texts are cut into units: lines, and sentences within lines, since shared
passages are often pasted into a running paragraph. Units are compared by a
digest of their words, in lower case and without punctuation. The first
occurrence of a unit, by document id and place, stays, and every later one is
removed, however short. On request, only passages of some length are removed.

Tasks exchange only the digests and numbers of units. What to remove from a document
comes back as a bit for each of its units, and its offsets are found again
while its text is cut.

Defined results: null texts stay null. Units without a word are never
compared and end no passage. Rows without an id of their own are
treated by their own text, in the order of their ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from quayside.llm.common import by_own_ids, copied_if_small, free_name, map_batches
from quayside.session import materialize
from quayside.sources.tables import read_table

_UNIT = re.compile(r"[^\n]+?(?:[.!?]+(?=\s)|(?=\n)|$)\s*", re.A)
_WORD = re.compile(r"\w+")
UNITS = "doc_id long, number int, digest binary"
SPANS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()),
                                  T.StructField("last", T.IntegerType())]))
WORD_BITS = 63  # units whose bits share a number


def split_units(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of each unit with a word, in order."""
    for unit in _UNIT.finditer(text):
        words = _WORD.findall(unit.group().lower())
        if words:
            yield unit.start(), unit.end(), words


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc_id, number, xxh3_128_digest(" ".join(words).encode()))
                for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")))
                for number, (_, _, words) in enumerate(split_units(text or ""))]
        types = (pa.int64(), pa.int32(), pa.binary())
        columns = list(zip(*rows)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["doc_id", "number", "digest"])


def repeated_units(docs: DataFrame) -> DataFrame:
    """Units that an earlier document, or an earlier part of the same one, already holds.

    Returns doc_id and units: numbers whose lowest bits stand for 63 units each, with
    the position (at) of each number.
    """
    units = map_batches(docs.select("doc_id", "text"), _units, UNITS, "units")
    # Written first, so that Spark can split a very common unit among tasks in the join.
    original = materialize(
        units.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "number")).alias("original"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").drop("n"), "originals")
    later = units.join(original, "digest").filter(F.struct("doc_id", "number") > F.col("original"))
    bit = F.expr(f"shiftleft(1L, number % {WORD_BITS})")
    return (later.groupBy("doc_id", F.floor(F.col("number") / WORD_BITS).cast("int").alias("at"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("at", "bits")).alias("units")))


def passages(text: str, units: list[dict], min_words: int = 0) -> list[tuple[int, int]]:
    """Start and end of each run of the given ``units`` in a text, of at least ``min_words`` words."""
    bits = {part["at"]: part["bits"] for part in units}
    found, first, last, size = [], None, 0, 0
    for number, (start, end, words) in enumerate(split_units(text)):
        if bits.get(number // WORD_BITS, 0) >> number % WORD_BITS & 1:
            first, last, size = start if first is None else first, end, size + len(words)
        elif first is not None:
            found.append((first, last, size))
            first, size = None, 0
    if first is not None:
        found.append((first, last, size))
    return [(first, last) for first, last, size in found if size >= min_words]


def _cut(units: str, removed: str, min_words: int):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), []
            for row, (text, marked) in enumerate(zip(texts, batch.column(units).to_pylist())):
                spans.append(passages(text, marked, min_words) if marked else [])
                starts, ends = [0, *(last for _, last in spans[-1])], [first for first, _ in spans[-1]]
                if ends:
                    texts[row] = "".join(text[a:b] for a, b in zip(starts, [*ends, len(text)]))
            kept = {name: batch.column(name) for name in batch.schema.names if name != units}
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_pydict(kept | {
                "text": pa.array(texts, pa.string()),
                removed: pa.array([[{"first": a, "last": b} for a, b in s] for s in spans], kind)})
    return step


def remove_repeated_passages(docs: DataFrame, min_words: int = 0) -> DataFrame:
    """``docs`` without the passages that earlier documents hold.

    The character offsets of what was cut out (first and last, the end excluded) are in a new
    column ``removed``; if there is one already, underscores are added to the name. With
    ``min_words``, later copies stay where fewer words in a row are repeated.
    """
    removed, units = free_name(docs, "removed"), free_name(docs, "units")

    def work(rows: DataFrame) -> DataFrame:
        repeated = copied_if_small(materialize(
            repeated_units(rows).withColumnRenamed("units", units), "repeated-units"))
        schema = T.StructType([*rows.schema.fields, T.StructField(removed, SPANS)])
        return map_batches(rows.join(repeated, "doc_id", "left").select(*rows.columns, units),
                           _cut(units, removed, min_words), schema, "cut-documents")

    return by_own_ids(docs, work)


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of tables without the passages that earlier ones hold."""
    return remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
