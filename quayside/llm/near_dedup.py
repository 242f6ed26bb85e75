"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct shingles of five words. Instead of a band
of its own for each table, two small collections of short bands are computed,
and each pair of a left and a right band is the key of one table: 2 x 16
bands give 256 tables, for an eighth of the hashing. Two documents are
candidates if any left and any right band agree, which documents with a
similarity of 0.75 miss with a probability of 0.0003, those with 0.85 with
less than 0.000001. Candidates are confirmed on their full shingle sets.
Where a bucket holds several components, sketches of 1024 further MinHash values
rule out most pairs first: a pair must agree in at least ``MIN_AGREEING`` of them,
which similar pairs miss with a probability of 0.00003.

Documents with equal sets are merged first. Within a table, members are then
compared with the smallest one; only members still outside the bucket's main
component are compared further, and each pair in one table only. A group of copies thus costs about its size,
not its square, and no candidate pair between components is skipped.

Defined results: a null text or one without words has no shingles and is
linked with nothing. A text of fewer than five words is one shingle. Rows that
repeat a ``doc_id`` with one text share a decision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quayside.llm.common import drop_rows, keep_ids, map_batches
from quayside.llm.components import connected_components
from quayside.session import materialize
from quayside.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 16       # in each of the two collections
BAND_HASHES = 3  # MinHash values in a band
SKETCH_VALUES = 1024  # two bits each
MIN_AGREEING = 781

_RANDOM = np.random.default_rng(20240)
_POSITION = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands of ``n`` hash functions."""
    return (_RANDOM.integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            _RANDOM.integers(0, 2**63, n, dtype=np.uint64))


_BAND_FUNCTIONS = _hash_functions(2 * BANDS * BAND_HASHES)
_SKETCH_FUNCTIONS = _hash_functions(SKETCH_VALUES)
_CHUNK = 1 << 16  # shingles hashed at a time, so they stay in the CPU's cache

SIGNATURE = ("doc_id long, n_shingles long, set_key binary, "
             "left_bands array<long>, right_bands array<long>")


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    if n > 0:
        return np.unique(_mixed(sum(hashes[i:i + n] * _POSITION[i] for i in range(SHINGLE_WORDS))))
    return _mixed(np.array([(hashes * _POSITION[:len(words)]).sum()])) if words else hashes


def min_hashes(sets: list[np.ndarray], functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of MinHash values for each (non-empty) shingle set."""
    out = np.empty((len(sets), len(functions[0])), np.uint64)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (size == 0 or size + len(sets[last]) <= _CHUNK):
            size += len(sets[last])
            last += 1
        values = np.concatenate(sets[first:last])
        starts = np.cumsum([0] + [len(s) for s in sets[first:last - 1]])
        for i, (factor, summand) in enumerate(zip(*functions)):
            out[first:last, i] = np.minimum.reduceat(values * factor + summand, starts)
        first = last
    return out


def _bands(values: np.ndarray) -> np.ndarray:
    """The keys of all left and right bands, told apart by their number."""
    values = values.reshape(len(values), 2 * BANDS, BAND_HASHES)
    keys = (_mixed(values) * _BAND_FUNCTIONS[0][:BAND_HASHES]).sum(axis=2, dtype=np.uint64)
    return _mixed(keys + np.arange(2 * BANDS, dtype=np.uint64)).view(np.int64)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        full = [s for s in sets if len(s)]
        bands = _bands(min_hashes(full, _BAND_FUNCTIONS))
        filled = np.cumsum([0] + [len(s) > 0 for s in sets]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").cast(pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.ListArray.from_arrays(filled * BANDS, bands[:, :BANDS].ravel()),
            pa.ListArray.from_arrays(filled * BANDS, bands[:, BANDS:].ravel()),
        ], ["doc_id", "n_shingles", "set_key", "left_bands", "right_bands"])


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Two bits of each of ``SKETCH_VALUES`` MinHash values: all low bits, then all high ones."""
    values = _mixed(min_hashes(sets, _SKETCH_FUNCTIONS))
    bits = np.stack([values & np.uint64(1), values & np.uint64(2)], axis=1) > 0
    return np.packbits(bits, axis=2).reshape(len(sets), SKETCH_VALUES // 4).view(np.int64)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array(list(sketches(sets)), pa.list_(pa.int64()))], ["doc_id", "shingles", "sketch"])


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose shingle sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _buckets(sets: DataFrame) -> DataFrame:
    """Table keys with at least two members: key, member and n (its shingles).

    Most documents share no left band with another, so only those that do are
    expanded into pairs of bands.
    """
    left = sets.select("member", F.explode("left_bands").alias("left_band"))
    shared = left.groupBy("left_band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    keys = (left.join(shared, "left_band")
            .join(sets.select("member", "n", "right_bands"), "member")
            .select("member", "n", "left_band", F.explode("right_bands").alias("right_band"))
            .select("member", "n", F.xxhash64("left_band", "right_band").alias("key")))
    keys = materialize(keys, "table-keys")
    lowest = (keys.groupBy("key")
              .agg(F.min(F.struct("member", "n")).alias("lowest"), F.count(F.lit(1)).alias("size"))
              .filter("size > 1").drop("size"))
    return materialize(keys.join(lowest, "key"), "buckets")


def _pairs(rows: DataFrame, a: str, n_a: str, b: str, n_b: str) -> DataFrame:
    """Distinct pairs that their sizes allow to be similar enough."""
    return (rows.filter(F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * SIMILARITY_PERCENT)
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    rows = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    return map_batches(rows.select("a", "b", "x", "y"), _similar, "a long, b long", "links")


def _agreeing(a: str, b: str) -> Column:
    """Number of values in which two sketches agree."""
    words = SKETCH_VALUES // 64
    differing = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]).bitwiseOR(
        F.col(a)[i + words].bitwiseXOR(F.col(b)[i + words]))) for i in range(words)]
    return F.lit(SKETCH_VALUES) - sum(differing[1:], differing[0])


def _first_shared_key() -> Column:
    """Of the tables in which a pair meets, the key of one that both sides agree on."""
    return F.xxhash64(*(F.array_min(F.array_intersect(side, f"stray_{side}"))
                        for side in ("left_bands", "right_bands")))


def _across(buckets: DataFrame, components: DataFrame, sets: DataFrame, shingles: DataFrame) -> DataFrame:
    """Pairs within a bucket that are not yet in one component.

    One side always lies outside the component that holds most of the bucket.
    """
    members = buckets.select("key", "member", "n").join(
        components.withColumnRenamed("node", "member"), "member", "left")
    members = members.withColumn("component", F.coalesce("component", "member"))
    main = (members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
            .groupBy("key").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                F.count(F.lit(1)).alias("parts"))
            .filter("parts > 1").drop("parts"))
    compared = sets.select("member", "left_bands", "right_bands").join(
        shingles.select(F.col("doc_id").alias("member"), "sketch"), "member")
    members = materialize(members.join(main, "key").join(compared, "member"), "open-buckets")
    strays = members.filter("component <> main").drop("main")
    strays = strays.select("key", *(F.col(c).alias(f"stray_{c}") for c in strays.columns if c != "key"))
    return _pairs(strays.join(members, "key")
                  .filter("component <> stray_component AND (component = main OR stray_member < member)")
                  .filter(_agreeing("sketch", "stray_sketch") >= MIN_AGREEING)
                  .filter(_first_shared_key() == F.col("key")),
                  "stray_member", "stray_n", "member", "n")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of near-duplicates of each document.

    ``docs`` needs the columns ``doc_id`` and ``text``. Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest ``doc_id`` that can be
    reached over links) and kept (whether it is this document).
    """
    docs = docs.select("doc_id", "text")
    signatures = map_batches(docs, _signatures, SIGNATURE, "signatures")
    sets = materialize(
        signatures.filter("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("member"), F.first("n_shingles").alias("n"),
             F.first("left_bands").alias("left_bands"), F.first("right_bands").alias("right_bands")),
        "shingle-sets")
    buckets = _buckets(sets)
    linked = materialize(buckets.select(F.col("member").alias("doc_id")).distinct(), "members")
    shingles = map_batches(keep_ids(docs, linked, "doc_id"), _sets,
                           "doc_id long, shingles binary, sketch array<long>", "shingles")
    near = materialize(_pairs(buckets.filter("member <> lowest.member"),
                              "member", "n", "lowest.member", "lowest.n"), "pairs")
    links = _confirmed(near, shingles)
    further = _across(buckets, connected_components(links), sets, shingles).join(near, ["a", "b"], "left_anti")
    components = connected_components(links.unionByName(_confirmed(further, shingles)))
    labels = (sets.select("set_key", "member")
              .join(components.withColumnRenamed("node", "member"), "member", "left")
              .select("set_key", F.coalesce("component", "member").alias("component")))
    return (signatures.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, all its columns unchanged."""
    return drop_rows(docs, lambda rows: near_duplicates(rows).filter("NOT kept"), "near-duplicates")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of every document of a folder of tables."""
    return near_duplicates(read_table(spark, folder, "documents"))
