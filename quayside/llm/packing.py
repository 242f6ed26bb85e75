"""Packing documents into token sequences of a fixed length.

Every document becomes its token ids and an end id. Whatever fills whole
sequences is cut off as such; the rests are packed first-fit decreasing. That
needs many rests to choose from, not all of them, so documents are dealt into
randomised groups of a bounded size, each packed on its own. Within a group a
tournament tree over the free space of all sequences finds the first one in
which a rest fits in logarithmic time.

Defined results: a null text counts as empty and still yields its end id. The
text of a special token is read as that token.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import map_batches
from quayside.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
GROUP_DOCUMENTS = 4096
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

TOKENS = "doc_id long, doc_tokens long, checksums array<long>"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer whose ranks are stored in the file ``path``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, items being placed from the longest to the shortest.

    The leaves of the tree are the bins' free space and each inner node is the
    larger of its two children, so the first bin with enough room is found by
    going left wherever the left child still has it.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def _tokens(path: str, with_ids: bool):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = load_tokenizer(path), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            ids = [tokenizer.encode_to_numpy(t or "", allowed_special="all").astype("<u4", copy=False)
                   .tobytes() + end for t in batch.column("text").to_pylist()]
            step_bytes = 4 * SEQUENCE_TOKENS
            columns = {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "doc_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "checksums": pa.array([[zlib.crc32(x[i:i + step_bytes])
                                        for i in range(0, len(x), step_bytes)] for x in ids],
                                      pa.list_(pa.int64())),
            }
            if with_ids:
                columns["ids"] = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
    return step


def _pack_group(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
    """The pieces of a group's documents: whole sequences first, then the packed rests."""
    docs = docs.sort_values(["doc_id", "doc_tokens"], kind="stable", ignore_index=True)
    total = docs["doc_tokens"].to_numpy()
    whole, rest = total // SEQUENCE_TOKENS, total % SEQUENCE_TOKENS
    count = whole + (rest > 0)
    doc = np.repeat(np.arange(len(docs)), count)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    start = number * SEQUENCE_TOKENS
    length = np.minimum(total[doc] - start, SEQUENCE_TOKENS)
    is_rest = length < SEQUENCE_TOKENS
    sequence, offset = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    sequence[~is_rest] = np.arange((~is_rest).sum())
    bins, offset[is_rest] = first_fit_decreasing(length[is_rest], SEQUENCE_TOKENS)
    sequence[is_rest] = (~is_rest).sum() + bins
    pieces = pd.DataFrame({
        "doc_id": docs["doc_id"].to_numpy()[doc], "start": start, "length": length,
        "ids_crc32": np.concatenate(docs["checksums"].to_list()), "doc_tokens": total[doc],
        "sequence_id": (int(key[0]) << 32) + sequence, "offset": offset})
    if "ids" in docs:
        pieces["ids"] = [docs["ids"][d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)]
    return pieces


def pack_documents(docs: DataFrame, tokenizer_dir: str, with_ids: bool = False) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and give each its place in a sequence.

    Returns doc_id, start (in the document), length, ids_crc32, doc_tokens,
    sequence_id and offset (in the sequence); ``with_ids`` adds the piece's token ids
    as little-endian unsigned 32-bit numbers.
    """
    path = os.path.join(tokenizer_dir, RANKS_FILE)
    tokens = map_batches(docs.select("doc_id", "text"), _tokens(path, with_ids),
                         TOKENS + ", ids binary" * with_ids, "tokens", rows=500)
    groups = -(-tokens.count() // GROUP_DOCUMENTS)
    dealt = tokens.withColumn("group", F.pmod(
        F.xxhash64("doc_id", "doc_tokens", "checksums"), F.lit(max(1, groups))))
    return dealt.groupBy("group").applyInPandas(_pack_group, PIECES + ", ids binary" * with_ids)


def packed_documents(spark: SparkSession, folder: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces and their sequences for all documents of a folder of tables.

    ``tokenizer_dir`` holds the tokenizer's file; it defaults to $TOKENIZER_DIR.
    """
    return pack_documents(read_table(spark, folder, "documents"),
                          tokenizer_dir or os.environ["TOKENIZER_DIR"])
