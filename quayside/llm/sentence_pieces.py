"""Encoding texts into sentence pieces by backtracking, and decoding them.

A merge-type model starts from single characters and keeps joining the
neighbours whose joint piece has the best score. The result is the only
sequence of pieces in which every two neighbours are compatible: merging their
joint text gives the same two pieces again. So it can be searched for directly.
An Aho-Corasick automaton finds all pieces in the text; the longest one that is
compatible with the piece before it is taken at each position. Where none is left,
the search goes back one piece and marks the position in a bit field, so that it
is never tried again.

No piece goes on from one word to the next, or from letters to punctuation. Words are
therefore encoded one by one, and those seen before are looked up.

Defined results: a null or empty text has no pieces. Characters that no piece
covers become bytes. Bytes that form no character are decoded as U+FFFD.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from operator import add

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm.common import map_batches
from quayside.session import ship_package
from quayside.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
# Pieces hold either Latin letters or other characters, and spaces only at their start.
_LATIN = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_WORD = re.compile(f"{SPACE}*(?:[{_LATIN}]+|[^{_LATIN}{SPACE}]+)|{SPACE}+")
# Words and pairs that a task remembers, and the longest word among them.
REMEMBERED = 250_000
REMEMBERED_LENGTH = 64


class Remembered(dict):
    """Results of a function by its argument, forgotten once there are too many."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        found = self.find(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class PieceEncoder:
    """Encodes as the merge-type model in the file ``path`` does; it must know all bytes."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        self.byte_ids = [i for i in ids if self.model.is_byte(i)]
        self.ids = {self.model.id_to_piece(i): i for i in ids
                    if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))}
        if len(self.byte_ids) != 256 or not all(map(_WORD.fullmatch, self.ids)):
            raise ValueError(f"{path} has no piece for every byte, or pieces that span words")
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        # Some pieces are never reached by merging.
        reached = {piece for piece in self.ids if self.merge(piece) == [piece]}
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}  # the next shorter piece that starts a piece
        for piece in reached:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
            starts = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((s for s in starts if s in reached), piece[:1] if piece[1:] else "")
        self.automaton.make_automaton()
        self.pairs, self.words = Remembered(self.compatible), Remembered(self.encode_word)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best score first, then the leftmost pair."""
        parts = list(text)
        while True:
            joint = [(-self.scores[pair], at) for at, pair in enumerate(map(add, parts, parts[1:]))
                     if pair in self.scores]
            if not joint:
                return parts
            at = min(joint)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joint text of two pieces leaves them as they are."""
        return not pair[0] or self.merge("".join(pair)) == list(pair)

    def split(self, word: str) -> list[str]:
        """The pieces of a word; a character without a piece stands for itself."""
        longest = list(word)  # piece that starts at each position
        for end, (back, piece) in self.automaton.iter(word):
            longest[end - back] = piece
        pairs, shorter, size = self.pairs, self.shorter, len(word)
        failed, taken, left, at = bytearray(size // 8 + 1), [], "", 0
        piece = longest[0]
        while True:
            end = at + len(piece)
            if pairs[left, piece] and not failed[end >> 3] >> (end & 7) & 1:
                taken.append(piece)
                if end == size:
                    return taken
                left, at, piece = piece, end, longest[end]
                continue
            piece = shorter.get(piece)
            while not piece:  # nothing fits here, so the piece before was wrong
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(taken[-1])
                piece = shorter.get(taken.pop())
                left = taken[-1] if taken else ""

    def encode_word(self, word: str) -> bytes:
        ids = array("i")
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def encode(self, text: str) -> array:
        """Ids of a whole text."""
        words = _WORD.findall(self.model.normalize(text))
        return array("i", b"".join(map(self.words.__getitem__, words)))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PieceEncoder:
    """The encoder for a model file, kept for later batches of the same process."""
    return PieceEncoder(path)


def _encode(path: str):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            values, ends = array("i"), array("i", [0])
            for text in batch.column("text"):
                values.extend(encoder.encode(text.as_py() or ""))
                ends.append(len(values))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), ids],
                                             ["doc_id", "ids"])
    return step


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of each whole text of ``docs`` (doc_id, text): doc_id and ids.

    ``model`` is the path of the model's file, which every executor can read.
    """
    return map_batches(docs.select("doc_id", "text"), _encode(model), "doc_id long, ids array<int>",
                       "piece-ids")


def decode(ids: str, model: str) -> Column:
    """The text that a column of piece ids stands for."""
    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        processor = load_encoder(model).model
        values, ends = column.values.to_numpy(), column.offsets.to_numpy().tolist()
        return pa.array((processor.decode(values[start:end].tolist())
                         for start, end in zip(ends, ends[1:])), pa.string())

    return texts(ids)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the piece ids of every document of a folder of tables, and of their decoded text.

    ``tokenizer_dir`` holds the model's file; it defaults to $TOKENIZER_DIR.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    ship_package(spark)
    encoded = encode_documents(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode("ids", model).cast("binary"), 256).alias("decoded_sha256"))
