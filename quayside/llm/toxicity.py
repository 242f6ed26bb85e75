"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single words. A factorization machine
also gives every term a short vector, and the product of two terms' vectors
is the weight of seeing both in one document, so it can learn that a mention
of a group is harmless but is not next to an insult.

A document is the set of its distinct terms: all its words, and their first
four and five bytes, which inflected forms of a word share. Each term is a
64-bit hash. The model knows the terms that go with the label more often than
chance explains among so many terms, and those that do so among the documents
holding one of the former: words that matter only next to another one.

Defined results: null, empty and unknown texts have no terms and get the
model's base rate. Without two classes to learn from, every score is about
the share of toxic training documents; without labels, nothing is rejected.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayside.llm.common import copied_if_small, drop_rows, fit_in_one_task, map_batches
from quayside.session import materialize
from quayside.sources.tables import read_table

MAX_TRAINING_DOCUMENTS = 20_000
STEM_BYTES = (4, 5)
FACTORS = 4
STEPS = 3000
BATCH = 256
LEARNING_RATE = 0.5
WEIGHT_DECAY = 1e-5
HOLD_OUT_FOLDS = 5

# Everything but digits, letters and non-ASCII bytes separates terms; A-Z become a-z.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[int]:
    """Hashes of a text's distinct terms."""
    words = set((text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split())
    stems = {word[:size] for word in words for size in STEM_BYTES}
    return list(map(xxh3_64_intdigest, words | stems))


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each hash among sorted ``known`` ones, and which are there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _sum_by_document(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the rows of each document; documents without rows get zeros."""
    padded = np.concatenate([values, np.zeros_like(values[:1], shape=(1, *values.shape[1:]))])
    sums = np.add.reduceat(padded, starts[:-1], axis=0)
    sums[starts[1:] == starts[:-1]] = 0
    return sums


class FactorizationMachine:
    """Scores of documents given as flat arrays of term rows."""

    def __init__(self, hashes, bias, linear, factors):
        self.hashes = hashes  # sorted; the other arrays have a row for each
        self.bias, self.linear, self.factors = bias, linear, factors

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores, and the vectors' sum for each document, which training reuses."""
        vectors = self.factors[rows]
        total = _sum_by_document(vectors, starts)
        pairs = 0.5 * (total ** 2 - _sum_by_document(vectors ** 2, starts)).sum(axis=1)
        logit = self.bias + _sum_by_document(self.linear[rows], starts) + pairs
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), total

    def score(self, documents: list[list[int]]) -> np.ndarray:
        starts = np.cumsum([0] + [len(d) for d in documents])
        rows, known = _find(self.hashes, np.fromiter(chain.from_iterable(documents), np.uint64, starts[-1]))
        starts = np.concatenate([[0], np.cumsum(known)])[starts]
        return self.forward(rows[known], starts)[0]

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, self.hashes, self.bias, self.linear, self.factors)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> FactorizationMachine:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(*(arrays[name] for name in arrays.files))


def _telling(terms: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """Terms that go with the label, sorted, by the log-likelihood ratio test.

    ``labels`` has the label of each term's document, ``share`` is that of toxic documents.
    The threshold rises with the number of terms tested, so chance passes none.
    """
    if not 0 < share < 1:
        return terms[:0]
    tested, seen = np.unique(terms, return_counts=True)
    toxic, counts = np.unique(terms[labels > 0], return_counts=True)
    with_label = np.zeros(len(tested))
    with_label[np.searchsorted(tested, toxic)] = counts
    ratio = np.zeros(len(tested))
    for found, expected in ((with_label, seen * share), (seen - with_label, seen * (1 - share))):
        ratio += 2 * found * np.log(np.maximum(found, 1e-9) / np.maximum(expected, 1e-9))
    return tested[ratio > 2 * np.log(max(1, len(tested))) + 5]


def train(terms: np.ndarray, ends: np.ndarray, toxic: np.ndarray) -> FactorizationMachine:
    """Fit a machine on labelled documents (0 or 1) with AdaGrad.

    ``terms`` has the hashes (uint64) of all documents, one after the other; those of
    document i lie between ``ends[i]`` and ``ends[i + 1]``.
    """
    rate = (toxic.sum() + 0.5) / (len(toxic) + 2)  # below one half without documents
    random = np.random.default_rng(7)
    document = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(ends))
    chosen = terms[:0]
    if len(toxic):
        chosen = _telling(terms, toxic[document], toxic.mean())
        near = np.zeros(len(toxic), bool)
        near[document[_find(chosen, terms)[1]]] = True
        if near.any():
            inside = near[document]
            chosen = np.union1d(chosen, _telling(terms[inside], toxic[document[inside]], toxic[near].mean()))
    model = FactorizationMachine(
        chosen, np.float32(np.log(rate / (1 - rate))), np.zeros(len(chosen), np.float32),
        random.normal(0, 0.01, (len(chosen), FACTORS)).astype(np.float32))
    if not len(chosen):
        return model
    row, known = _find(chosen, terms)
    row, documents = row[known], len(toxic)
    ends = np.concatenate([[0], np.cumsum(np.bincount(document[known], minlength=documents))])
    seen = [1e-3, np.full(len(chosen), 1e-3), np.full((len(chosen), FACTORS), 1e-3)]
    for _ in range(STEPS):
        batch = random.integers(0, documents, BATCH)
        size = ends[batch + 1] - ends[batch]
        starts = np.concatenate([[0], np.cumsum(size)])
        rows = row[np.repeat(ends[batch] - starts[:-1], size) + np.arange(starts[-1])]
        predicted, total = model.forward(rows, starts)
        error = (predicted - toxic[batch]) / BATCH
        each = np.repeat(error, size)
        pairs = each[:, None] * (np.repeat(total, size, axis=0) - model.factors[rows])
        seen[0] += error.sum() ** 2
        model.bias = np.float32(model.bias - LEARNING_RATE * error.sum() / np.sqrt(seen[0]))
        step = np.bincount(rows, each, len(chosen)) + WEIGHT_DECAY * model.linear
        seen[1] += step ** 2
        model.linear -= (LEARNING_RATE * step / np.sqrt(seen[1])).astype(np.float32)
        step = np.stack([np.bincount(rows, pairs[:, f], len(chosen)) for f in range(FACTORS)], 1)
        step += WEIGHT_DECAY * model.factors
        seen[2] += step ** 2
        model.factors -= (LEARNING_RATE / 10 * step / np.sqrt(seen[2])).astype(np.float32)
    return model


def _training_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.array(terms(t), np.uint64).view(np.int64) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], ["toxic", "terms"])


def _fit(rows: pa.Table) -> bytes:
    toxic, terms = (rows.column(name).combine_chunks() for name in ("toxic", "terms"))
    return train(terms.flatten().to_numpy().view(np.uint64),
                 np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]).astype(np.int64),
                 toxic.to_numpy()).to_bytes()


def fit_model(docs: DataFrame, labels: DataFrame) -> bytes:
    """Train on documents with a label 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``MAX_TRAINING_DOCUMENTS`` are used, chosen by a hash of their ids.
    """
    chosen = materialize(
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS), "labels")
    rows = docs.select("doc_id", "text").join(copied_if_small(chosen), "doc_id")
    return fit_in_one_task(map_batches(rows.select("toxic", "text"), _training_rows,
                                       "toxic int, terms array<long>", "training-terms"), _fit)


def score_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Score the whole text of each document: doc_id, score (0 to 1) and predicted (0 or 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine.from_bytes(shared.value)
        for batch in batches:
            score = machine.score([terms(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(score.astype(np.float64)),
                 pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(docs.select("doc_id", "text"), step,
                       "doc_id long, score double, predicted int", "toxicity")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT_FOLDS == 0


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without documents predicted to be toxic, all their columns unchanged."""
    model = fit_model(docs, labels.filter(~held_out()))
    return drop_rows(docs, lambda rows: score_documents(rows, model).filter("predicted = 1"), "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder of tables, learned from its labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_model(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
