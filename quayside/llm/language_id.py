"""Language identification in two steps: the family first, then the language.

Languages of one family share much of their spelling, so telling them apart
is left to linear support vector machines trained on just two of them at a
time. The families are told apart in the same way, on all their languages.

A text is described by the counts of all its byte trigrams, in lower case,
hashed to a fixed number of buckets; texts of any length are read whole.

Defined results: a null text or one without a letter is ``und`` with score 0.
Labels that are null teach nothing. A language that no family lists is a
family of its own.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import copied_if_small, fit_in_one_task, map_batches
from quayside.session import materialize
from quayside.sources.tables import read_table

FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
}
UNDETERMINED = "und"
TRAINING_DOCUMENTS = 1500  # of each language
BUCKETS = 4096
SVM_STEPS = 300
SVM_PENALTY = 1e-4
HOLD_OUT_FOLDS = 3

_FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}


def features(text: str) -> np.ndarray:
    """Unit vector of the square roots of a text's trigram counts."""
    data = np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    trigrams = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA77)
                ^ data[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    counts = np.sqrt(np.bincount(trigrams >> np.uint32(20), minlength=BUCKETS))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def support_vector_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the last one a bias, that separate the rows with y = 1 from those with y = -1.

    Minimises the squared hinge loss by accelerated gradient steps; both classes
    count the same, however many rows they have.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    weights = np.zeros(x.shape[1] + 1, np.float32)
    ahead = weights.copy()
    for step in range(SVM_STEPS):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        pull = share * slack * y
        moved = ahead * (1 - SVM_PENALTY / 4) + 0.5 * np.append(x.T @ pull, pull.sum())
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


class LanguageModel:
    """Pairwise separators between families, and between the languages of each family."""

    def __init__(self, pairs: list[tuple[str, str]], weights: np.ndarray, groups: dict[str, list[str]]):
        self.pairs, self.weights, self.groups = pairs, weights, groups
        self.at = {tuple(pair): i for i, pair in enumerate(pairs)}

    @classmethod
    def train(cls, x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        groups: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            groups.setdefault(_FAMILY_OF.get(language, f"only {language}"), []).append(language)
        families = np.array([_FAMILY_OF.get(v, f"only {v}") for v in languages])
        pairs, weights = [], []
        for labels, names in [(families, list(groups)), *((languages, g) for g in groups.values())]:
            for a, b in combinations(names, 2):
                rows = (labels == a) | (labels == b)
                pairs.append((a, b))
                weights.append(support_vector_machine(
                    x[rows], np.where(labels[rows] == a, 1, -1).astype(np.float32)))
        return cls(pairs, np.array(weights, np.float32).reshape(len(pairs), x.shape[1] + 1), groups)

    def _choose(self, names: list[str], margins: np.ndarray) -> tuple[str, float]:
        """The name that wins most of its duels, and how sure its closest duel is."""
        duels = {name: [] for name in names}
        for a, b in combinations(names, 2):
            margin = float(margins[self.at[a, b]])
            duels[a].append(margin)
            duels[b].append(-margin)
        best = max(names, key=lambda name: (sum(m > 0 for m in duels[name]), sum(duels[name])))
        return best, 1 / (1 + np.exp(-3 * min(duels[best], default=np.inf)))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.groups or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        margins = self.weights[:, :-1] @ features(text) + self.weights[:, -1]
        family, sure = self._choose(list(self.groups), margins)
        language, surer = self._choose(self.groups[family], margins)
        return language, float(sure * surer)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, self.weights, json.dumps([self.pairs, self.groups]))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LanguageModel:
        with np.load(io.BytesIO(data)) as arrays:
            weights, names = (arrays[name] for name in arrays.files)
        pairs, groups = json.loads(str(names))
        return cls(pairs, weights, groups)


def _training_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())],
                                         ["lang", "features"])


def _fit(rows: pa.Table) -> bytes:
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32)
    return LanguageModel.train(x.reshape(-1, BUCKETS), np.array(rows.column("lang").to_pylist(), str)
                               ).to_bytes()


def fit_model(docs: DataFrame) -> bytes:
    """Train on ``docs`` (doc_id, text, lang) with a language and a letter in the text.

    About ``TRAINING_DOCUMENTS`` of each language are used, chosen by a hash of
    their ids; all of them where a language has no more.
    """
    ids = docs.filter("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang").distinct()
    sizes = materialize(ids.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "language-sizes")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = materialize(ids.join(copied_if_small(sizes), "lang")
                         .filter(place * F.col("n") < TRAINING_DOCUMENTS).select("doc_id").distinct(),
                         "training-ids")
    rows = (docs.select("doc_id", "text", "lang").join(copied_if_small(chosen), "doc_id")
            .filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'"))
    return fit_in_one_task(map_batches(rows.select("lang", "text"), _training_rows,
                                       "lang string, features binary", "trigrams"), _fit)


def identify(docs: DataFrame, model: bytes) -> DataFrame:
    """Predict the language of each whole text: doc_id, lang_pred and score (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = LanguageModel.from_bytes(shared.value)
        for batch in batches:
            found = [languages.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select("doc_id", "text"), step,
                       "doc_id long, lang_pred string, score double", "predicted-languages")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT_FOLDS == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of a folder of tables, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    return identify(docs, fit_model(docs.filter(~held_out()))).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
