"""From raw documents to training sequences, one filter after the other.

Each stage takes the documents that the one before it kept, as a written table.
Run it on a folder of tables with ``run(spark, folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.decontaminate import drop_contaminated
from quayside.llm.exact_dedup import drop_copies
from quayside.llm.near_dedup import drop_near_duplicates
from quayside.llm.packing import pack_documents
from quayside.llm.toxicity import drop_toxic
from quayside.session import materialize
from quayside.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold too little benchmark text to count as contaminated."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the token ids of each piece and its place in a sequence."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
