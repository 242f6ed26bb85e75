"""How document filters interact, in every order in which they can be applied.

Each document is tested once against every filter. What matters afterwards is
only which filters it fails, so documents are counted by language and by this
set: a few dozen cells, whatever the size of the corpus. Each cell is then
folded over every order of the filters, and the steps of all cells are added up.

The filters, by the letter that stands for them in an order:

* ``A``: fewer than 100 words;
* ``B``: fewer than 80 % of the words are distinct;
* ``C``: more than 10 % of the characters are capitals A to Z;
* ``D``: holds one of ``#$%&*|``;
* ``E``: another document with a smaller id has the same text.

Defined results: a null text counts as empty, a null language as the part with
an empty name. A document without id is no copy and has no labels; rows
that repeat an id are no copies of each other. Repeated labels count once.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.common import copied_if_small
from quayside.session import materialize
from quayside.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
WORD_BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#$%&*|]"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_by_text(text: Column) -> Column:
    """Letters of the filters that a text fails by itself."""
    words = F.filter(F.split(text, WORD_BREAKS), lambda word: word != "")
    return F.concat(
        F.when(F.size(words) < MIN_WORDS, "A").otherwise(""),
        F.when(100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words), "B")
        .otherwise(""),
        F.when(100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
               > MAX_CAPITALS_PERCENT * F.char_length(text), "C").otherwise(""),
        F.when(text.rlike(SYMBOLS), "D").otherwise(""))


def failed_filters(docs: DataFrame) -> DataFrame:
    """The filters that each row of ``docs`` (doc_id, text, lang) fails: doc_id, part and failed."""
    text = F.coalesce("text", F.lit(""))
    tested = materialize(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                    failed_by_text(text).alias("failed"),
                    F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "tested-documents")
    first = materialize(tested.groupBy("digest").agg(F.min("doc_id").alias("first"),
                                                     F.max("doc_id").alias("last"))
                        .filter("first < last").drop("last"), "first-copies")
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return (tested.join(copied_if_small(first), "digest", "left")
            .select("doc_id", "part", F.concat("failed", F.when(is_copy, "E").otherwise("")).alias("failed")))


def count_cells(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: their number n, and how many are good and toxic."""
    marked = materialize(
        labels.filter("quality = 1 OR toxic = 1").groupBy("doc_id")
        .agg(F.max(F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0))).alias("good"),
             F.max(F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0))).alias("toxic")), "marked")
    return (failed.join(copied_if_small(marked), "doc_id", "left").groupBy("part", "failed")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def _steps(order: Column) -> Column:
    """What happens to the documents of a cell at each step of an order."""
    def at_step(done: Column, letter: Column) -> Column:
        fails, here = F.contains(F.col("failed"), letter), F.col("n")
        leaves = fails & done["present"]
        counts = [(~fails & done["present"], here), (leaves, here), (fails & ~done["present"], here),
                  (F.col("failed") == letter, here), (leaves, F.col("good")), (leaves, F.col("toxic"))]
        step = F.struct(order.alias("filter_order"), (F.size(done["steps"]) + 1).alias("step"),
                        *(F.when(holds, value).otherwise(F.lit(0)).cast("long").alias(name)
                          for name, (holds, value) in zip(COUNTS, counts)))
        return F.struct((done["present"] & ~fails).alias("present"),
                        F.array_append(done["steps"], step).alias("steps"))

    no_steps = F.array().cast("array<struct<filter_order:string,step:int,"
                              + ",".join(f"{name}:bigint" for name in COUNTS) + ">>")
    return F.aggregate(F.split(order, ""), F.struct(F.lit(True).alias("present"), no_steps.alias("steps")),
                       at_step, lambda done: done["steps"])


def audit_orders(cells: DataFrame) -> DataFrame:
    """Counts of each part after every step of every order of the filters.

    ``cells`` comes from :func:`count_cells`. Returns part, filter_order, step, the
    documents kept and removed there, those that fail the step's filter but were
    gone already (redundant), those that fail no other (unique_fails), the good and the
    toxic documents removed, and shapley: the documents that the filter removes, summed
    over all orders.
    """
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = cells.select("part", F.inline(F.flatten(F.transform(orders, _steps))))
    merged = steps.groupBy("part", "filter_order", "step").agg(*(F.sum(c).alias(c) for c in COUNTS))
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return merged.withColumn("shapley", F.sum("removed").over(same_filter))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of all filters over the documents of a folder of tables."""
    failed = failed_filters(read_table(spark, folder, "documents"))
    return audit_orders(count_cells(failed, read_table(spark, folder, "labels")))
