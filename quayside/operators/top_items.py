"""The items with the highest scores for each user, without scoring every pair.

A score is the product of a user's and an item's factors, so it is at most the product
of their lengths. Items are compared in blocks, the longest factors first. Once a
user has ``n`` items that score more than any item of the next block could, all
later blocks are skipped; the result is the same as with all pairs scored.

Items are handed to the tasks in chunks of a bounded size. Only users who are not done go on to
the next chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.ids import dense_ids
from quayside.session import materialize, ship_package

BLOCK_ITEMS = 512
CHUNK_ITEMS = 500_000
# Above the rounding error of a product of factors.
SLACK = 1 + 1e-9
STATE = "user int, features array<float>, compared long, scores array<double>, items array<int>"


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


class Ranking:
    """The best ``n`` items so far of some users; places not taken score minus infinity."""

    def __init__(self, scores: np.ndarray, items: np.ndarray):
        self.scores, self.items = scores, items

    def add(self, users: np.ndarray, scores: np.ndarray, items: np.ndarray) -> None:
        """Merge the scores (users x items) of a block; ties go to the smaller item."""
        n = self.scores.shape[1]
        least = self.scores[users, -1]
        if len(items) >= n:
            least = np.maximum(least, np.partition(scores, len(items) - n, axis=1)[:, len(items) - n])
        row, column = np.nonzero(scores >= least[:, None])
        who = np.concatenate([np.repeat(users, n), users[row]])
        score = np.concatenate([self.scores[users].ravel(), scores[row, column]])
        item = np.concatenate([self.items[users].ravel(), items[column]])
        order = np.lexsort((item, -score, who))
        who, score, item = who[order], score[order], item[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        best = place < n
        self.scores[who[best], place[best]] = score[best]
        self.items[who[best], place[best]] = item[best]


def _compare(shared, n: int):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, factors, lengths = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            users = _matrix(batch.column("features"), float)
            reach = np.linalg.norm(users, axis=1) * SLACK
            compared = batch.column("compared").to_numpy().copy()
            best = Ranking(_matrix(batch.column("scores"), float), _matrix(batch.column("items"), np.int32))
            for start in range(0, len(items), BLOCK_ITEMS):
                active = np.flatnonzero(reach * lengths[start] >= best.scores[:, -1])
                if not len(active):
                    break
                block = slice(start, start + BLOCK_ITEMS)
                best.add(active, users[active] @ factors[block].T, items[block])
                compared[active] += len(items[block])
            yield pa.RecordBatch.from_arrays(
                [batch.column("user"), batch.column("features"), pa.array(compared),
                 pa.array(list(best.scores), pa.list_(pa.float64())),
                 pa.array(list(best.items), pa.list_(pa.int32()))],
                ["user", "features", "compared", "scores", "items"])
    return step


def top_items(users: DataFrame, items: DataFrame, n: int = 5, chunk_items: int = CHUNK_ITEMS) -> DataFrame:
    """The ``n`` items with the highest scores for each user; ties go to the smaller id.

    Both tables hold id and features, arrays of one length. Returns user, rank, item, score and
    compared: the number of items that the user was compared with.
    """
    spark = users.sparkSession
    ship_package(spark)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2))
    keyed = items.select(F.struct((-length).alias("shorter"), "id").alias("key"), "features")
    places = dense_ids(keyed, "key", "place")
    ordered = materialize(keyed.join(places, "key").withColumn("chunk", F.floor(F.col("place") / chunk_items)),
                          "items-by-length")
    state = users.select(
        F.col("id").alias("user"), "features", F.lit(0).cast("long").alias("compared"),
        F.array_repeat(F.lit(float("-inf")), n).alias("scores"), F.array_repeat(F.lit(-1), n).alias("items"))
    done = []
    for chunk in range((ordered.agg(F.max("chunk")).first()[0] or 0) + 1):
        rows = ordered.filter(F.col("chunk") == chunk).orderBy("place").select(
            "key.id", "key.shorter", "features").toArrow().combine_chunks()
        if not rows.num_rows:
            break
        lengths = -rows.column("shorter").to_numpy()
        if chunk:  # users whose last place no item of this chunk can take are done
            open_places = length * SLACK * float(lengths[0]) >= F.element_at("scores", -1)
            done.append(state.filter(~open_places))
            state = state.filter(open_places)
        factors = _matrix(rows.column("features").combine_chunks(), float)
        shared = spark.sparkContext.broadcast((rows.column("id").to_numpy().astype(np.int32), factors, lengths))
        state = materialize(state.mapInArrow(_compare(shared, n), STATE), "top-items")
    for part in done:
        state = state.unionByName(part)
    return (state.select("user", "compared", F.posexplode(F.arrays_zip("items", "scores")).alias("place", "found"))
            .filter("found.items >= 0")
            .select("user", (F.col("place") + 1).cast("int").alias("rank"), F.col("found.items").alias("item"),
                    F.col("found.scores").alias("score"), "compared"))
