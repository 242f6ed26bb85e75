"""Deciding order commands as they arrive, and the order processing job.

Commands of an order may arrive late or twice. Per order the stream keeps
its status, total and the next expected ``seq``, and apart from these every command
that arrived ahead of a missing one; a command is decided only once every lower
``seq`` of its order is in, and a repeat of a decided command is ignored. The state
lives in Spark's checkpointed state store, so it survives restarts, and
submitted orders stay in state to keep rejecting later commands.

If the checkpoint is lost, a new stream starts from the event journal. An order goes on
after its last event: all commands up to there were decided, and those rejected
since then meet the same state again, so they are rejected again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from quayside import schemas
from quayside.operators import orders as O
from quayside.session import materialize, ship_package
from quayside.sources.keyed_table import KeyedTable
from quayside.streaming.common import (
    append_batch,
    batch_names,
    has_entries,
    read_batches,
    run_available,
    start,
    state_on_disk,
)

# Groups of orders that share a state, the most tasks that can decide commands at once.
BUCKETS = 256
ORDER_KEY = T.StructType([T.StructField("order_id", T.StringType())])
ORDER_STATE = T.StructType([T.StructField("status", T.StringType()), T.StructField("total", T.DoubleType()),
                            T.StructField("next_seq", T.LongType()), T.StructField("waiting", T.LongType())])
COMMAND_KEY = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("seq", T.LongType())])
WAITING = T.StructType([T.StructField("kind", T.StringType()), T.StructField("quantity", T.IntegerType()),
                        T.StructField("product", T.StringType()), T.StructField("price", T.DoubleType())])
DECISION_ROW = T.StructType(schemas.ORDER_DECISION.fields + WAITING.fields[1:])
DECISION_COLUMNS = schemas.ORDER_DECISION.fieldNames()


class OrderDecider(StatefulProcessor):
    """Decides the commands of each order in the order of their ``seq``.

    It works on a bucket of orders at a time, as calls cost more than rows.
    """

    def __init__(self, budget: float):
        self.budget = budget

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.orders = handle.getMapState("orders", ORDER_KEY, ORDER_STATE)
        self.waiting = handle.getMapState("waiting", COMMAND_KEY, WAITING)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        for row in initialState.itertuples():
            self.orders.updateValue((row.order_id,), (row.status, float(row.total), int(row.next_seq), 0))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            arrived: dict[str, dict[int, tuple]] = {}
            for order_id, seq, *command in zip(*(part[c] for c in ("order_id", "seq", *WAITING.fieldNames()))):
                if seq >= 1:
                    kind, quantity, product, price = (None if O.is_missing(v) else v for v in command)
                    arrived.setdefault(order_id, {}).setdefault(
                        int(seq), (kind, None if quantity is None else int(quantity),
                                   product, None if price is None else float(price)))
            decided = [row for order_id, commands in arrived.items() for row in self._decide(order_id, commands)]
            result = pd.DataFrame(decided, columns=DECISION_ROW.fieldNames())
            result["quantity"] = result["quantity"].astype("Int32")
            yield result

    def _decide(self, order_id: str, arrived: dict[int, tuple]) -> list[tuple]:
        """Decisions on the commands of an order that arrived, and on those that waited for them."""
        before = tuple(self.orders.getValue((order_id,)) or (O.NEW, 0.0, 1, 0))
        status, total, next_seq, waiting = before
        decided = []
        while True:
            command = self.waiting.getValue((order_id, next_seq)) if waiting else None
            if command is not None:
                command = tuple(command)
                self.waiting.removeKey((order_id, next_seq))
                waiting -= 1
                arrived.pop(next_seq, None)
            elif next_seq in arrived:
                command = arrived.pop(next_seq)
            else:
                break
            kind, quantity, _, price = command
            outcome, status, total = O.decide_one(status, total, kind, quantity, price, self.budget)
            decided.append((order_id, next_seq, kind, outcome, status, total, *command[1:]))
            next_seq += 1
        for seq, command in arrived.items():
            if seq > next_seq and not (waiting and self.waiting.containsKey((order_id, seq))):
                self.waiting.updateValue((order_id, seq), command)
                waiting += 1
        if (status, total, next_seq, waiting) != before:
            self.orders.updateValue((order_id,), (status, total, next_seq, waiting))
        return decided

    def close(self) -> None:
        pass


def decide_stream(commands: DataFrame, budget: float = O.DEFAULT_BUDGET,
                  known: DataFrame | None = None) -> DataFrame:
    """Decisions (plus the item fields) for a stream of commands.

    A stream without a checkpoint starts with the order states ``known``
    (order_id, status, total, next_seq), if given. Start it within ``state_on_disk``.
    """
    ship_package(commands.sparkSession)
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    cmds = commands.select(bucket, "order_id", "seq", *WAITING.fieldNames())
    return cmds.groupBy("bucket").transformWithStateInPandas(
        OrderDecider(budget), DECISION_ROW, "append", "none",
        None if known is None else known.select(bucket, "*").groupBy("bucket"))


def decisions_job(commands: DataFrame, decisions_path: str, checkpoint: str,
                  budget: float = O.DEFAULT_BUDGET, trigger: dict | None = None):
    """Append every decision once per micro-batch."""
    name = batch_names(commands.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select(*DECISION_COLUMNS), decisions_path, name(batch_id))

    return _run(decide_stream(commands, budget), checkpoint, write, trigger)


def _run(decided: DataFrame, checkpoint: str, write, trigger: dict | None):
    with state_on_disk(decided.sparkSession):
        if trigger is None:
            return run_available(decided, checkpoint, batch_fn=write)
        return start(decided, checkpoint, batch_fn=write, trigger=trigger)


def journal_events(decided: DataFrame) -> DataFrame:
    kinds = F.create_map(*[F.lit(x) for pair in O.EVENT_KINDS.items() for x in pair])
    is_add = F.col("kind") == O.ADD
    return (decided.filter(F.col("outcome") == O.ACCEPTED)
            .select("order_id", "seq", kinds[F.col("kind")].alias("kind"),
                    F.when(is_add, F.col("quantity")).alias("quantity"),
                    F.when(is_add, F.col("product")).alias("product"),
                    F.when(is_add, F.col("price")).alias("price")))


def processing_job(commands: DataFrame, decisions_path: str, journal_path: str, state_path: str,
                   checkpoint: str, budget: float = O.DEFAULT_BUDGET,
                   trigger: dict | None = None):
    """Decide commands, append decisions and journal events once per batch,
    and keep the current state of every order that has events.

    Whatever is lost comes back from the journal: a job that finds no state table
    rebuilds it, and one without a checkpoint goes on with the orders as their events left
    them, and may read all commands again.
    """
    spark = commands.sparkSession
    table = KeyedTable(spark, state_path, schemas.ORDER_STATE, "order_id")
    if not table.exists():
        table.write(rebuild_state(spark, journal_path))
    known = None
    if not has_entries(spark, f"{checkpoint}/commits"):
        journal = read_journal(spark, journal_path)
        if not journal.isEmpty():
            known = materialize(recovered_orders(journal), "recovered-orders")
    name = batch_names(commands.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(batch.select(*DECISION_COLUMNS), decisions_path, name(batch_id))
        append_batch(journal_events(batch), journal_path, name(batch_id))
        with_events = batch.filter(F.col("outcome") == O.ACCEPTED).select("order_id").distinct()
        last = (batch.join(with_events, "order_id", "left_semi")
                .groupBy("order_id").agg(F.max(F.struct("seq", "status", "total")).alias("s"))
                .select("order_id", "s.status", "s.total"))
        table.upsert(last, batch=name(batch_id))
        batch.unpersist()

    return _run(decide_stream(commands, budget, known), checkpoint, write, trigger)


def recovered_orders(journal: DataFrame) -> DataFrame:
    """Order states to go on from, by their events: order_id, status, total and next_seq."""
    last = journal.groupBy("order_id").agg((F.max("seq") + 1).alias("next_seq"))
    return O.replay(journal).join(last, "order_id")


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Every decision once; after a lost checkpoint some rejections are decided again."""
    return read_batches(spark, path, schemas.ORDER_DECISION).dropDuplicates(["order_id", "seq"])


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, schemas.ORDER_EVENT)


def rebuild_state(spark: SparkSession, journal_path: str) -> DataFrame:
    """Current order states from the journal alone (after losing the table)."""
    return O.replay(read_journal(spark, journal_path))
