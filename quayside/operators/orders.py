"""Event-sourced orders: deciding commands, the event journal, replay.

An order handles its commands in ``seq`` order as a small state machine
(new → open → submitted) with a running total checked against a budget. A
rejected item does not use budget, so the outcome of a command depends on
every earlier decision: this is a fold, not a running sum. The fold runs per
order inside the JVM with ``aggregate`` over the order's sorted commands;
orders are independent, so the work spreads over all tasks by order id.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import ship_package

NEW, OPEN, SUBMITTED = "new", "open", "submitted"
ACCEPTED, UNKNOWN_ORDER, OVER_BUDGET = "accepted", "unknown_order", "over_budget"
IGNORED, ALREADY_SUBMITTED, STOPPED = "ignored", "already_submitted", "stopped"
INITIALIZE, ADD, SUBMIT, STOP = "initialize", "add", "submit", "stop"
# Event kind written to the journal for each accepted command kind.
EVENT_KINDS = {INITIALIZE: "initialized", ADD: "item_added", SUBMIT: "submitted"}
DEFAULT_BUDGET = 100.0
# Orders with more commands than this are folded as a sorted stream instead
# of as one in-memory list.
DEFAULT_MAX_FOLD = 10_000
DECISION_ROW = ("order_id string, seq bigint, kind string, outcome string, status string, "
                "total double")

DECISION_TYPE = ("array<struct<seq:bigint,kind:string,outcome:string,status:string,"
                 "total:double>>")


def outcome_of(status: Column, total: Column, kind: Column, quantity: Column, price: Column,
               budget: float) -> Column:
    """Outcome of one command given the order's status and total before it."""
    added = total + quantity * price
    add_ok = quantity.isNotNull() & price.isNotNull() & (added <= F.lit(budget))
    return (F.when(kind == STOP, F.lit(STOPPED))
            .when(status == SUBMITTED, F.lit(ALREADY_SUBMITTED))
            .when(status == NEW,
                  F.when(kind == INITIALIZE, F.lit(ACCEPTED))
                  .when(kind.isin(ADD, SUBMIT), F.lit(UNKNOWN_ORDER))
                  .otherwise(F.lit(IGNORED)))
            .when(kind == ADD, F.when(add_ok, F.lit(ACCEPTED)).otherwise(F.lit(OVER_BUDGET)))
            .when(kind == SUBMIT, F.when(total > 0, F.lit(ACCEPTED)).otherwise(F.lit(IGNORED)))
            .otherwise(F.lit(IGNORED)))


def next_state(status: Column, total: Column, kind: Column, quantity: Column, price: Column,
               outcome: Column) -> tuple[Column, Column]:
    accepted = outcome == ACCEPTED
    new_status = (F.when(accepted & (kind == INITIALIZE), F.lit(OPEN))
                  .when(accepted & (kind == SUBMIT), F.lit(SUBMITTED))
                  .otherwise(status))
    new_total = F.when(accepted & (kind == ADD), total + quantity * price).otherwise(total)
    return new_status, new_total


def is_missing(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def decide_one(status: str, total: float, kind: str, quantity, price, budget: float):
    """Outcome, status and total after one command, for code that folds
    commands one at a time (live streams, very long orders)."""
    if kind == STOP:
        return STOPPED, status, total
    if status == SUBMITTED:
        return ALREADY_SUBMITTED, status, total
    if status == NEW:
        if kind == INITIALIZE:
            return ACCEPTED, OPEN, total
        if kind in (ADD, SUBMIT):
            return UNKNOWN_ORDER, status, total
        return IGNORED, status, total
    if kind == ADD:
        if is_missing(quantity) or is_missing(price):
            return OVER_BUDGET, status, total
        added = total + int(quantity) * float(price)
        if added <= budget:
            return ACCEPTED, status, added
        return OVER_BUDGET, status, total
    if kind == SUBMIT:
        return (ACCEPTED, SUBMITTED, total) if total > 0 else (IGNORED, status, total)
    return IGNORED, status, total


def distinct_commands(commands: DataFrame) -> DataFrame:
    """Rows sharing (order_id, seq) are copies of one command."""
    return commands.dropDuplicates(["order_id", "seq"])


def _order_sizes(cmds: DataFrame, max_fold: int) -> DataFrame:
    """Ids of orders with more than ``max_fold`` commands (partial counts)."""
    return (cmds.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > max_fold).select("order_id"))


def _split_by_size(cmds: DataFrame, max_fold: int) -> tuple[DataFrame, DataFrame | None]:
    """Orders folded as lists, and long orders (None when there are none).

    The check is one grouped count over the commands; without long orders
    the plan stays a single JVM fold with no Python stage.
    """
    large_ids = _order_sizes(cmds, max_fold)
    if not large_ids.limit(1).count():
        return cmds, None
    small = cmds.join(large_ids, "order_id", "left_anti")
    large = cmds.join(large_ids, "order_id", "left_semi")
    return small, large


def _stream_fold(budget: float):
    """Fold sorted commands batch by batch, carrying one order's state."""
    def fold(batches):
        current, status, total = None, NEW, 0.0
        for pdf in batches:
            rows = []
            for oid, seq, kind, qty, price in zip(pdf["order_id"], pdf["seq"], pdf["kind"],
                                                  pdf["quantity"], pdf["price"]):
                if oid != current:
                    current, status, total = oid, NEW, 0.0
                outcome, status, total = decide_one(status, total, kind, qty, price, budget)
                rows.append((oid, int(seq), kind, outcome, status, total))
            yield pd.DataFrame(rows, columns=["order_id", "seq", "kind", "outcome", "status",
                                              "total"])
    return fold


def decide(commands: DataFrame, budget: float = DEFAULT_BUDGET,
           max_fold: int = DEFAULT_MAX_FOLD) -> DataFrame:
    """Each distinct command with its outcome and the order's state after it.

    Columns: order_id, seq, kind, outcome, status, total. Orders with at most
    ``max_fold`` commands are folded in the JVM over their sorted command
    list. Longer orders are never gathered into one list: their commands are
    sorted by (order, seq) within tasks and folded as a stream, one command
    at a time, with constant memory.
    """
    cmds = distinct_commands(commands)
    small, large = _split_by_size(cmds, max_fold)
    if large is None:
        return _decide_lists(small, budget)
    ship_package(cmds.sparkSession)
    folded_large = (large.select("order_id", "seq", "kind", "quantity", "price")
                    .repartition("order_id").sortWithinPartitions("order_id", "seq")
                    .mapInPandas(_stream_fold(budget), DECISION_ROW))
    return _decide_lists(small, budget).unionByName(folded_large)


def _decide_lists(cmds: DataFrame, budget: float) -> DataFrame:
    grouped = cmds.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "kind", "quantity", "price"))).alias("cmds"))

    start = F.struct(F.lit(NEW).alias("status"), F.lit(0.0).alias("total"),
                     F.array().cast(DECISION_TYPE).alias("out"))

    def step(acc: Column, c: Column) -> Column:
        status, total = acc["status"], acc["total"]
        kind, qty, price = c["kind"], c["quantity"], c["price"]
        outcome = outcome_of(status, total, kind, qty, price, budget)
        new_status, new_total = next_state(status, total, kind, qty, price, outcome)
        row = F.struct(c["seq"].alias("seq"), kind.alias("kind"), outcome.alias("outcome"),
                       new_status.alias("status"), new_total.alias("total"))
        return F.struct(new_status.alias("status"), new_total.alias("total"),
                        F.array_append(acc["out"], row).alias("out"))

    folded = grouped.select("order_id", F.aggregate("cmds", start, step)["out"].alias("out"))
    return folded.select("order_id", F.inline("out"))


def events(decisions: DataFrame, commands: DataFrame) -> DataFrame:
    """The journal: one event per accepted command, none for rejections.

    Item details come from the add command; the username is not journalled.
    """
    kinds = F.create_map(*[F.lit(x) for pair in EVENT_KINDS.items() for x in pair])
    accepted = decisions.filter(F.col("outcome") == ACCEPTED).select("order_id", "seq", "kind")
    details = distinct_commands(commands).select("order_id", "seq", "quantity", "product",
                                                 "price")
    is_add = F.col("kind") == ADD
    return (accepted.join(details, ["order_id", "seq"], "inner")
            .select("order_id", "seq", kinds[F.col("kind")].alias("kind"),
                    F.when(is_add, F.col("quantity")).alias("quantity"),
                    F.when(is_add, F.col("product")).alias("product"),
                    F.when(is_add, F.col("price")).alias("price")))


def _replay_stream(batches):
    current, submitted, total = None, False, 0.0
    out = []
    for pdf in batches:
        for oid, kind, qty, price in zip(pdf["order_id"], pdf["kind"], pdf["quantity"],
                                         pdf["price"]):
            if oid != current:
                if current is not None:
                    out.append((current, SUBMITTED if submitted else OPEN, total))
                current, submitted, total = oid, False, 0.0
            if kind == EVENT_KINDS[SUBMIT]:
                submitted = True
            elif kind == EVENT_KINDS[ADD]:
                total = total + int(qty) * float(price)
        if len(out) > 10_000:
            yield pd.DataFrame(out, columns=["order_id", "status", "total"])
            out = []
    if current is not None:
        out.append((current, SUBMITTED if submitted else OPEN, total))
    yield pd.DataFrame(out, columns=["order_id", "status", "total"])


def replay(journal: DataFrame, max_fold: int = DEFAULT_MAX_FOLD) -> DataFrame:
    """Current status and total of each order from its events alone.

    The total adds item amounts in seq order, as the decisions did, so the
    doubles agree bit for bit; the budget is not checked again. Orders with
    more than ``max_fold`` events are summed as a sorted stream rather than
    gathered into one list.
    """
    small, large = _split_by_size(journal, max_fold)
    if large is None:
        return _replay_lists(small)
    ship_package(journal.sparkSession)
    streamed = (large.select("order_id", "seq", "kind", "quantity", "price")
                .repartition("order_id").sortWithinPartitions("order_id", "seq")
                .mapInPandas(_replay_stream, "order_id string, status string, total double"))
    return _replay_lists(small).unionByName(streamed)


def _replay_lists(journal: DataFrame) -> DataFrame:
    item = F.when(F.col("kind") == EVENT_KINDS[ADD],
                  F.struct("seq", (F.col("quantity") * F.col("price")).alias("amount")))
    grouped = journal.groupBy("order_id").agg(
        F.max((F.col("kind") == EVENT_KINDS[SUBMIT]).cast("int")).alias("submitted"),
        F.array_sort(F.collect_list(item)).alias("items"))
    total = F.aggregate("items", F.lit(0.0), lambda acc, x: acc + x["amount"])
    return grouped.select("order_id",
                          F.when(F.col("submitted") == 1, F.lit(SUBMITTED))
                          .otherwise(F.lit(OPEN)).alias("status"),
                          total.alias("total"))


def feed(journal: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Events of the chosen orders, ordered by order then seq."""
    chosen = journal.join(order_ids.select("order_id").distinct(), "order_id", "left_semi")
    return chosen.orderBy("order_id", "seq")


def outcome_counts(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("kind", "outcome").agg(F.count(F.lit(1)).alias("n"))
