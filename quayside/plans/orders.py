"""Order jobs over ``order_commands``: decisions, journal, replay, feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import orders as O
from quayside.plans import inputs


def order_decisions(spark: SparkSession, folder: str,
                    budget: float = O.DEFAULT_BUDGET) -> DataFrame:
    """Every command's outcome and the order's status and total after it."""
    return O.decide(inputs.order_commands(spark, folder), budget)


def order_events(spark: SparkSession, folder: str, budget: float = O.DEFAULT_BUDGET) -> DataFrame:
    commands = inputs.order_commands(spark, folder)
    return O.events(O.decide(commands, budget), commands)


def order_state_replay(spark: SparkSession, folder: str,
                       budget: float = O.DEFAULT_BUDGET) -> DataFrame:
    return O.replay(order_events(spark, folder, budget))


def order_feed(spark: SparkSession, folder: str, order_ids: list[str] | None = None,
               budget: float = O.DEFAULT_BUDGET) -> DataFrame:
    """Events of the listed orders; without a list, of every order that has commands."""
    journal = order_events(spark, folder, budget)
    if order_ids is None:
        ids = inputs.order_commands(spark, folder).select("order_id")
    else:
        ids = spark.createDataFrame([(i,) for i in order_ids], "order_id string")
    return O.feed(journal, ids)


def order_outcome_counts(spark: SparkSession, folder: str,
                         budget: float = O.DEFAULT_BUDGET) -> DataFrame:
    return O.outcome_counts(order_decisions(spark, folder, budget))


def _outcome_sql(s: str, t: str, budget: float = O.DEFAULT_BUDGET) -> str:
    return f"""CASE
      WHEN o.kind = 'stop' THEN 'stopped'
      WHEN {s} = 'submitted' THEN 'already_submitted'
      WHEN {s} = 'new' THEN CASE WHEN o.kind = 'initialize' THEN 'accepted'
                                  WHEN o.kind IN ('add', 'submit') THEN 'unknown_order'
                                  ELSE 'ignored' END
      WHEN o.kind = 'add' THEN CASE WHEN o.quantity IS NOT NULL AND o.price IS NOT NULL
                                     AND {t} + o.quantity * o.price <= {budget}
                                    THEN 'accepted' ELSE 'over_budget' END
      WHEN o.kind = 'submit' THEN CASE WHEN {t} > 0 THEN 'accepted' ELSE 'ignored' END
      ELSE 'ignored' END"""


def _step_sql(s: str, t: str) -> str:
    out = _outcome_sql(s, t)
    return f"""
      SELECT o.order_id, o.i, o.seq, o.kind, x.outcome,
        CASE WHEN x.outcome = 'accepted' AND o.kind = 'initialize' THEN 'open'
             WHEN x.outcome = 'accepted' AND o.kind = 'submit' THEN 'submitted' ELSE {s} END,
        CASE WHEN x.outcome = 'accepted' AND o.kind = 'add'
             THEN {t} + o.quantity * o.price ELSE {t} END
      FROM ordered o {{join}} CROSS JOIN LATERAL (SELECT {out} AS outcome) x"""


ORDER_DECISIONS_SQL = """
WITH RECURSIVE cmd AS (
  SELECT DISTINCT order_id, seq, kind, quantity, price FROM order_commands
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS i FROM cmd
), walk(order_id, i, seq, kind, outcome, status, total) AS (
""" + _step_sql("'new'", "CAST(0.0 AS DOUBLE)").replace("{join}", "") + """ WHERE o.i = 1
  UNION ALL
""" + _step_sql("w.status", "w.total").replace(
    "{join}", "JOIN walk w ON o.order_id = w.order_id AND o.i = w.i + 1") + """
)
SELECT order_id, seq, kind, outcome, status, total FROM walk
"""

# Decisions a stream can make: only commands whose lower seqs all exist.
ORDER_DECISIONS_STREAM_SQL = ORDER_DECISIONS_SQL.rstrip() + " WHERE seq = i\n"


def events_sql(decisions: str) -> str:
    return f"""
WITH d AS ({decisions}),
c AS (SELECT DISTINCT order_id, seq, quantity, product, price FROM order_commands)
SELECT d.order_id, d.seq,
  CASE d.kind WHEN 'initialize' THEN 'initialized' WHEN 'add' THEN 'item_added'
              WHEN 'submit' THEN 'submitted' END AS kind,
  CASE WHEN d.kind = 'add' THEN c.quantity END AS quantity,
  CASE WHEN d.kind = 'add' THEN c.product END AS product,
  CASE WHEN d.kind = 'add' THEN c.price END AS price
FROM d JOIN c ON d.order_id = c.order_id AND d.seq = c.seq
WHERE d.outcome = 'accepted'
"""


ORDER_EVENTS_SQL = events_sql(ORDER_DECISIONS_SQL)


def _replay_sql(events: str) -> str:
    return f"""
WITH e AS ({events})
SELECT order_id,
  CASE WHEN bool_or(kind = 'submitted') THEN 'submitted' ELSE 'open' END AS status,
  coalesce(list_reduce(list_prepend(CAST(0.0 AS DOUBLE),
      list(quantity * price ORDER BY seq) FILTER (WHERE kind = 'item_added')),
      lambda a, b: a + b), 0.0) AS total
FROM e GROUP BY order_id
"""


ORDER_STATE_REPLAY_SQL = _replay_sql(ORDER_EVENTS_SQL)
ORDER_PROCESSING_SQL = _replay_sql(events_sql(ORDER_DECISIONS_STREAM_SQL))

ORDER_FEED_SQL = ORDER_EVENTS_SQL

ORDER_OUTCOME_COUNTS_SQL = f"""
SELECT kind, outcome, count(*) AS n FROM ({ORDER_DECISIONS_SQL}) d GROUP BY kind, outcome
"""
