import os

import pytest

from quayside.operators import orders as O
from quayside.plans import orders as P
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (P.order_decisions, P.ORDER_DECISIONS_SQL),
    (P.order_events, P.ORDER_EVENTS_SQL),
    (P.order_state_replay, P.ORDER_STATE_REPLAY_SQL),
    (P.order_feed, P.ORDER_FEED_SQL),
    (P.order_outcome_counts, P.ORDER_OUTCOME_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), sql)


SCHEMA = "order_id string, seq bigint, kind string, username string, quantity int, product string, price double"

# Hand-written command sequences, one order per scenario (budget 100).
SCENARIOS = {
    "a": [("initialize",), ("add", 1, 12.50), ("add", 2, 27.95), ("submit",)],
    "b": [("initialize",), ("add", 1, 60.0), ("add", 1, 50.0), ("add", 1, 40.0)],
    "c": [("add", 1, 1.0), ("initialize",)],
    "d": [("initialize",), ("submit",), ("initialize",)],
    "e": [("initialize",), ("add", 1, 5.0), ("submit",), ("add", 1, 1.0)],
    "f": [("initialize",), ("add", 1, 5.0), ("stop",), ("add", 1, 5.0)],
}
EXPECTED_OUTCOMES = {
    "a": ["accepted"] * 4,
    "b": ["accepted", "accepted", "over_budget", "accepted"],
    "c": ["unknown_order", "accepted"],
    "d": ["accepted", "ignored", "ignored"],
    "e": ["accepted", "accepted", "accepted", "already_submitted"],
    "f": ["accepted", "accepted", "stopped", "accepted"],
}
EXPECTED_STATE = {"a": ("submitted", 68.40), "b": ("open", 100.0), "c": ("open", 0.0),
                  "d": ("open", 0.0), "e": ("submitted", 5.0), "f": ("open", 10.0)}


def _commands(spark):
    rows = []
    for order, cmds in SCENARIOS.items():
        for seq, c in enumerate(cmds, start=1):
            qty, price = (c[1], c[2]) if len(c) > 1 else (None, None)
            rows.append((order, seq, c[0], "someone", qty, "thing" if qty else None, price))
    # a repeated delivery of one command and a command arriving out of order
    rows.append(rows[1])
    rows.reverse()
    return spark.createDataFrame(rows, SCHEMA)


def test_transitions(spark):
    cmds = _commands(spark)
    decisions = O.decide(cmds, 100.0).orderBy("order_id", "seq").collect()
    by_order = {}
    for r in decisions:
        by_order.setdefault(r["order_id"], []).append(r)
    for order, outcomes in EXPECTED_OUTCOMES.items():
        assert [r["outcome"] for r in by_order[order]] == outcomes, order
        last = by_order[order][-1]
        assert (last["status"], round(last["total"], 6)) == EXPECTED_STATE[order]
    state = {r["order_id"]: (r["status"], round(r["total"], 6))
             for r in O.replay(O.events(O.decide(cmds, 100.0), cmds)).collect()}
    assert state == EXPECTED_STATE


def test_long_orders_fold_as_a_stream(spark, odd_dir):
    cmds = P.inputs.order_commands(spark, odd_dir)
    listed = sorted(map(tuple, O.decide(cmds, 100.0).collect()))
    streamed = sorted(map(tuple, O.decide(cmds, 100.0, max_fold=2).collect()))
    assert streamed == listed
    events = O.events(O.decide(cmds, 100.0), cmds)
    assert sorted(map(tuple, O.replay(events, max_fold=2).collect())) == \
        sorted(map(tuple, O.replay(events).collect()))


class Kept(dict):
    """Map state held in memory."""

    getValue, containsKey, updateValue, removeKey = dict.get, dict.__contains__, dict.__setitem__, dict.pop


def test_one_call_decides_the_commands_of_many_orders():
    import pandas as pd
    from quayside.streaming.orders import OrderDecider
    decider = OrderDecider(100.0)
    decider.orders, decider.waiting = Kept(), Kept()

    def decide(*commands):
        columns = ["order_id", "seq", "kind", "quantity", "product", "price"]
        parts = decider.handleInputRows((0,), iter([pd.DataFrame(commands, columns=columns)]), None)
        return [tuple(row) for part in parts for row in part[["order_id", "seq", "outcome", "total"]].values]

    # Orders made up for the test: the second command of b waits for the first, c repeats one.
    assert decide(("a", 1, "initialize", None, None, None), ("b", 2, "add", 2, "pot", 10.0),
                  ("a", 2, "add", 1, "pot", 30.0), ("c", 1, "initialize", None, None, None),
                  ("c", 1, "submit", None, None, None)) == [
        ("a", 1, "accepted", 0.0), ("a", 2, "accepted", 30.0), ("c", 1, "accepted", 0.0)]
    assert decide(("b", 2, "add", 9, "pot", 10.0), ("b", 1, "initialize", None, None, None),
                  ("a", 2, "add", 1, "pot", 1.0)) == [("b", 1, "accepted", 0.0), ("b", 2, "accepted", 20.0)]
    assert not decider.waiting and decider.orders[("b",)][1:] == (20.0, 3, 0)
