"""Properties over generated inputs: order decisions, upserts, message round trips."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside import schemas
from quayside.operators import messages as M
from quayside.operators import orders as O
from quayside.operators.changelog import upsert

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

command = st.tuples(
    st.sampled_from(["initialize", "add", "submit", "stop", "add"]),
    st.integers(-3, 5), st.sampled_from([0.0, 0.99, 12.5, 27.95, 60.0, -4.0]))
orders = st.lists(st.lists(command, min_size=1, max_size=8), min_size=1, max_size=5)


def _commands(spark, generated):
    rows = []
    for o, cmds in enumerate(generated):
        for seq, (kind, qty, price) in enumerate(cmds, start=1):
            add = kind == "add"
            rows.append((f"o{o}", seq, kind, "someone", qty if add else None,
                         "thing" if add else None, price if add else None, None))
    return spark.createDataFrame(rows, schemas.ORDER_COMMAND)


@SETTINGS
@given(orders)
def test_decisions_respect_budget_and_replay(spark, generated):
    cmds = _commands(spark, generated)
    decisions = O.decide(cmds, 100.0)
    rows = decisions.collect()
    assert len(rows) == cmds.count()
    assert all(r["total"] <= 100.0 for r in rows)
    last = {}
    for r in sorted(rows, key=lambda r: (r["order_id"], r["seq"])):
        last[r["order_id"]] = (r["status"], r["total"])
    replayed = {r["order_id"]: (r["status"], r["total"])
                for r in O.replay(O.events(decisions, cmds)).collect()}
    assert all(replayed[k] == last[k] for k in replayed)
    shuffled = O.decide(cmds.repartition(7), 100.0).collect()
    assert sorted(map(tuple, shuffled)) == sorted(map(tuple, rows))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 50), st.text(max_size=4)),
                min_size=1, max_size=20))
def test_upsert_is_idempotent(spark, generated):
    table = spark.createDataFrame([(k, 0, "old") for k in range(4)], "k int, o int, v string")
    batch = spark.createDataFrame(generated, "k int, o int, v string")
    once = upsert(table, batch, "k", "o")
    twice = upsert(once, batch, "k", "o")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.select("k").distinct().count() == once.count()


review = st.tuples(st.text(max_size=6), st.one_of(st.none(), st.integers(-5, 5)),
                   st.one_of(st.none(), st.text(max_size=10)),
                   st.one_of(st.none(), st.integers(1, 5)))


@SETTINGS
@given(st.lists(review, min_size=1, max_size=10))
def test_review_messages_round_trip(spark, generated):
    rows = [(b, c, None, None, f"r{i}", s, t, "review", None, "u") for i, (b, c, t, s) in enumerate(generated)]
    df = spark.createDataFrame(rows, schemas.REVIEW)
    msgs = M.to_messages(df, "business_id", schemas.REVIEW_FIELDS)
    back, bad = M.decode_values(msgs, schemas.REVIEW)
    assert bad.count() == 0
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    keys = {bytes(r["key"]).decode("utf-8") for r in msgs.select("key").collect()}
    assert keys == {r[0] for r in rows}
