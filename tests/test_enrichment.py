"""The enrichment stream against made-up changes, also late ones, with restarts."""

import datetime as dt
import json
from types import SimpleNamespace

import pandas as pd

from quayside import schemas
from quayside.streaming.common import read_files_stream
from quayside.streaming.enrichment import CHANGE, FACT, VersionLookup, enrichment_job, in_force


def test_versions_that_no_time_sees_are_left_out():
    first, late, second, third = (0, 1, "a"), (20, 0, "never seen"), (10, 2, "b"), (30, 3, None)
    assert in_force([third, late, first, second, second], keep_from=-1) == [first, second, third]
    assert in_force([(10, 1, "a"), (10, 4, "b")], keep_from=-1) == [(10, 4, "b")]
    # The last version before the time to keep also stands for those before it.
    assert in_force([first, second, third], keep_from=15) == [(0, 2, "b"), third]


class CountedState:
    """Stands in for the stored state of one bucket and counts the calls to it."""

    def __init__(self):
        self.calls, self.timers = 0, set()

    def getMapState(self, *args):
        stored = {}
        return SimpleNamespace(getValue=self._counted(stored.get), updateValue=self._counted(stored.__setitem__),
                               removeKey=self._counted(stored.pop))

    def getValueState(self, *args):
        stored = []
        return SimpleNamespace(exists=self._counted(lambda: bool(stored)), get=self._counted(lambda: stored[-1]),
                               update=self._counted(stored.append), clear=self._counted(stored.clear))

    def _counted(self, call):
        def counted(*args):
            self.calls += 1
            return call(*args)
        return counted

    def registerTimer(self, due):
        self.timers.add(due)

    def deleteTimer(self, due):
        self.timers.remove(due)


def test_calls_to_the_state_do_not_grow_with_each_row():
    def at(clock):
        return SimpleNamespace(getCurrentWatermarkInMs=lambda: clock)

    keys = [f"k{n}" for n in range(4000)]
    first = pd.DataFrame({"key": keys, "time": -1, "order": -1, "detail": "old"})
    changes = pd.DataFrame({"kind": CHANGE, "key": keys[:3000], "time": 5_000_000, "order": 1, "fact": None,
                            "detail": ["new"] * 2000 + [None] * 1000})
    facts = pd.DataFrame([(FACT, key, time, 0, f"{key} {time}", None) for key in keys for time in (1_000_000, 9_000_000)],
                         columns=["kind", "key", "time", "order", "fact", "detail"])
    state = CountedState()
    lookup = VersionLookup(history_ms=60_000)
    lookup.init(state)
    lookup.handleInitialState((0,), first, at(0))
    lookup.handleInputRows((0,), iter([pd.concat([facts, changes])]), at(0))
    assert state.timers == {1000}
    early, late = (pd.concat(lookup.handleExpiredTimer((0,), at(clock), None)) for clock in (5000, 9000))
    assert dict(zip(early["fact"], early["detail"])) == {f"{key} 1000000": "old" for key in keys}
    assert dict(zip(late["fact"], late["detail"])) == {
        f"{key} 9000000": "new" if n < 2000 else "old" for n, key in enumerate(keys) if not 2000 <= n < 3000}
    assert len(early) == 4000 and len(late) == 3000 and state.calls < 400


def test_reviews_wait_for_late_changes(spark, tmp_path):
    def at(minute):
        return dt.datetime(2017, 6, 1, 12) + dt.timedelta(minutes=minute)

    def row(schema, **values):
        return tuple(values.get(name) for name in schema.fieldNames())

    def send(topic, *messages):
        rows = [(None if key is None else key.encode(), None if value is None else json.dumps(value).encode(),
                 topic, 0, offset, at(minute)) for key, value, offset, minute in messages]
        spark.createDataFrame(rows, schemas.MESSAGE).write.mode("append").parquet(str(tmp_path / topic))

    def review(name, minute, user="u", business="b"):
        return business, {"review_id": name, "business_id": business, "user_id": user, "stars": 3}, 0, minute

    def run():
        streams = [read_files_stream(spark, str(tmp_path / topic), schemas.MESSAGE)
                   for topic in ("reviews", "businesses", "users")]
        enrichment_job(*streams, businesses, users, str(tmp_path / "out"), str(tmp_path / "checkpoint"),
                       wait="10 minutes", buckets=2)
        found = spark.read.parquet(str(tmp_path / "out")).collect()
        return sorted((r.review_id, r.city, r.user_name, r.arrived_at) for r in found)

    businesses = spark.createDataFrame([row(schemas.BUSINESS, business_id="b", city="Old Town")], schemas.BUSINESS)
    users = spark.createDataFrame([row(schemas.USER, user_id="u", name="Ann")] * 2, schemas.USER)
    send("businesses", ("b", {"business_id": "b", "city": "New Town"}, 5, 30))
    send("users", ("v", {"user_id": "v", "name": "Bo é"}, 1, 8))
    send("reviews", review("r1", 0), review("r2", 25), review("r3", 31), review("r4", 5, user="v"),
         review("r5", 9, user="v"), review("r6", 1, business="unknown"), (None, None, 0, 32))
    first = [("r1", "Old Town", "Ann", at(0)), ("r5", "Old Town", "Bo é", at(9))]
    assert run() == first  # r2 and r3 still wait
    # A change of minute 24 comes late, an outdated one changes nothing, and Ann leaves.
    send("businesses", ("b", {"business_id": "b", "city": "Mid Town"}, 4, 24),
         ("b", {"business_id": "b", "city": "Never"}, 3, 31))
    send("users", ("u", None, 2, 40))
    send("reviews", review("r7", 2), review("r8", 41), (None, None, 0, 90))
    assert run() == sorted(
        first + [("r2", "Mid Town", "Ann", at(25)), ("r3", "New Town", "Ann", at(31)), ("r7", "Old Town", "Ann", at(2))])
