"""Medians against those of Python's statistics module."""

import random
from statistics import median

from quayside.operators.medians import exact_medians


def test_medians_of_small_hot_and_negative_groups(spark):
    rng = random.Random(5)
    groups = {"hot": [rng.randint(-500, 500) for _ in range(2001)], "even": [-7, 90, 13, 2], "one": [3],
              "ties": [5] * 6, "apart": [-1000, 1000], None: [1, 2], "nulls": []}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    found = exact_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", width=10)
    assert {r.k: r.median for r in found.collect()} == {k: median(v) for k, v in groups.items() if v}
