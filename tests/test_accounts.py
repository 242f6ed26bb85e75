import datetime as dt
import os
import re

import pytest
from quayside.operators.ids import dense_ids


def test_dense_ids_match_sorted_order(spark):
    # Made-up keys with repeats and a null.
    keys = ["b", "a", "c", "a", None, "é", "Z", "bb"] * 3
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["id"] for r in dense_ids(df, "k", partitions=3).collect()}
    want = {k: i for i, k in enumerate(sorted({k for k in keys if k is not None},
                                               key=lambda s: s.encode()))}
    assert got == want
