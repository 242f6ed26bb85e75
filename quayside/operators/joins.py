"""Joining facts to dimension tables with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

# Largest dimension, in rows, that is copied to every task instead of being
# shuffled. Set ``quayside.broadcast.maxRows`` on the session to change it.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_CONF = "quayside.broadcast.maxRows"


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def fits_broadcast(rows_upper_bound: int, limit: int) -> bool:
    return 0 <= rows_upper_bound <= limit


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   dim_rows: int | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key``.

    ``dim_rows`` is an upper bound on the dimension's rows; it is counted when
    not given. Within the limit the dimension is broadcast, so a hot fact key
    (one business can hold a third of the reviews) never lands in one task.
    Beyond it both sides shuffle on ``key`` and adaptive execution splits
    skewed partitions of the fact side. It only does so if nothing but a shuffle
    stands below the join, so the dimension is written first.
    """
    rows = dim.count() if dim_rows is None else dim_rows
    if fits_broadcast(rows, broadcast_limit(fact)):
        return fact.join(F.broadcast(dim), key, how)
    return fact.join(materialize(dim, "dimension"), key, how)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of ``totals``, a global aggregate (exactly one row), to
    every row of ``df``. The one-row side is broadcast."""
    key = "__one"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(totals.withColumn(key, F.lit(1))), key)
            .drop(key))
