"""Reducing changelogs and merging keyed tables.

The newest row per key is found with a grouped ``max`` over a struct led by
the ordering column. Unlike a window partitioned by key, this aggregates
partially in every task before the shuffle, so a key updated far more often
than the others (one key may carry a third of all changes) never forces all
of its rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_by_key(changes: DataFrame, key: str | list[str], order: str | list[str],
                  deleted: Column | None = None) -> DataFrame:
    """Newest row per ``key`` by ``order`` (ties broken by the other columns).

    Rows whose newest version satisfies ``deleted`` (a tombstone) are dropped
    after the reduction, so a delete hides every older version of its key.
    """
    keys, orders = _keys(key), _keys(order)
    rest = [c for c in changes.columns if c not in keys and c not in orders]
    newest = F.max(F.struct(*[F.col(c) for c in orders + rest])).alias("__newest")
    latest = changes.groupBy(*keys).agg(newest).select(*keys, "__newest.*")
    if deleted is not None:
        latest = latest.filter(~F.coalesce(deleted, F.lit(False)))
    return latest.select(*changes.columns)


def upsert(table: DataFrame, rows: DataFrame, key: str | list[str],
           order: str | list[str] | None = None) -> DataFrame:
    """Merge ``rows`` into ``table``: per key the newest row of ``rows`` wins.

    Table rows whose key appears in ``rows`` are replaced; the others stay.
    Applying the same rows twice gives the same table.
    """
    keys = _keys(key)
    if order is not None:
        rows = latest_by_key(rows, keys, order)
        rows = rows.drop(*[c for c in _keys(order) if c not in table.columns])
    rows = rows.select(*table.columns)
    kept = table.join(rows.select(*keys), keys, "left_anti").select(*table.columns)
    return kept.unionByName(rows)


def delete_keys(table: DataFrame, keys_df: DataFrame, key: str | list[str]) -> DataFrame:
    """``table`` without rows whose key is in ``keys_df``; unknown keys are fine."""
    keys = _keys(key)
    return table.join(keys_df.select(*keys).distinct(), keys, "left_anti").select(*table.columns)


def semi_lookup(table: DataFrame, keys_df: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``table`` whose key is in ``keys_df`` (each at most once)."""
    keys = _keys(key)
    return table.join(keys_df.select(*keys).distinct(), keys, "left_semi").select(*table.columns)
