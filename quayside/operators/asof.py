"""As-of lookups: each fact sees the dimension version current at its time.

A dimension is a set of versions ``(key, time, order, present, payload)``:
the version a fact at time t uses is the one greatest by ``order`` among
those with time <= t (a version with ``present`` false is a delete). The
versions are first turned into validity intervals per key. When those fit
the broadcast limit the facts join them in place, without a shuffle. When
they do not, facts and versions meet in windows partitioned by
``(key, time bucket)`` instead of by key alone, so a key holding a large
share of the facts is spread over as many tasks as it has buckets; each
bucket starts from a carry-in row holding the version in force at its start,
found on the much smaller table of (key, bucket) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import broadcast_limit
from quayside.session import materialize

# Time of a base version that holds from the beginning of time.
BEGINNING = -(1 << 62)
DEFAULT_BUCKET_SECONDS = 3600
# A key with more validity intervals than this is split by time bucket.
HOT_KEY_INTERVALS = 16


def effective_versions(versions: DataFrame, key: str, time_us: str, order: str,
                       payload: list[str],
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``key, time_us, eff, __next``: the version in force from each version
    time on (the greatest ``order`` among versions at or before that time)
    and the next version time of the key (null for the last).

    "Greatest so far" is a running maximum, so it is computed per (key, time
    bucket) and joined with a carry-in from the key's earlier buckets: a key
    with a very long history is spread over its buckets, and only the small
    table of per-bucket maxima is ordered per key.
    """
    width = int(bucket_seconds) * 1_000_000
    version = F.struct(F.col(order).alias("__order"), *[F.col(c) for c in payload])
    vb = versions.select(key, time_us, version.alias("__ver"),
                         F.floor(F.col(time_us) / width).alias("__b"))
    per_bucket = vb.groupBy(key, "__b").agg(F.max("__ver").alias("__bmax"),
                                            F.min(time_us).alias("__bfirst"))
    earlier = Window.partitionBy(key).orderBy("__b")
    carry = per_bucket.select(
        key, "__b",
        F.max("__bmax").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"),
        F.lead("__bfirst").over(earlier).alias("__next_bucket_first"))
    within = (Window.partitionBy(key, "__b").orderBy(time_us)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    times = Window.partitionBy(key, "__b").orderBy(time_us)
    local = (vb.withColumn("__run", F.max("__ver").over(within))
             .dropDuplicates([key, "__b", time_us])
             .withColumn("__lead", F.lead(time_us).over(times)))
    joined = local.join(carry, [key, "__b"])
    eff = F.when(F.col("__carry").isNull(), F.col("__run")).otherwise(
        F.greatest(F.col("__carry"), F.col("__run")))
    nxt = F.coalesce(F.col("__lead"), F.col("__next_bucket_first"))
    return joined.select(key, time_us, eff.alias("eff"), nxt.alias("__next"))


def asof_join(facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time_us: str,
              order: str, payload: list[str], present: str = "present",
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
              max_broadcast_rows: int | None = None) -> DataFrame:
    """Facts with the ``payload`` columns of the version each one sees.

    Facts whose key has no version yet, or whose version is a delete, are
    dropped (an inner lookup). ``versions`` must hold ``key``,
    ``version_time_us`` (epoch microseconds; ``BEGINNING`` for a base row),
    ``order``, ``present`` and the ``payload`` columns.

    When the validity intervals of the versions fit the broadcast limit
    (counted, not guessed) they are broadcast and the facts are never
    shuffled; otherwise facts and versions meet in (key, time bucket)
    windows.
    """
    cols = [present] + [c for c in payload if c != present]
    eff = effective_versions(versions, key, version_time_us, order, cols, bucket_seconds)
    limit = max_broadcast_rows if max_broadcast_rows is not None else broadcast_limit(facts)
    joined = _broadcast_intervals(facts, eff, key, fact_time, version_time_us, bucket_seconds,
                                  limit)
    if joined is None:
        joined = _bucket_windows(facts, eff, key, fact_time, version_time_us, bucket_seconds)
    fact_cols = facts.columns
    return (joined.filter(F.col(f"__v.{present}"))
            .select(*[F.col(c) for c in fact_cols],
                    *[F.col(f"__v.{c}").alias(c) for c in payload if c != present]))


def _broadcast_intervals(facts: DataFrame, eff: DataFrame, key: str, fact_time: str,
                         version_time_us: str, bucket_seconds: int, limit: int):
    """Facts joined to broadcast validity intervals, or None when too large.

    A key with few intervals joins on the key alone plus a time-range test;
    a key with many (a frequently updated one) has its intervals split by
    time bucket and joins on (key, bucket), so every fact tests only the few
    intervals of its own bucket.
    """
    width = int(bucket_seconds) * 1_000_000
    # Intervals per key, counted with a grouped (partial) aggregation.
    counts = eff.groupBy(key).agg(F.count(F.lit(1)).alias("__nv"))
    intervals = materialize(
        eff.join(counts, key).select(key, F.col(version_time_us).alias("__from"),
                                     F.col("__next").alias("__to"), "__nv",
                                     F.col("eff").alias("__v")), "asof-intervals")
    is_hot = F.col("__nv") > HOT_KEY_INTERVALS
    sizes = {r["hot"]: r["n"] for r in
             intervals.groupBy(is_hot.alias("hot")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_cold = sizes.get(False, 0)
    if n_cold > limit:
        return None
    cold = intervals.filter(~is_hot).drop("__nv")
    f = facts.withColumn("__t", F.unix_micros(F.col(fact_time)))
    in_range = (F.col("__t") >= F.col("__from")) & (F.col("__to").isNull() | (F.col("__t") < F.col("__to")))
    out = f.join(F.broadcast(cold), key).filter(in_range)
    if sizes.get(True, 0):
        span = f.agg(F.min("__t").alias("lo"), F.max("__t").alias("hi")).first()
        if span["lo"] is None:
            return out.drop("__t", "__from", "__to")
        lo, hi = span["lo"] // width, span["hi"] // width
        first_b = F.greatest(F.floor(F.col("__from") / width), F.lit(lo))
        last_b = F.least(F.floor((F.coalesce(F.col("__to"), F.lit(1 << 62)) - 1) / width), F.lit(hi))
        hot = intervals.filter(is_hot & (first_b <= last_b)).drop("__nv")
        n_split = hot.agg(F.sum(last_b - first_b + 1)).first()[0] or 0
        if n_cold + n_split > limit:
            return None
        split = hot.withColumn("__b", F.explode(F.sequence(first_b, last_b)))
        facts_b = f.withColumn("__b", F.floor(F.col("__t") / width))
        out = out.unionByName(facts_b.join(F.broadcast(split), [key, "__b"]).filter(in_range)
                              .drop("__b"))
    return out.drop("__t", "__from", "__to")


def _bucket_windows(facts: DataFrame, eff: DataFrame, key: str, fact_time: str,
                    version_time_us: str, bucket_seconds: int) -> DataFrame:
    """Facts with the version they see (``__v``), through windows per
    (key, time bucket) started by a carry-in row; no broadcast needed."""
    width = int(bucket_seconds) * 1_000_000
    fact_cols = facts.columns
    f = (facts.withColumn("__t", F.unix_micros(F.col(fact_time)))
         .withColumn("__b", F.floor(F.col("__t") / width)))
    buckets = f.select(key, "__b").distinct()

    # Carry-in: the version in force at each (key, bucket) start, the
    # greatest of the per-bucket maxima of the key's earlier buckets. Only
    # one row per (key, bucket) is ordered per key, however long the history.
    eff_type = eff.schema["eff"].dataType
    maxima = (eff.withColumn("__b", F.floor(F.col(version_time_us) / width))
              .groupBy(key, "__b").agg(F.max("eff").alias("eff"))
              .withColumn("__k", F.lit(1)))
    wanted = buckets.select(key, "__b", F.lit(None).cast(eff_type).alias("eff"),
                            F.lit(0).alias("__k"))
    w_key = Window.partitionBy(key).orderBy("__b", "__k").rowsBetween(Window.unboundedPreceding, 0)
    carry = (maxima.unionByName(wanted)
             .withColumn("__c", F.max("eff").over(w_key))
             .filter(F.col("__k") == 0)
             .select(key, "__b", (F.col("__b") * width).alias("__t"), F.lit(0).alias("__k"),
                     F.col("__c").alias("eff")))

    # Versions starting inside a bucket that has facts.
    inside = (eff.withColumn("__b", F.floor(F.col(version_time_us) / width))
              .join(buckets, [key, "__b"], "left_semi")
              .select(key, "__b", F.col(version_time_us).alias("__t"), F.lit(1).alias("__k"), "eff"))
    fact_rows = f.select(key, "__b", "__t", F.lit(2).alias("__k"),
                         F.lit(None).cast(eff_type).alias("eff"),
                         F.struct(*[F.col(c) for c in fact_cols]).alias("__fact"))
    unioned = (carry.withColumn("__fact", F.lit(None).cast(fact_rows.schema["__fact"].dataType))
               .unionByName(inside.withColumn("__fact", F.lit(None).cast(fact_rows.schema["__fact"].dataType)))
               .unionByName(fact_rows))
    w = (Window.partitionBy(key, "__b").orderBy("__t", "__k")
         .rowsBetween(Window.unboundedPreceding, 0))
    seen = (unioned.withColumn("__v", F.last("eff", ignorenulls=True).over(w))
            .filter((F.col("__k") == 2) & F.col("__v").isNotNull()))
    return seen.select(*[F.col(f"__fact.{c}").alias(c) for c in fact_cols], "__v")


def base_versions(rows: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Dimension rows as versions in force from the beginning of time."""
    return rows.select(key, F.lit(BEGINNING).alias("__vt"), F.lit(-1).cast("bigint").alias("__vo"),
                       F.lit(True).alias("present"), *[F.col(c) for c in payload])


def message_versions(decoded: DataFrame, key: str, payload: list[str], time_col: str = "timestamp",
                     order: str = "offset", present: Column | None = None) -> DataFrame:
    """Decoded changelog messages as versions at their message time."""
    pres = F.lit(True) if present is None else present
    return decoded.select(key, F.unix_micros(F.col(time_col)).alias("__vt"),
                          F.col(order).cast("bigint").alias("__vo"), pres.alias("present"),
                          *[F.col(c) for c in payload])
