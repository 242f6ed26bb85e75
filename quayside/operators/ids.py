"""Dense, stable integer ids for string keys.

Ids number the distinct keys 0..n-1 in key order, so they do not depend on
row positions or partitioning and come out the same on every run. Nothing is
numbered in a single task: keys are range-partitioned, each partition counts
its keys, the (one row per partition) counts become offsets, and every
partition numbers its own sorted keys from its offset. The ranged keys are
written to the shared checkpoint folder first, which both fixes the
partition assignment between the two passes and cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import materialize


def dense_ids(keys: DataFrame, key: str, id_col: str = "id",
              partitions: int | None = None) -> DataFrame:
    """``key, id_col``: one row per distinct non-null key, ids 0..n-1 in key order."""
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    ranged = materialize(distinct.repartitionByRange(n, key)
                         .withColumn("__part", F.spark_partition_id()), "dense-ids")
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per range partition: a tiny table, numbered in one place.
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("__n")).alias("__offset"))
    within = F.row_number().over(Window.partitionBy("__part").orderBy(key)) - 1
    return (ranged.join(F.broadcast(offsets), "__part")
            .select(key, (F.col("__offset") + within).cast("int").alias(id_col)))
