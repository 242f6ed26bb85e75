"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """The ``keys`` of each group with non-null integer ``value``s and their ``median``,
    the mean of the two middle values if their number is even.

    Values are first counted in ranges of ``width``. Only the ranges that hold the middle
    are sorted, so a group with a large share of all rows is never sorted whole.
    """
    ranged = rows.filter(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("__value"), F.floor(F.col(value) / width).alias("__range"))
    group = Window.partitionBy(*keys)
    counts = (ranged.groupBy(*keys, "__range").agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__upto", F.sum("__n").over(group.orderBy("__range")))
              .withColumn("__all", F.sum("__n").over(group)))
    low, high = F.floor((F.col("__all") + 1) / 2), F.floor(F.col("__all") / 2) + 1
    before = F.col("__upto") - F.col("__n")
    middle = counts.filter((before < high) & (F.col("__upto") >= low)).select(
        *[F.col(k).alias(f"__{k}") for k in keys], F.col("__range").alias("__of"), before.alias("__before"),
        low.alias("__low"), high.alias("__high"))
    same = F.col("__range") == F.col("__of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    place = F.col("__before") + F.row_number().over(Window.partitionBy(*keys, "__range").orderBy("__value"))
    return (ranged.join(middle, same).withColumn("__place", place)
            .filter(F.col("__place").between(F.col("__low"), F.col("__high")))
            .groupBy(*keys).agg(F.avg("__value").alias("median")))
