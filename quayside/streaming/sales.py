"""Sales per product, kept from the event journal of the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.orders import ADD, EVENT_KINDS, SUBMIT
from quayside.streaming.common import append_batch, batch_names, read_batches, run_available, start, state_on_disk

SALES = T.StructType([T.StructField("product", T.StringType()), T.StructField("orders", T.LongType()),
                      T.StructField("quantity", T.LongType()), T.StructField("revenue", T.DoubleType())])


def submitted_items(events: DataFrame) -> DataFrame:
    """The items of orders that were submitted, each once its order is.

    On a stream, items wait in state for the submission of their order. The events of one
    order must arrive in order, as the journal has them.
    """
    items = events.filter(F.col("kind") == EVENT_KINDS[ADD]).select("order_id", "product", "quantity", "price")
    submitted = events.filter(F.col("kind") == EVENT_KINDS[SUBMIT]).select("order_id")
    return items.join(submitted, "order_id")


def product_totals(items: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per product; items without a product share a row."""
    per_order = items.groupBy("product", "order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    return per_order.groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))


def product_sales_job(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Follow the journal and append what each micro-batch adds to the sales of a product.

    All items of an order are counted in the batch that brings its submission, so
    the orders of different batches are different ones and their numbers add up.
    """
    name = batch_names(events.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(product_totals(batch), path, name(batch_id))

    with state_on_disk(events.sparkSession):
        if trigger is None:
            return run_available(submitted_items(events), checkpoint, batch_fn=write)
        return start(submitted_items(events), checkpoint, batch_fn=write, trigger=trigger)


def read_product_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales of each product so far."""
    added = read_batches(spark, path, SALES)
    return added.groupBy("product").agg(*[F.sum(c).alias(c) for c in ("orders", "quantity", "revenue")])
