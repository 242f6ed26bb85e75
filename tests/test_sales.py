"""Product sales from a made-up journal, with a restart between items and submission."""

from quayside import schemas
from quayside.streaming.common import read_files_stream
from quayside.streaming.sales import product_sales_job, read_product_sales


def test_items_count_once_their_order_is_submitted(spark, tmp_path):
    def run(*events):
        spark.createDataFrame(list(events), schemas.ORDER_EVENT).write.mode("append").parquet(str(tmp_path / "journal"))
        product_sales_job(read_files_stream(spark, str(tmp_path / "journal"), schemas.ORDER_EVENT),
                          str(tmp_path / "sales"), str(tmp_path / "checkpoint"))
        return sorted(map(tuple, read_product_sales(spark, str(tmp_path / "sales")).collect()), key=repr)

    assert run(("a", 2, "item_added", 2, "tea", 1.5), ("a", 3, "item_added", 1, "tea", 2.0),
               ("b", 2, "item_added", 4, "tea", 1.0), ("c", 2, "item_added", -1, None, 3.0)) == []
    assert run(("a", 4, "submitted", None, None, None)) == [("tea", 1, 3, 5.0)]
    assert run(("b", 3, "item_added", 1, "Tea", 9.0), ("b", 4, "submitted", None, None, None),
               ("c", 3, "submitted", None, None, None)) == [
        ("Tea", 1, 1, 9.0), ("tea", 2, 7, 9.0), (None, 1, -1, -3.0)]
