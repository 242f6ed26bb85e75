"""Rows as JSON documents, and stored sources as SQL tables."""

from quayside.functions.columns import from_document, to_document
from quayside.functions.sql import register_source, sql


def test_documents_hold_all_columns_of_a_row(spark):
    rows = spark.createDataFrame([(1, 'é "x"\n', [1, None]), (2, None, [])], "id int, text string, parts array<int>")
    documents = rows.select(to_document().alias("document"))
    back = documents.select(from_document("document", rows.schema).alias("row")).select("row.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert rows.select(to_document("id").alias("d")).first().d == '{"id":1}'


def test_stored_source_answers_sql(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/numbers")
    register_source(spark, "stored_numbers", "parquet", {"path": f"{tmp_path}/numbers"})
    assert sql(spark, "SELECT count(*) AS n FROM stored_numbers WHERE id > :least", least=2).first().n == 2
