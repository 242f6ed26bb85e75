"""SQL access: registering tables and functions, and parameterised queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

YEAR_MONTH_FUNCTION = "year_month"


def register_functions(spark: SparkSession) -> None:
    """Register ``year_month(epoch_ms)`` → ``yyyy-MM`` (UTC) for SQL users.

    It is a SQL function, so it stays inside the JVM and code generation.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {YEAR_MONTH_FUNCTION}(ms BIGINT) "
              "RETURNS STRING RETURN date_format(timestamp_millis(ms), 'yyyy-MM')")


def register_table(df: DataFrame, name: str) -> None:
    """Expose ``df`` to SQL as ``name``."""
    df.createOrReplaceTempView(name)


def register_source(spark: SparkSession, name: str, fmt: str, options: dict[str, str]) -> None:
    """Expose an external source (for example a Cassandra table through its
    connector) to SQL; filters on it are pushed to the source by Spark."""
    register_table(spark.read.format(fmt).options(**options).load(), name)


def sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL with named parameters bound as values (``:name``), never spliced."""
    return spark.sql(text, args=params)
