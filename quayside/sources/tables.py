"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan table ``name`` stored as ``<folder>/<name>.parquet``.

    With a schema, only its columns are read (pruned at the scan) and the
    declared types are enforced by the Parquet reader.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> tuple[int, int, int]:
    """Total bytes, number of files and time of the last change of table ``name``.

    Anything fitted on a table can keep this to notice later that rows came in.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(path)
    return content.getLength(), content.getFileCount(), fs.getFileStatus(path).getModificationTime()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``, optionally partitioned (for
    example by month, so a month filter reads only its folder).

    The default refuses to replace an existing table; keyed tables that
    must be replaced safely use ``sources.keyed_table`` snapshots.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
