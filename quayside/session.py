"""Spark session settings shared by the jobs in this package."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date text, AQE for runtime
# re-planning (partition coalescing and skew-join splitting), Arrow for the
# few pandas steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the setting that results depend on: dates are read and written in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir.

    Jobs write their checkpoints, stream state and intermediate tables below
    it, so they survive the loss of an executor. On a cluster the setting
    must already be set: raising avoids silently falling back to a
    machine-local folder. Only a single-machine ``local`` session without the
    setting gets a fresh temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
        import tempfile
        value = tempfile.mkdtemp(prefix="quayside-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh path under the shared checkpoint folder for one run of a job.

    Only the path is new: whatever writes there creates the folder in the
    session's own file system.
    """
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_PASSING: ContextVar[list[str] | None] = ContextVar("passing_tables", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes within the block when it ends.

    For streaming jobs, which would otherwise leave some with every micro-batch.
    """
    written: list[str] = []
    token = _PASSING.set(written)
    try:
        yield
    finally:
        _PASSING.reset(token)
        for table in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, purpose: str = "table"):
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Used where an expensive intermediate (tokenised texts, ranged keys)
    feeds several later steps: it is computed once, its lineage is cut, and
    a lost executor costs a re-read of the written table, not a
    recomputation from the source.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Steps that run pandas code inside tasks refer to functions of this
    package, so the workers must be able to import it. The package is zipped
    once per application and added with ``addPyFile``, the same mechanism as
    ``spark-submit --py-files``.
    """
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    handle, archive = tempfile.mkstemp(prefix="quayside-code-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
