"""Column expressions shared by the jobs: dates, tags, text tests, ids.

All are built from ``pyspark.sql.functions`` so they stay inside the JVM and
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Creation dates in post dumps, e.g. 2014-07-01T00:00:00.000.
POST_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
POST_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_epoch_ms(text: Column | str, fmt: str = POST_DATE_FORMAT) -> Column:
    """Strictly parse a date text in ``fmt`` (session time zone, UTC) to epoch ms.

    Impossible dates (month 13, 30 February) give null instead of rolling over.
    """
    ts = F.try_to_timestamp(_c(text), F.lit(fmt))
    return F.unix_millis(ts)


def year_month(epoch_ms: Column | str) -> Column:
    """``yyyy-MM`` of an instant given in epoch milliseconds (UTC)."""
    return F.date_format(F.timestamp_millis(_c(epoch_ms)), "yyyy-MM")


def month_bounds_ms(month: str) -> tuple[Column, Column]:
    """Half-open [start, end) of a ``yyyy-MM`` month, in epoch ms literals.

    Filtering a month as a range on the raw column lets the predicate reach
    the Parquet scan as min/max statistics. Both are null for a text that is no
    month, so no row lies between them.
    """
    start = F.try_to_timestamp(F.lit(f"{month}-01"), F.lit("yyyy-MM-dd"))
    return F.unix_millis(start), F.unix_millis(F.add_months(start, 1).cast("timestamp"))


def split_tags(tags: Column | str) -> Column:
    """``<a><b>`` → ``[a, b]``: drop the outer characters and split on ``><``.

    Absent or empty text gives an empty list (a plain split of "" gives [""]).
    """
    c = _c(tags)
    body = c.substr(F.lit(2), F.length(c) - F.lit(2))
    return F.when(c.isNull() | (F.length(c) <= 2), F.array().cast("array<string>")).otherwise(
        F.split(body, "><", -1))


def letters_only(text: Column | str) -> Column:
    """True when the text is one or more letters (any script) and nothing else."""
    return _c(text).rlike(r"^\p{L}+$")


def contains_ci(text: Column | str, keyword: str) -> Column:
    """Literal, case-insensitive substring test (no wildcards)."""
    return F.upper(_c(text)).contains(F.upper(F.lit(keyword)))


def to_document(*cols: str) -> Column:
    """The given columns (all when none) as one JSON object text."""
    return F.to_json(F.struct(*(cols or ["*"])))


def from_document(text: Column | str, schema) -> Column:
    """Parse a JSON object text into a struct of ``schema``."""
    return F.from_json(_c(text), schema)
