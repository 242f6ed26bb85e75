"""Following one text file that keeps growing, as a stream of its lines.

The stream's offsets are byte positions just after a line feed, so it resumes exactly where it
stopped. A line that is still being written waits for its end. Large additions are
split among tasks; each reads the lines that begin in its part of the file.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quayside.session import ship_package

SPLIT_BYTES = 64 << 20
BUFFER_BYTES = 1 << 20
NEWLINE = b"\n"


def _open(path: str):
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


class Part(InputPartition):
    """Bytes of the file whose lines one task reads; ``start`` begins a line if ``whole``."""

    def __init__(self, start: int, end: int, whole: bool):
        self.start, self.end, self.whole = start, end, whole


class GrowingFileReader(DataSourceStreamReader):
    def __init__(self, path: str, split_bytes: int):
        self.path, self.split_bytes, self.complete = path, split_bytes, 0

    def initialOffset(self) -> dict:
        return {"position": 0}

    def latestOffset(self) -> dict:
        """The end of the last complete line."""
        with _open(self.path) as file:
            end = file.size()
            while end > self.complete:
                start = max(self.complete, end - BUFFER_BYTES)
                at = file.read_at(end - start, start).rfind(NEWLINE)
                if at >= 0:
                    self.complete = start + at + 1
                    break
                end = start
        return {"position": self.complete}

    def partitions(self, start: dict, end: dict) -> list[Part]:
        first, last = start["position"], end["position"]
        self.complete = max(self.complete, last)
        return [Part(at, min(last, at + self.split_bytes), at == first)
                for at in range(first, last, self.split_bytes)]

    def read(self, partition: Part) -> Iterator[tuple[int, str]]:
        # The line before a split ends at the first line feed from the byte before it on.
        at = partition.start if partition.whole else partition.start - 1
        skipping, held, begin = not partition.whole, [], at
        with _open(self.path) as file:
            while begin < partition.end:
                data = file.read_at(BUFFER_BYTES, at)
                if not data:
                    return
                at += len(data)
                *ends, rest = data.split(NEWLINE)
                for end in ends:
                    line = b"".join([*held, end])
                    held = []
                    if skipping:
                        skipping = False
                    elif begin < partition.end:
                        yield begin, line.decode("utf-8", "replace")
                    begin += len(line) + 1
                held.append(rest)


class GrowingFile(DataSource):
    """Stream source ``growing_file``: option ``path``, columns position and value."""

    @classmethod
    def name(cls) -> str:
        return "growing_file"

    def schema(self) -> str:
        return "position bigint, value string"

    def streamReader(self, schema) -> GrowingFileReader:
        return GrowingFileReader(self.options["path"], int(self.options.get("splitBytes", SPLIT_BYTES)))


def follow_file(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Lines of the file at ``path``, each with the byte position where it begins, as it grows."""
    ship_package(spark)
    spark.dataSource.register(GrowingFile)
    return (spark.readStream.format("growing_file").option("path", path)
            .option("splitBytes", str(split_bytes)).load())
