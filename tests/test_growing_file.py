"""A file followed while it grows."""

import random

import pytest

from quayside.sources.growing_file import GrowingFileReader, follow_file
from quayside.streaming.common import read_batches, append_batch, run_available


def lines_with_positions(text):
    at = 0
    for line in text.split(b"\n")[:-1]:
        yield at, line.decode()
        at += len(line) + 1


@pytest.mark.parametrize("split_bytes", [1, 3, 50, 10_000])
def test_every_complete_line_is_read_once_wherever_pieces_end(tmp_path, split_bytes):
    chance = random.Random(split_bytes)
    text = "".join(chance.choice("aé\n\n😀\r<") for _ in range(400)).encode()
    path, found, read = tmp_path / "dump", [], {"position": 0}
    path.write_bytes(b"")
    reader = GrowingFileReader(str(path), split_bytes)
    cuts = sorted(chance.sample(range(len(text)), 12))
    for start, end in zip([0, *cuts], [*cuts, len(text)]):
        with path.open("ab") as file:
            file.write(text[start:end])
        if chance.random() < 0.3:  # a restart remembers nothing but the offset
            reader = GrowingFileReader(str(path), split_bytes)
        latest = reader.latestOffset()
        for part in reader.partitions(read, latest):
            found += reader.read(part)
        read = latest
    assert found == list(lines_with_positions(text))


def test_lines_longer_than_the_buffer(tmp_path):
    text = b"x" * 3_000_000 + b"\n" + b"y" * 1_500_000 + b"\nz\nunfinished" + b"w" * 2_000_000
    (tmp_path / "dump").write_bytes(text)
    reader = GrowingFileReader(str(tmp_path / "dump"), 700_000)
    latest = reader.latestOffset()
    found = [row for part in reader.partitions({"position": 0}, latest) for row in reader.read(part)]
    assert found == list(lines_with_positions(text)) and latest == {"position": 4_500_004}


def test_stream_resumes_where_it_stopped(spark, tmp_path):
    dump, table = tmp_path / "dump", str(tmp_path / "lines")
    seen = []
    for number, piece in enumerate([b"", b"one\ntw", b"o\nthr", b"ee", b"\n"]):
        with dump.open("ab") as file:
            file.write(piece)
        lines = follow_file(spark, str(dump))
        run_available(lines, str(tmp_path / "checkpoint"),
                      batch_fn=lambda batch, at: append_batch(batch, table, f"{number}-{at}"))
        seen.append(sorted(map(tuple, read_batches(spark, table, lines.schema).collect())))
    assert seen == [[], [(0, "one")], [(0, "one"), (4, "two")], [(0, "one"), (4, "two")],
                    [(0, "one"), (4, "two"), (8, "three")]]
