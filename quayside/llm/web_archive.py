"""WARC archives with a two-level capture index.

Records are compressed one by one, so each can be read by its byte range.
The index lists every record under its URL with the host reversed
(``com,example,blog)/path``), which keeps the pages of a site together. The
sorted lines are stored in compressed blocks; a sparse directory holds the
first key of each block only, and a list of shards their first and last keys. A
lookup searches both by bisection and then reads just the blocks that can hold
the key, and the records named there. One URL may fill several shards.

Tasks write archives and index shards below one shared folder and report what
they wrote. Files of tasks that were lost are never named anywhere.

Defined results: a null payload is stored as an empty one, a page without URL
is filed under the empty key. A page without id is never a revisit. Rows that repeat
an id are captures of their own: each is a revisit or not by its own payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import copied_if_small, map_batches
from quayside.session import materialize, new_work_dir
from quayside.sources.tables import read_table

MIN_REVISIT_BYTES = 0
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 1000
READ_SPAN = 64 << 20  # records this close together are read by one task, in order
RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "key string, page_id long, line string"
SHARDS = "key string, page_id long, last_key string, shard string"
BLOCKS = "shard string, start long, size long, keys array<string>"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, url string")


def url_key(url: str | None) -> str:
    """A URL in lower case with its host reversed, without scheme, port 80 or 443 and fragment."""
    url = re.sub(r"\s", "", url or "").lower()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    name = ",".join(reversed(host.removeprefix("www.").split(".")))
    return (name + (f":{port}" if port not in (None, 80, 443) else "") + ")" + (parts.path or "/")
            + (f"?{parts.query}" if parts.query else ""))


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  date: str) -> tuple[bytes, str]:
    """A WARC record and its payload's digest; a revisit holds the HTTP header only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{RECORD_ID}{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n", digest


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS`` from a stored record; a damaged payload raises an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (
            len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, other = (fields.get(name, "")[len(RECORD_ID) + 1:-1]
                   for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": int(page) if page else None, "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": int(other) if other else None,
            "url": fields.get("WARC-Target-URI")}


def _rows(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _write_archives(folder: str, date: str):
    schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("line", pa.string())])

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        archive, name = None, ""
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if archive is None or archive.tell() >= ARCHIVE_BYTES:
                    if archive is not None:
                        archive.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    archive = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (page["html"] or "").encode("utf-8", "replace")
                record, digest = format_record(page["page_id"], page["url"], payload,
                                               page["refers_to"], date)
                packed, start = gzip.compress(record, 6, mtime=0), archive.tell()
                archive.write(packed)
                capture = {"url": page["url"], "digest": digest, "filename": name, "offset": start,
                           "length": len(packed)}
                rows.append({"key": url_key(page["url"]), "page_id": page["page_id"],
                             "line": json.dumps(capture)})
            yield from _rows(rows, schema)
        if archive is not None:
            archive.close()
    return step


def _write_shard(folder: str):
    """Write one sorted partition of captures as compressed blocks; return the keys it spans."""
    schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("last_key", pa.string()),
                        ("shard", pa.string())])

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, shard, blocks, span = f"{uuid.uuid4().hex}.cdx.gz", None, [], {}
        for batch in batches:  # each holds at most BLOCK_LINES rows
            if not batch.num_rows:
                continue
            if shard is None:
                store.create_dir(root, recursive=True)
                shard = store.open_output_stream(f"{root}/{name}", compression=None)
                span = {"key": batch.column("key")[0].as_py(),
                        "page_id": batch.column("page_id")[0].as_py(), "shard": name}
            keys, lines = (batch.column(c).to_pylist() for c in ("key", "line"))
            block = gzip.compress("".join(f"{k} {v}\n" for k, v in zip(keys, lines)).encode(), mtime=0)
            blocks.append([keys[0], shard.tell(), len(block)])
            span["last_key"] = keys[-1]
            shard.write(block)
        if shard is not None:
            shard.close()
            with store.open_output_stream(f"{root}/{name}.directory", compression=None) as directory:
                directory.write(json.dumps(blocks).encode())
            yield from _rows([span], schema)
    return step


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html) and their index below ``folder``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes only the one with the
    smallest ``page_id`` is stored; the others become revisits that refer to it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.unhex(F.sha1(payload)).alias("digest")
    digests = materialize(pages.filter("page_id IS NOT NULL").select(
        "page_id", digest, F.octet_length(payload).alias("size"))
        .filter(F.col("size") >= min_revisit_bytes), "digests")
    first = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                           F.count(F.lit(1)).alias("copies"))
             .filter("copies > 1").drop("copies"))
    revisits = materialize(digests.join(first, "digest").filter("page_id <> refers_to")
                           .select("page_id", "digest", "refers_to").distinct(), "revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = map_batches(
        pages.select("page_id", "url", "html", digest)
        .join(copied_if_small(revisits), ["page_id", "digest"], "left").drop("digest"),
        _write_archives(f"{folder}/archive", date), CAPTURES, "captures", rows=500)
    # The page id spreads the captures of one very frequent URL over several shards.
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    shards = map_batches(ordered, _write_shard(f"{folder}/index"), SHARDS, "shards", rows=BLOCK_LINES)
    shards.coalesce(1).write.parquet(f"{folder}/shards")


def _candidates(first_keys: list[str], key: str) -> range:
    """Positions in a sorted list of first keys after which ``key`` can occur."""
    return range(max(0, bisect_left(first_keys, key) - 1), bisect_right(first_keys, key))


def _find_blocks(folder: str, shards: list[tuple[str, str, str]]):
    """Bisect the shards (first key, last key, name), then their directories, for each sorted key."""
    schema = pa.schema([("shard", pa.string()), ("start", pa.int64()), ("size", pa.int64()),
                        ("keys", pa.list_(pa.string()))])
    first_of_shards, last_of_shards = ([shard[end] for shard in shards] for end in (0, 1))

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened, directory, first_keys = None, [], []
        for batch in batches:
            wanted: dict[tuple, list[str]] = {}
            for key in batch.column("key").to_pylist():
                for at in range(bisect_left(last_of_shards, key), bisect_right(first_of_shards, key)):
                    if opened != shards[at][2]:
                        opened = shards[at][2]
                        with store.open_input_file(f"{root}/{opened}.directory") as file:
                            directory = json.loads(file.read())
                        first_keys = [block[0] for block in directory]
                    for block in _candidates(first_keys, key):
                        wanted.setdefault((opened, *directory[block][1:]), []).append(key)
            yield from _rows([{"shard": shard, "start": start, "size": size, "keys": keys}
                              for (shard, start, size), keys in wanted.items()], schema)
    return step


def _read_blocks(folder: str):
    schema = pa.schema([("filename", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for block in batch.to_pylist():
                with store.open_input_file(f"{root}/{block['shard']}") as file:
                    data = gzip.decompress(file.read_at(block["size"], block["start"])).decode()
                keys, rows = set(block["keys"]), []
                for line in data.splitlines():
                    key, _, capture = line.partition(" ")
                    if key in keys:
                        capture = json.loads(capture)
                        rows.append({c: capture[c] for c in schema.names})
                yield from _rows(rows, schema)
    return step


def _read_records(folder: str):
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string())])

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened, file = None, None
        for batch in batches:
            rows = []
            for capture in batch.to_pylist():
                if opened != capture["filename"]:
                    if file is not None:
                        file.close()
                    opened = capture["filename"]
                    file = store.open_input_file(f"{root}/{opened}")
                rows.append(parse_record(gzip.decompress(
                    file.read_at(capture["length"], capture["offset"]))))
            yield from _rows(rows, schema)
    return step


def read_captures(urls: DataFrame, folder: str) -> DataFrame:
    """All records of the archive in ``folder`` whose URL is among ``urls`` (url).

    URLs are compared by their index key. Returns page_id, payload_bytes,
    payload_digest, record_type, refers_to and url of each record, once.
    """
    spark = urls.sparkSession

    def keys(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([url_key(u) for u in batch.column("url").to_pylist()], pa.string())], ["key"])

    wanted = materialize(map_batches(urls.select("url").distinct(), keys, "key string", "url-keys",
                                     rows=10_000).distinct(), "url-keys")
    # One row for each shard, that is for each task that wrote the index.
    shards = [(row.key, row.last_key, row.shard) for row in
              spark.read.parquet(f"{folder}/shards").orderBy("key", "page_id").collect()]
    blocks = map_batches(wanted.repartitionByRange("key").sortWithinPartitions("key"),
                         _find_blocks(f"{folder}/index", shards), BLOCKS, "blocks", rows=10_000)
    blocks = (blocks.groupBy("shard", "start", "size")
              .agg(F.flatten(F.collect_list("keys")).alias("keys")))
    found = map_batches(blocks, _read_blocks(f"{folder}/index"),
                        "filename string, offset long, length long", "found", rows=100)
    ordered = (found.repartition("filename", F.floor(F.col("offset") / READ_SPAN))
               .sortWithinPartitions("filename", "offset"))
    return map_batches(ordered, _read_records(f"{folder}/archive"), RECORDS, "records", rows=500)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of a folder of tables and read all of them back through the index."""
    pages = read_table(spark, folder, "pages")
    archive = new_work_dir(spark, "web-archive")
    write_archive(pages, archive)
    return read_captures(pages, archive)
