"""Web archives with a two-level capture index.

Pages become WARC records, each its own gzip member, so a record can be read by
one range request. The capture index is a sorted list of lines keyed by the URL
with its host reversed, cut into compressed blocks. Every index file ends with a
sparse directory of its blocks' first and last keys. A lookup searches the files,
then the directory by halving, reads the blocks that can hold the key, searches
their lines the same way, and then reads the records themselves.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path, write_once

#: Payloads below this size are always stored, never referred to.
LEAST_SHARED_BYTES = 100
#: An archive file is closed once it holds this much.
ARCHIVE_BYTES = 1 << 30
#: Captures per compressed index block.
BLOCK_LINES = 3000

CAPTURE = "url_key string, page_id bigint, file string, offset bigint, length bigint"
INDEX_FILES = "first_key string, last_key string, captures bigint, file string, offset bigint, length bigint"
#: Archive bytes that one task reads: at least the first while tasks are few, at most the second.
TASK_BYTES = (4 << 20, 128 << 20)


def url_key(url: str | None) -> str:
    """The URL for sorting: host reversed and without ``www.``, then path and query in lower case.

    ``https://www.blog.example.com/a?b`` becomes ``com,example,blog)/a?b``; NULL
    becomes the empty key, and what has no host keeps its own text.
    """
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        host = ""
    if not host:
        return url.strip().lower()
    port = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The store behind a folder and the folder's path there; s3a is what Spark calls s3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP header, whose length tells the payload's size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%-._~''')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(raw: bytes) -> dict:
    """Headers and block of a compressed record, with its payload digest checked.

    Returns page_id, url, record_type, refers_to, payload (None for a revisit),
    payload_bytes and payload_digest.
    """
    head, _, rest = zlib.decompress(raw, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != stated or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    number = lambda value: None if value == "<urn:page:None>" else int(value.removeprefix("<urn:page:").removesuffix(">"))
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": number(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
            "payload": payload if kind == "response" else None, "payload_bytes": stated, "payload_digest": digest}


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of pages whose payload an earlier page, the one with the smallest id, already holds."""
    html = F.coalesce("html", F.lit(""))
    digests = write_once(pages.where(F.octet_length(html) >= LEAST_SHARED_BYTES).select(
        "page_id", F.sha2(html, 256).alias("digest")), "warc/digests")
    shared = write_once(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").drop("n"), "warc/shared")
    return write_once(digests.join(shared, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct(),
                      "warc/revisits")


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a record for every page (page_id, url, html) below ``folder``; returns the captures.

    Of pages with equal payloads of 100 bytes and more only the one with the
    smallest id is stored, the others are revisits of it. A NULL html is an empty
    payload; a page without an id is stored in full and read back without one. Each task writes files of its own and names them in its captures, so
    a task that is repeated leaves an unused file but no wrong capture.
    """
    def run(batches):
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    payload = (html or "").encode()
                    raw = record_bytes(page_id, url, payload, hashlib.sha256(payload).hexdigest(), refers_to, date)
                    out.write(raw)
                    rows.append((url_key(url), page_id, name, at, len(raw)))
                    at += len(raw)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["url_key", "page_id", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    marked = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").join(
        repeated_payloads(pages), "page_id", "left").select("page_id", "url", "html", "refers_to")
    return write_once(marked.mapInArrow(run, CAPTURE), "warc/captures")


def _packed(rows: list[tuple]) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("".join(f"{json.dumps(row)}\n" for row in rows).encode()) + packer.flush()


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures by key into files of compressed blocks below ``folder``.

    Returns a row per file: its keys, and where its sparse directory lies.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name, at, waiting, blocks, out, total = f"index-{uuid.uuid4().hex}.gz", 0, [], [], None, 0

        def add(lines: list[tuple]) -> None:
            nonlocal at
            raw = _packed(lines)
            out.write(raw)
            blocks.append((lines[0][0], lines[-1][0], at, len(raw)))
            at += len(raw)

        for batch in batches:
            if batch.num_rows and out is None:
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            total += batch.num_rows
            while len(waiting) >= BLOCK_LINES:
                add(waiting[:BLOCK_LINES])
                waiting = waiting[BLOCK_LINES:]
        if waiting:
            add(waiting)
        if out is not None:
            raw = _packed(blocks)
            out.write(raw)
            out.close()
            row = (blocks[0][0], blocks[-1][1], total, name, at, len(raw))
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in row], ["first_key", "last_key", "captures", "file", "offset", "length"])

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return write_once(ordered.mapInArrow(run, INDEX_FILES), "warc/index")


class CaptureIndex:
    """Searches the index of one folder. It keeps a row for each index file, and the directory and the block read last."""

    def __init__(self, folder: str, files: list[tuple]):
        self.folder, self.files = folder, files
        self.kept: dict[str, tuple] = {}

    @classmethod
    def open(cls, index: DataFrame, folder: str) -> CaptureIndex:
        """``index`` has a row per file, as many as the writing job had tasks."""
        return cls(folder, sorted(tuple(r) for r in index.select("first_key", "last_key", "file", "offset", "length").collect()))

    def _lines(self, kind: str, file: str, offset: int, length: int) -> list[tuple]:
        if self.kept.get(kind, (None,))[0] != (file, offset):
            store, root = _open(self.folder)
            self.kept[kind] = (file, offset), [tuple(json.loads(x)) for x in zlib.decompress(_read(store, f"{root}/{file}", offset, length), wbits=31).splitlines()]
        return self.kept[kind][1]

    def blocks(self, key: str) -> Iterator[tuple[str, int, int]]:
        """(file, offset, length) of the blocks that can hold the key, by halving over their first and last keys."""
        for _, _, file, offset, length in _holding(self.files, key):
            for _, _, start, size in _holding(self._lines("directory", file, offset, length), key):
                yield file, start, size

    def captures(self, key: str, block: tuple[str, int, int]) -> list[tuple]:
        """The captures of the key in one block."""
        lines = self._lines("block", *block)
        return lines[bisect_left(lines, key, key=lambda line: line[0]):bisect_right(lines, key, key=lambda line: line[0])]

    def find(self, url: str | None) -> list[dict]:
        """The records of every capture of the URL, in order of page id; none if it was not captured."""
        key, (store, root) = url_key(url), _open(self.folder)
        return [parse_record(_read(store, f"{root}/{file}", offset, length))
                for block in self.blocks(key) for _, _, file, offset, length in self.captures(key, block)]


def _holding(ranges: list[tuple], key: str) -> list[tuple]:
    """Those of the sorted ranges (first key, last key, ...) that the key falls into."""
    return ranges[bisect_left(ranges, key, key=lambda r: r[1]):bisect_right(ranges, key, key=lambda r: r[0])]


def _read(store: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with store.open_input_file(path) as f:
        return f.read_at(length, offset)


def find_captures(urls: DataFrame, index: CaptureIndex) -> DataFrame:
    """The captures of all URLs of ``urls`` (url), each capture once; URLs that were not captured give none.

    Keys are looked up in order, so a task reads few directories. A key with very
    many captures fills many blocks, and these are searched by different tasks.
    """
    def keys(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in batch.column(0).to_pylist()], pa.string())], ["url_key"])

    def blocks(batches):
        for batch in batches:
            rows = [(key, *block) for key in batch.column(0).to_pylist() for block in index.blocks(key)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["url_key", "file", "offset", "length"])

    def lines(batches):
        for batch in batches:
            rows = [line for key, *block in zip(*(c.to_pylist() for c in batch.columns)) for line in index.captures(key, tuple(block))]
            if rows:
                kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["url_key", "page_id", "file", "offset", "length"])

    wanted = urls.select("url").mapInArrow(keys, "url_key string").distinct()
    held = wanted.repartitionByRange("url_key").sortWithinPartitions("url_key").mapInArrow(blocks, "url_key string, file string, offset bigint, length bigint")
    return write_once(held.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset", "url_key").mapInArrow(lines, CAPTURE), "warc/found")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records of the captures, each by a range read; files are gone through in order.

    The number of tasks follows from the bytes of the records, not of the captures.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def run(batches):
        store, root = _open(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                record = parse_record(source.read_at(length, offset))
                rows.append([record[n] for n in names])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    size = captures.agg(F.sum("length")).first()[0] or 0
    usual = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, math.ceil(size / TASK_BYTES[1]), min(usual, size // TASK_BYTES[0]))
    ordered = captures.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_folder(spark: SparkSession) -> str:
    """A fresh shared folder for one set of archives and its index."""
    path = table_path(spark, f"warc/archives/{uuid.uuid4().hex}")
    return path if "://" in path or path.startswith("/") else path.replace("file:", "file://", 1)
