"""Write web pages as seekable Zstandard WARC archives, and read them back whole or record by record.

Each task writes its pages to archives of its own. Records are grouped into frames of about a megabyte,
and every frame can be unpacked without the others. A seek table closes the archive in the seekable
Zstandard format: it holds the size of each frame, and plain Zstandard tools skip it. An index table beside
the archives maps record ids to archive, frame and offset inside the frame, so that one record costs one frame.

Pages with equal payloads of at least ``least`` bytes are stored once: the one with the smallest ``page_id``
is the ``response``, the others are ``revisit`` records that name it and keep only the HTTP head.

The index lists the archives of committed tasks only. What a lost task wrote stays unlisted and is never read.
The folder must be one that all machines reach, by a path or an address that pyarrow's file systems know.

A null html is an empty payload. A missing url or page_id leaves its header out, and white space and control
characters in a url are percent-encoded. Repeated rows get a record each. A null page_id never comes first. An empty table gives
an index without rows. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import join_small, work_dir

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
_TABLE_MAGIC, _FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "record_id string, page_id long, archive string, frame int, offset long, length long"
_RECORD = ("record_id string, page_id long, record_type string, url string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary")


def _store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of an earlier one with the same payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to, digest),
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(frame: bytes, offset: int = 0) -> tuple[dict, int]:
    """The record that starts at ``offset``, and where the next one starts. Checks the payload's digest."""
    def fields(text: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

    start = frame.index(b"\r\n\r\n", offset) + 4
    head = fields(frame[offset:start - 4])
    end = start + int(head["Content-Length"])
    body = frame.index(b"\r\n\r\n", start, end) + 4
    kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = frame[body:end] if kind == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
    number = lambda name: int(head[name]) if name in head else None
    return {
        "record_id": head["WARC-Record-ID"], "page_id": number("X-Page-ID"), "record_type": kind,
        "url": head.get("WARC-Target-URI"), "refers_to": number("X-Refers-To-Page-ID"),
        "payload_bytes": int(fields(frame[start:body - 4])["Content-Length"]), "payload_digest": digest,
        "payload": payload}, end + 4


class ArchiveWriter:
    """Append records to one seekable archive."""

    def __init__(self, stream):
        self.stream, self.sizes, self.waiting, self.held, self.written = stream, [], [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Take a record; returns its frame and its offset inside it."""
        at = len(self.sizes), self.held
        self.waiting.append(record)
        self.held += len(record)
        if self.held >= FRAME_BYTES:
            self._end_frame()
        return at

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(b"".join(self.waiting))
        self.stream.write(packed)
        self.sizes.append((len(packed), self.held))
        self.waiting, self.held, self.written = [], 0, self.written + len(packed)

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, _FOOTER_MAGIC)
        self.stream.write(struct.pack("<II", _TABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.stream.close()


class ArchiveReader:
    """Unpack single frames of a seekable archive."""

    def __init__(self, folder: str, name: str):
        store, path = _store(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        n, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _FOOTER_MAGIC or flags:
            raise ValueError(f"{name} has no seek table of the expected form")
        table = self.file.read_at(8 * n, size - 9 - 8 * n)
        self.sizes = list(struct.iter_unpack("<II", table))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[number]), max_output_size=size)


def with_originals(pages: DataFrame, least: int = 100) -> DataFrame:
    """Pages as (page_id, url, html, digest, refers_to); ``refers_to`` is the page that has the payload first."""
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = (digested.where(F.octet_length("html") >= least).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    found = join_small(digested, shared, "digest", "left")
    return found.select("page_id", "url", "html", "digest",
                        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least: int = 100) -> DataFrame:
    """Write ``pages`` to archives in ``folder``, and return the index of their records, kept in ``folder/index``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        task, writer, n = TaskContext.get(), None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{n}.warc.zst"
                    writer, n = ArchiveWriter(store.open_output_stream(f"{path}/{name}", compression=None)), n + 1
                record = make_record(page_id, url, html.encode(), digest, refers_to, date)
                rows.append((record_id(page_id, digest), page_id, name, *writer.add(record), len(record)))
                if writer.written >= ARCHIVE_BYTES:
                    writer.close()
                    writer = None
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                ["record_id", "page_id", "archive", "frame", "offset", "length"])
        if writer:
            writer.close()

    with_originals(pages, least).mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def _batch(records: list[dict], payload: bool) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [field.split()[0] for field in _RECORD.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[c] if payload or c != "payload" else None for r in records], kinds.get(c, pa.string())) for c in names], names)


def read_archives(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Every record of the indexed archives, frame by frame; without ``payload`` that column is null."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = reader = None
        for batch in batches:
            for archive, frame in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    name, reader = archive, ArchiveReader(folder, archive)
                data, at, records = reader.frame(frame), 0, []
                while at < len(data):
                    record, at = parse_record(data, at)
                    records.append(record)
                yield _batch(records, payload)

    frames = index.select("archive", "frame").distinct()
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, frames.count() // 64)
    return frames.repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame").mapInArrow(read, _RECORD)


def fetch_records(wanted: DataFrame, folder: str) -> DataFrame:
    """The records of some rows of the index; each touched frame is unpacked once."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = number = reader = data = None
        for batch in batches:
            for archive, frame, offset in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    name, number, reader = archive, None, ArchiveReader(folder, archive)
                if frame != number:
                    number, data = frame, reader.frame(frame)
                yield _batch([parse_record(data, offset)[0]], True)

    places = wanted.select("archive", "frame", "offset")
    return places.repartition("archive", "frame").sortWithinPartitions("archive", "frame", "offset").mapInArrow(read, _RECORD)


def archived_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record."""
    folder = work_dir(spark, "web-archive")
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(index, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
