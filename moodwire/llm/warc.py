"""Write web pages to WARC archives and read them back, any part of a file by itself.

Every record is a gzip member of its own. A reading task gets a byte range of a file, looks for
the start of a member in it, and reads all records that start inside the range, the last of them
past its end. So one large archive is read by many tasks, and each record by exactly one.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from moodwire.llm.shared import store_path
from moodwire.llm.tables import broadcast_small, saved

MIN_SHARED_BYTES = 100
"""Equal payloads of at least this size are stored once."""
SPLIT_BYTES = 64 << 20
READ_BYTES = 128 << 10
HEAD_BYTES = 4096
"""Enough of a member to see whether it starts with a WARC header."""
FLUSH_BYTES = 16 << 20
MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()})


def _record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    def name(page: int | None) -> str:
        return f"<urn:page:{'' if page is None else page}>"

    revisit, payload = refers_to is not None, html.encode("utf-8", "surrogatepass")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": name(refers_to) if revisit else None, "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html) to archives in `folder`, which all
    executors share. Returns the archives: path and size.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least 100 bytes, those
    with the smallest page_id are response records; the others become revisit records that refer to
    it. Without a page_id, a record is always a response. A task that runs again writes a new
    archive, and only finished ones are returned.
    """
    text = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(pages["page_id"], F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("size"))
    shared = rows.where((F.col("size") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    again = broadcast_small(saved(shared.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()))
    records = pages.select("page_id", "url", text.alias("html"), F.sha2(text, 256).alias("digest")).join(again, ["page_id", "digest"], "left")

    target = store_path(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size = f"{target}/{uuid.uuid4().hex}.warc.gz", 0
        store, local = fs.FileSystem.from_uri(path)
        store.create_dir(local.rpartition("/")[0])
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(local, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    size += out.write(_record(**row, date=date))
        yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return saved(records.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "path string, size long"))


class Forward:
    """Reads a file from `at` onwards, each byte once. `data` is what was read and not yet used."""

    def __init__(self, source: BinaryIO, at: int):
        self.source, self.at, self.data = source, at, b""
        source.seek(at)

    def more(self) -> bool:
        """Read a further part; False at the end of the file."""
        part = self.source.read(READ_BYTES)
        self.data += part
        return bool(part)

    def skip(self, size: int) -> None:
        self.at, self.data = self.at + size, self.data[size:]

    def find_record(self, end: int) -> bool:
        """Go to the next position below `end` where a member with a WARC header starts; False if there is none."""
        while self.at < end:
            found = self.data.find(MAGIC)
            self.skip(found if found >= 0 else max(0, len(self.data) - len(MAGIC) + 1))
            while len(self.data) < HEAD_BYTES and self.more():
                pass
            if len(self.data) < len(MAGIC) or self.at >= end:
                return False
            if self.data.startswith(MAGIC):
                try:
                    if zlib.decompressobj(31).decompress(self.data[:HEAD_BYTES], len(VERSION)) == VERSION:
                        return True
                except zlib.error:
                    pass
                self.skip(1)
        return False

    def member(self) -> bytes:
        """The content of the gzip member that starts here; goes on to the position after it."""
        unpacker, parts, start = zlib.decompressobj(31), [], self.at
        while not unpacker.eof:
            if not self.data and not self.more():
                raise EOFError(f"the record at {start} is cut short")
            parts.append(unpacker.decompress(self.data))
            self.skip(len(self.data) - len(unpacker.unused_data))
        return b"".join(parts)


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def read_records(path: str, start: int, end: int) -> Iterator[dict]:
    """The records of an archive that start in [start, end)."""
    store, local = fs.FileSystem.from_uri(path)
    with store.open_input_file(local) as source:
        archive = Forward(source, start)
        while archive.find_record(end):
            yield _parse(archive.member())


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of `archives` (path, size): page_id, url, record_type, refers_to, payload_bytes and
    payload_digest (SHA-256 in hex) of the full payload, and the payload, null for revisits."""
    step = F.lit(split_bytes).cast("long")
    splits = archives.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, step)).alias("start"))
    spread = splits.repartition(max(1, splits.count()), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                for record in read_records(split["path"], split["start"], min(split["start"] + split_bytes, split["size"])):
                    found.append(record)
                    size += len(record["payload"] or b"")
                    if size >= FLUSH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, RECORD)
                        found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, RECORD)

    return spread.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
