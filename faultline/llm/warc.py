"""Web archives in WARC format with Zstandard compression.

An archive starts with a skippable frame that holds its compression dictionary, followed by one frame
per record. A payload that occurs in several pages is stored once; the other records revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_DATE = "1970-01-01T00:00:00Z"
DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 2 << 20
READ_BYTES = 1 << 20
BROADCAST_ROWS = 1_000_000

RECORDS = "path string, record_type string, page_id long, url string, payload_bytes long, payload_digest string, refers_to long, payload binary, error string"


def page_urn(page_id: int | None) -> str:
    """Record id of a page."""
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    """One WARC record; with `refers_to` it is a revisit, which keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": CAPTURE_DATE,
        "WARC-Target-URI": "".join(url.split()) if url else page_urn(page_id)[1:-1],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        **({"WARC-Refers-To": page_urn(refers_to), "WARC-Profile": REVISIT_PROFILE} if refers_to is not None else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines.decode().split("\r\n"))}


def parse(data: bytes) -> dict:
    """The fields of a decompressed record; raises ValueError where headers, lengths or digest don't fit."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = _fields(lines)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"header lacks {', '.join(sorted(missing))}")
    if len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("block length differs from Content-Length")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    length = int(_fields(http.partition(b"\r\n")[2]).get("content-length", -1))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError("payload differs from its length or digest")
    number = lambda urn: int(text) if (text := urn.strip("<>").rpartition(":")[2]) else None
    return {
        "record_type": fields["warc-type"],
        "page_id": number(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": length,
        "payload_digest": digest,
        "refers_to": number(fields["warc-refers-to"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None if they are too few to gain from one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records) if len(records) >= 16 else None
    except zstandard.ZstdError:
        return None


class _Archive:
    """One archive being written. The first records wait until there are enough to make its dictionary."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        self.file, self.waiting, self.size, self.count, self.compressor = system.open_output_stream(path), [], 0, 0, None

    def add(self, data: bytes) -> None:
        self.count += 1
        self.size += len(data)
        if self.compressor:
            self.file.write(self.compressor.compress(data))
        else:
            self.waiting.append(data)
            if self.size >= SAMPLE_BYTES:
                self.start()

    def start(self) -> None:
        dictionary = _dictionary(self.waiting)
        if dictionary:
            content = dictionary.as_bytes()
            self.file.write(DICTIONARY_MAGIC.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        for data in self.waiting:
            self.file.write(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> tuple[str, int]:
        if not self.compressor:
            self.start()
        self.file.close()
        return self.path, self.count


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 256 << 20) -> DataFrame:
    """Writes a record for every row of `pages` (page_id, url, html) and returns the archives: path, n_records.

    Null html is an empty payload. Of the rows with equal payloads, those of the smallest page_id become
    responses and the rest revisits of it; a row without page_id is a response. Archives hold about
    `archive_bytes` before compression. `folder` is a URI that driver and executors share. A task that is
    run again writes new files, and only the files named in the result count. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    digests = pages.where("page_id IS NOT NULL").select("page_id", "sha1")
    firsts = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("most")).where("refers_to < most").drop("most")
    revisits = digests.distinct().join(firsts, "sha1").where("page_id <> refers_to").persist()
    if revisits.count() <= BROADCAST_ROWS:
        revisits = F.broadcast(revisits)
    rows = pages.join(revisits, ["page_id", "sha1"], "left").select("page_id", "url", "payload", "sha1", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                archive = archive or _Archive(folder)
                archive.add(record(*row))
                if archive.size >= archive_bytes:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pa.record_batch([pa.array([path for path, _ in done], pa.string()), pa.array([count for _, count in done], pa.int64())], names=["path", "n_records"])

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    return rows.mapInArrow(write, "path string, n_records long")


def frames(path: str) -> Iterator[bytes]:
    """The decompressed records of an archive, one frame at a time."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_stream(name) as file:
        data, dictionary = file.read(8), None
        if data[:4] == DICTIONARY_MAGIC.to_bytes(4, "little"):
            content = file.read(int.from_bytes(data[4:8], "little"))
            if content[:4] == ZSTD_MAGIC:
                content = zstandard.ZstdDecompressor().decompress(content)
            dictionary, data = zstandard.ZstdCompressionDict(content), b""
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        frame, out = decompressor.decompressobj(), []
        while data or (data := file.read(READ_BYTES)):
            out.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield b"".join(out)
                data, frame, out = frame.unused_data, decompressor.decompressobj(), []
        if any(out):
            raise ValueError("the archive ends inside a frame")


def read_archives(spark: SparkSession, archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of `archives` (path), with the columns of RECORDS.

    A record that isn't valid has null fields and says why in `error`; damage to the compression ends its
    archive with such a row. Without `payloads` that column is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in (field.split() for field in RECORDS.split(", "))])
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, size, records = [], 0, frames(path)
            while True:
                try:
                    data = next(records)
                    row = parse(data)
                except StopIteration:
                    break
                except (ValueError, OSError, zstandard.ZstdError) as error:
                    row, data = {"error": str(error)[:500] or type(error).__name__}, b""
                if not payloads:
                    row.pop("payload", None)
                rows.append(row | {"path": path})
                size += len(data) * payloads + 500
                if size >= 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, min(archives.count(), spark.sparkContext.defaultParallelism * 64))
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, RECORDS)
