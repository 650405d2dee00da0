"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` plans one partition per archive, reads the
headers of a record first and touches its payload only if the record passes the pushed
filters and the requested schema has a ``payload``. Every record is a gzip member of its
own whose header states its compressed length, so that unwanted payloads are skipped
without being decompressed. Archives of other writers, with or without compression or such
lengths, can be read too.

Writing appends archives to a folder. Each write leaves one list of its archives; files of
failed or repeated tasks are on no list and are never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from trendrank.llm.rows import KEYS, keys
from trendrank.llm.storage import checkpoint, shared_folder

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
# Header fields of the columns that filters can be pushed down for.
FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
ARCHIVE_BYTES = 128 << 20
READ_BYTES = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, ...) and the path in it."""
    return fs.FileSystem.from_uri(path)


# --- writing ---------------------------------------------------------------------------


def record(row: dict) -> bytes:
    """One WARC record. A revisit has the HTTP headers of its payload, but not the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + payload
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Target-URI": row["target_uri"],
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest'] or digest(payload)}",
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": REVISIT if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in fields.items() if v is not None]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """``data`` as a gzip member with an ``SL`` field: its compressed and plain lengths."""
    deflate = zlib.compressobj(4, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(data) + deflate.flush()
    total = 10 + 2 + 12 + len(body) + 8
    extra = b"SL" + struct.pack("<HII", 8, total, len(data) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = opened(self.path)
        system.create_dir(folder, recursive=True)
        files: list[str] = []
        out, size = None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                data = member(record(row))
                out.write(data)
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = opened(self.path)
        system.create_dir(folder, recursive=True)
        files = sorted(f for m in messages if m for f in m.files)
        with system.open_output_stream(f"{folder}/_archives-{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps(files).encode())


# --- reading ---------------------------------------------------------------------------


class Window:
    """A file read front to back in large pieces, any of which can be skipped."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.at, self.data = file, file.size(), 0, b""

    def bytes_at(self, offset: int, n: int) -> bytes:
        if not self.at <= offset or offset + n > self.at + len(self.data):
            self.at, self.data = offset, self.file.read_at(min(max(n, READ_BYTES), self.size - offset), offset)
        return self.data[offset - self.at : offset - self.at + n]


def parse(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:]) if v}


class Plain:
    """A record of an uncompressed archive."""

    def __init__(self, window: Window, offset: int):
        self.window, self.offset, n = window, offset, 4096
        while b"\r\n\r\n" not in (data := window.bytes_at(offset, min(n, window.size - offset))):
            if n >= window.size - offset:
                raise ValueError(f"an archive ends within a record's headers at byte {offset}")
            n *= 2
        self.head, self.start = parse(data.partition(b"\r\n\r\n")[0]), offset + data.index(b"\r\n\r\n") + 4
        self.length = int(self.head["content-length"])
        self.next = self.start + self.length + 4

    def block(self) -> bytes:
        return self.window.bytes_at(self.start, self.length)


class Zipped:
    """A record that is a gzip member. Only its headers are decompressed at first."""

    def __init__(self, window: Window, offset: int):
        self.window, self.offset = window, offset
        self.unzip, self.fed, self.data = zlib.decompressobj(zlib.MAX_WBITS | 16), offset, b""
        while b"\r\n\r\n" not in self.data and self.more(4096):
            pass
        head, _, self.data = self.data.partition(b"\r\n\r\n")
        self.head = parse(head)
        first = window.bytes_at(offset, min(24, window.size - offset))
        self.known = struct.unpack_from("<I", first, 16)[0] if first[3] & 4 and first[12:16] == b"SL\x08\x00" else 0

    def more(self, most: int) -> bool:
        """Decompresses up to ``most`` further bytes; false at the end of the member."""
        if self.unzip.eof:
            return False
        feed = self.unzip.unconsumed_tail
        if not feed:
            feed = self.window.bytes_at(self.fed, min(65_536, self.window.size - self.fed))
            if not feed:
                raise ValueError(f"an archive ends within a record at byte {self.offset}")
            self.fed += len(feed)
        self.data += self.unzip.decompress(feed, most)
        return True

    def block(self) -> bytes:
        parts = [self.data]
        self.data = b""
        while self.more(1 << 24):
            parts.append(self.data)
            self.data = b""
        return b"".join(parts)[: int(self.head["content-length"])]

    @property
    def next(self) -> int:
        if self.known:
            return self.offset + self.known
        while self.more(1 << 24):
            self.data = b""
        return self.fed - len(self.unzip.unused_data)


def records(window: Window) -> Iterator[Plain | Zipped]:
    at = 0
    while at < window.size:
        start = window.bytes_at(at, min(2, window.size - at))
        if start in (b"\r\n", b"\n", b"\r"):
            at += len(start)
            continue
        one = Zipped(window, at) if start == b"\x1f\x8b" else Plain(window, at)
        yield one
        at = one.next


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes over comparisons of header columns with given values."""
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                values = f.value if isinstance(f, In) else [f.value]
                self.wanted.append((f.attribute[0], frozenset(values)))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        system, folder = opened(self.path)
        found = system.get_file_info(fs.FileSelector(folder, recursive=False))
        lists = [f.path for f in found if f.base_name.startswith("_archives-")]
        if lists:
            files = [f"{folder}/{name}" for path in lists for name in json.loads(system.open_input_file(path).read())]
        else:
            files = [f.path for f in found if f.is_file and re.search(r"\.warc(\.gz)?$", f.base_name)]
        return [InputPartition(f) for f in sorted(files)] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        system, _ = opened(self.path)
        with system.open_input_file(partition.value) as file:
            for one in records(Window(file)):
                row = {c: one.head.get(name) for c, name in FIELDS.items()}
                for c in ("record_id", "refers_to"):
                    row[c] = row[c] and row[c].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if all(row[c] in values for c, values in self.wanted):
                    if {"payload", "payload_bytes"} & set(self.columns):
                        self.add_payload(row, one)
                    yield tuple(row[c] for c in self.columns)

    def add_payload(self, row: dict, one: Plain | Zipped) -> None:
        """The payload and its full length. A revisit states the length and has no payload."""
        block = one.block()
        http, found, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        row["payload"], row["payload_bytes"] = payload, len(payload)
        if row["record_type"] == "revisit":
            row["payload"], row["payload_bytes"] = None, int(parse(http).get("content-length", 0))
        elif row["payload_digest"] and digest(payload) != row["payload_digest"]:
            raise ValueError(f"the payload of {row['record_id']} does not match its digest")


class WarcSource(DataSource):
    """Option ``path``: a folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can only be added: use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes ``format("warc")`` known to the session, filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# --- pages -----------------------------------------------------------------------------


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records for ``pages(page_id, url, html)``, equal payloads of at least ``least_bytes``
    bytes stored once: the smallest ``page_id`` is the response, others revisit it. A null
    html is an empty payload. Rows that share the smallest id are all responses; a null id
    comes last."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.select(
        *keys("page_id", "html"), "page_id", F.sha1(payload).alias("sha"), F.octet_length(payload).alias("bytes")
    )
    known = checkpoint(known.where(F.col("bytes") >= least_bytes))
    first = known.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Which rows revisit is found on narrow rows, so that a common payload never gathers.
    again = known.join(first, "sha").where("first is not null and (page_id is null or page_id > first)")
    again = again.groupBy(*KEYS).agg(F.min("first").alias("first"), F.first("sha").alias("sha"))
    rows = pages.select("page_id", "url", payload.alias("payload"), *keys("page_id", "html")).join(again, KEYS, "left")
    revisit = F.col("first").isNotNull()
    return rows.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.concat(F.lit("urn:page:"), "first")).alias("refers_to"),
        F.when(revisit, base32("sha")).alias("payload_digest"),  # else the writer has the payload
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def base32(hexadecimal: str):
    """A SHA-1 given in hexadecimal as upper-case base32: five bits of it at a time."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 2), 40, "0") for i in range(1, 41, 10)])
    letter = lambda i: F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), F.conv(F.substring(bits, i, 5), 2, 10).cast("int") + 1, F.lit(1))
    return F.concat(*[letter(i) for i in range(1, 161, 5)])


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all ``pages`` into archives in the shared folder and lists what these hold."""
    register(spark)
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    page_records(spark.read.parquet(f"{sf_dir}/pages.parquet")).write.format("warc").mode("append").save(folder)
    held = spark.read.format("warc").load(folder)
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return held.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
