"""Web archives (WARC 1.1) as a Spark data source, for reading and writing.

Reading plans a partition for each stretch of a file. Equality filters on header
columns are pushed down: a record's headers are parsed first, and the payload of
a record that is not wanted is skipped without being unpacked. Records are gzip
members with their packed length in front, so a reader can skip them. Writing lists
the finished files in a manifest, so what failed attempts leave behind is never read.

The filters need spark.sql.python.filterPushdown.enabled, which `read_warc` sets.
Paths may be local or of any file system that Arrow opens (s3://, hdfs://, gs://).
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

SPLIT_BYTES = 64 << 20  # a reader's partition, about
MANIFEST = "_files.json"
SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
HEADERS = {
    "warc-record-id": "record_id", "warc-type": "record_type", "warc-target-uri": "target_uri",
    "warc-payload-digest": "payload_digest", "warc-refers-to": "refers_to",
}


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if ":/" in path else (pafs.LocalFileSystem(), path)


def one_line(text: str) -> str:
    """A header's value: line ends would begin a new header."""
    return text.replace("\r", "%0D").replace("\n", "%0A")


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP headers but not the payload, which `refers_to` holds."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {one_line(uri)}", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


#: A gzip header with the extra field `sl`: the member's length, packed and unpacked.
MEMBER = struct.Struct("<4sIHH2sHII")
MAGIC = b"\x1f\x8b\x08\x04"


def pack_member(data: bytes) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = deflate.compress(data) + deflate.flush()
    size = len(data) & 0xFFFFFFFF
    head = MEMBER.pack(MAGIC, 0, 0xFF00, 12, b"sl", 8, MEMBER.size + len(packed) + 8 & 0xFFFFFFFF, size)
    return head + packed + struct.pack("<II", zlib.crc32(data), size)


def read_headers(file: io.BufferedReader) -> dict[str, str] | None:
    """The headers up to the next empty line, names in lower case; None at the file's end."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    found = {"": line.decode("utf-8", "replace").strip()}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


@dataclass
class Written(WriterCommitMessage):
    """Files of a task with the byte positions where partitions may begin, the file's size last."""

    files: dict[str, list[int]] = field(default_factory=dict)


class WarcWriter(DataSourceArrowWriter):
    """Writes `record_id`, `target_uri`, `payload` (binary) and `refers_to` (null: a response)."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, folder = open_folder(self.path)
        name, at, splits = f"part-{uuid.uuid4().hex}.warc.gz", 0, [0]
        date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/{name}", compression=None, buffer_size=1 << 20) as out:
            for batch in iterator:
                columns = [batch.column(c).to_pylist() for c in ("record_id", "target_uri", "payload", "refers_to")]
                for record_id, uri, payload, refers_to in zip(*columns, strict=True):
                    if at - splits[-1] >= SPLIT_BYTES:
                        splits.append(at)
                    at += out.write(pack_member(record(record_id or f"urn:uuid:{uuid.uuid4()}", uri or "", payload or b"", refers_to, date)))
        return Written({name: [*splits, at]} if at else {})

    def commit(self, messages: list[Written | None]) -> None:
        fs, folder = open_folder(self.path)
        fs.create_dir(folder, recursive=True)
        files = {name: splits for m in messages if m for name, splits in m.files.items()}
        with fs.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: without a manifest no file counts."""


@dataclass
class Stretch(InputPartition):
    file: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            if isinstance(one, EqualTo | In) and one.attribute[0] in HEADERS.values():
                self.wanted.append((one.attribute[0], tuple(one.value) if isinstance(one, In) else (one.value,)))
            else:
                yield one

    def partitions(self) -> list[Stretch]:
        fs, folder = open_folder(self.path)
        if fs.get_file_info(f"{folder}/{MANIFEST}").type == pafs.FileType.NotFound:  # another program's archives
            found = fs.get_file_info(pafs.FileSelector(folder))
            files = {f.base_name: [0, f.size] for f in found if f.base_name.endswith((".warc", ".warc.gz"))}
        else:
            with fs.open_input_stream(f"{folder}/{MANIFEST}") as file:
                files = json.loads(file.read())
        return [Stretch(name, a, b) for name, at in files.items() for a, b in zip(at, at[1:], strict=False)] or [Stretch("", 0, 0)]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types, strict=True)))
        rows, size = [], 0
        for row in self._records(partition) if partition.end else ():
            rows.append(row)
            size += len(row["payload"] or b"")
            if len(rows) >= 10_000 or size >= 16 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, partition: Stretch) -> Iterator[dict]:
        fs, folder = open_folder(self.path)
        with fs.open_input_file(f"{folder}/{partition.file}") as raw:
            file, at = io.BufferedReader(raw, 1 << 16), partition.start
            first = MEMBER.unpack(file.read(MEMBER.size).ljust(MEMBER.size))
            if first[0] == MAGIC and first[4] == b"sl":
                while at < partition.end:
                    file.seek(at)
                    size = MEMBER.unpack(file.read(MEMBER.size))[6]
                    start = zlib.decompressobj(-zlib.MAX_WBITS).decompress(file.read(min(size - MEMBER.size, 1 << 10)))
                    row = self._record(io.BytesIO(start), False) if start.count(b"\r\n\r\n") > 1 else None
                    if row is None or row and self.with_payload:  # long headers, or a payload is wanted
                        file.seek(at + MEMBER.size)
                        row = self._record(io.BytesIO(zlib.decompressobj(-zlib.MAX_WBITS).decompress(file.read(size - MEMBER.size))), self.with_payload)
                    if row:
                        yield row
                    at += size
                return
            file.seek(at)
            if partition.file.endswith(".gz"):  # another program's: its records can't be skipped
                file = io.BufferedReader(gzip.GzipFile(fileobj=file))
            while (file.tell() < partition.end or partition.file.endswith(".gz")) and (row := self._record(file, self.with_payload)) is not None:
                if row:
                    yield row

    def _record(self, file: io.BufferedIOBase, with_payload: bool) -> dict | None:
        """The next record; empty if it is not wanted, None at the file's end."""
        headers = read_headers(file)
        if headers is None:
            return None
        end = file.tell() + int(headers["content-length"])
        row = {column: headers.get(name) for name, column in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        wanted = all(row[name] in values for name, values in self.wanted)
        if wanted:
            http = read_headers(file) if headers.get("content-type", "").startswith("application/http") else {}
            row["payload_bytes"] = int(http.get("content-length", end - file.tell()))
            row["payload"] = file.read(end - file.tell()) if with_payload and row["record_type"] != "revisit" else None
        file.seek(end)
        return row if wanted else {}


class WarcSource(DataSource):
    """`spark.read.format("warc")` and `df.write.format("warc")`; option `payload` = false leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], str(self.options.get("payload", "true")).lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) into a new folder.

    Of records with equal payloads of at least `least_bytes` bytes, the one with
    the largest `page_id` is a response and the others are revisits that refer to
    it. A null html is an empty payload. A row with a null id becomes a response
    if no other row has its payload and an id.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    rows = pages.select("page_id", F.col("url").alias("target_uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    last = (
        rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    def urn(column: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))

    refers_to = F.when(F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last")), urn("last"))
    rows.join(last, "digest", "left").select(
        urn("page_id").alias("record_id"), "target_uri", "payload", refers_to.alias("refers_to")
    ).write.format("warc").mode("append").save(folder)


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of a folder. `payload_bytes` is the full payload's length, for revisits too."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def digest_of(payload: Column) -> Column:
    """SHA-1 of the bytes in base 32, as in `payload_digest`: 5 hexadecimal digits are 4 of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
