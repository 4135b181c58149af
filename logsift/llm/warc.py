"""Web archives (WARC 1.1): write pages as records, and read archives record by record."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import shared_folder, stored

_READ_BYTES = 1 << 16
_ID = "urn:record:"


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record_bytes(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, level: int) -> bytes:
    """One record as a gzip member of its own.

    A revisit leaves out the payload but keeps its HTTP header, which gives the
    full length, and its digest. Without a ``record_id`` the record gets a random one.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{uuid.uuid4().urn}>" if record_id is None else f"<{_ID}{record_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%")),
        ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Payload-Digest", "sha1:" + _digest(hashlib.sha1(payload).digest())),
        ("WARC-Block-Digest", "sha1:" + _digest(hashlib.sha1(block).digest())),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[1:1] = [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{_ID}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


class _Member:
    """The bytes of one gzip member after another, decompressed as they are asked for."""

    def __init__(self, file: BinaryIO):
        self.file, self.raw, self.data, self.unpacker = file, b"", b"", None

    def open(self) -> bool:
        """Start the next member; false at the end of the file."""
        self.raw = self.raw or self.file.read(_READ_BYTES)
        self.data, self.unpacker = b"", zlib.decompressobj(wbits=31)
        return bool(self.raw)

    def more(self) -> bool:
        """Decompress a little more; false at the end of the member."""
        if self.unpacker.eof:
            return False
        raw = self.unpacker.unconsumed_tail or self.raw or self.file.read(_READ_BYTES)
        if not raw:
            raise ValueError("the archive ends within a record")
        self.data += self.unpacker.decompress(raw, _READ_BYTES)
        self.raw = self.unpacker.unused_data
        return True

    def ended(self) -> bool:
        """Whether nothing is left of the member."""
        while not self.data and self.more():
            pass
        return not self.data

    def until(self, mark: bytes) -> bytes:
        while mark not in self.data:
            if not self.more():
                raise ValueError("a record ends within its header")
        head, _, self.data = self.data.partition(mark)
        return head

    def take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.data and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.data = self.data[:size], self.data[size:]
            size -= len(part)
            yield part


def read_records(file: BinaryIO, keep_payload: bool = False) -> Iterator[dict]:
    """Read one archive in sequence, checking lengths and digests; raises ValueError where they are wrong."""
    member = _Member(file)
    while member.open():
        version, *lines = member.until(b"\r\n\r\n").decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        left = int(fields["content-length"])
        whole, payload, kept = hashlib.sha1(), hashlib.sha1(), []
        http = member.until(b"\r\n\r\n") + b"\r\n\r\n"
        whole.update(http)
        length = 0
        for part in member.take(left - len(http)):
            whole.update(part)
            payload.update(part)
            length += len(part)
            if keep_payload:
                kept.append(part)
        if b"".join(member.take(4)) != b"\r\n\r\n" or not member.ended():
            raise ValueError("a record does not end where its Content-Length says")
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if fields["warc-block-digest"] != "sha1:" + _digest(whole.digest()) or not revisit and digest != _digest(payload.digest()):
            raise ValueError(f"wrong digest in record {fields['warc-record-id']}")
        if revisit:
            length = int(next(line for line in http.decode().split("\r\n") if line.lower().startswith("content-length:")).partition(":")[2])
        ids = {name: fields.get(name, "").strip("<>") for name in ("warc-record-id", "warc-refers-to")}
        number = {name: int(value.removeprefix(_ID)) for name, value in ids.items() if value.startswith(_ID)}
        yield {
            "record_id": number.get("warc-record-id"),
            "payload_bytes": length,
            "payload_digest": digest,
            "record_type": fields["warc-type"],
            "refers_to": number.get("warc-refers-to"),
            "payload": b"".join(kept) if keep_payload and not revisit else None,
        }


def with_first_ids(rows: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``rows`` with ``first``, the smallest ``page_id`` of their ``sha1``; null for payloads under ``min_revisit_bytes``."""
    first = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"))
    # Written before the join, which can then spread the rows of a frequent payload over tasks.
    return rows.join(stored(first, "first-pages"), "sha1", "left")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    level: int = 6,
) -> DataFrame:
    """Write a record per page into gzipped archives under ``folder``; return their ``path`` and number of ``records``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the
    smallest id is stored whole, and the others refer to it. A null html counts as an
    empty payload. Rows that repeat the smallest id are each stored whole,
    and so are rows without an id, which are read back without one. A task that is run again
    writes new files, and only those it returns count. ``folder`` must be
    reachable from every executor through a file system that pyarrow knows.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    rows = with_first_ids(rows, min_revisit_bytes).select("page_id", "url", "payload", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, path, records = None, "", 0

        def done() -> pa.RecordBatch:
            file.close()
            return pa.record_batch([pa.array([path]), pa.array([records], pa.int64())], names=["path", "records"])

        for batch in batches:
            for row in zip(*batch.columns):
                if file is None:
                    path, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    system, local = _file_system(path)
                    system.create_dir(local.rpartition("/")[0])
                    file = system.open_output_stream(local, compression=None)
                file.write(record_bytes(*(value.as_py() for value in row), level))
                records += 1
                if file.tell() >= max_file_bytes:
                    yield done()
                    file = None
        if file is not None:
            yield done()

    return stored(rows.mapInArrow(run, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Every record of the archives listed in the column ``path``, one task for each archive.

    ``payload`` is null unless asked for, and for revisits always.
    """
    columns = {"record_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    schema = pa.schema(list(columns.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, local = _file_system(path)
                with system.open_input_stream(local, compression=None) as file:
                    held, size = [], 0
                    for record in read_records(file, keep_payload):
                        held.append(record)
                        size += len(record["payload"] or b"")
                        if len(held) == 5000 or size > 1 << 25:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(
        run, "record_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write all pages to new archives in the shared folder and list the records read back from them."""
    records = read_archives(write_archives(pages, shared_folder(spark, "archives")))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
