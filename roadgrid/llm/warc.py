"""Web archives: pages written as WARC records, and a reader that splits archives at any byte."""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition

from roadgrid.llm.common import join_heavy, stored
from roadgrid.session import ship_package
from roadgrid.sources.result_sink import ResultDocumentWriter, StagedDocuments

FORMAT = "roadgrid_warc"
#: Bytes of an archive that one task reads.
SPLIT_BYTES = 64 << 20
#: Bytes after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30
#: Smaller payloads are stored each time they occur.
REVISIT_BYTES = 100

MAGIC = b"\x1f\x8b\x08"
PAGE_ID = "<urn:page:{}>"
_COLUMNS = "record_type string, record_id string, target_uri string, refers_to string, payload_bytes long, payload_digest string"


def _filesystem(path: str):
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


# Writing --------------------------------------------------------------------------------

def _record(date: str, page_id, url: str | None, payload: bytes, size: int, digest: str, refers_to, revisit: bool) -> bytes:
    """One record as a gzip member.  A revisit has the headers of the response, but no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": PAGE_ID.format("" if page_id is None else page_id), "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": PAGE_ID.format(refers_to)}
    headers |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + http + payload + b"\r\n\r\n") + packer.flush()


class ArchiveWriter(ResultDocumentWriter, DataSourceArrowWriter):
    """Each task writes archives of its own, which the commit publishes."""

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedDocuments:
        moves, out, date = [], None, self.date
        for batch in iterator:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    moves.append((f"{self.staging}/{name}", f"{self.target}/{name}"))
                    fs, path = _filesystem(moves[-1][0])
                    out = fs.open_output_stream(path, compression=None)
                out.write(_record(date, *row))
        if out:
            out.close()
        return StagedDocuments(moves)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write one record for every page to ``.warc.gz`` files in the new ``folder``, which is returned.

    Takes ``page_id, url, html`` and ignores other columns.  The payload is
    the html in UTF-8; null counts as empty.  Of pages with equal payloads of
    ``REVISIT_BYTES`` or more, the one with the smallest ``page_id`` is a
    response, others are revisits that refer to it and hold no payload.
    Rows that repeat this smallest id are responses too; a missing id comes
    last.  Line breaks in a url are written as percent codes.  An empty table
    gives an empty folder.

    Payloads are grouped by digest.  Only the few groups that are very large are
    broadcast, so that their pages stay where they are.
    """
    spark = pages.sparkSession
    ship_package(spark)
    spark.dataSource.register(ArchiveFormat)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    copies = sized.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("members")).where("members > 1 AND first_id IS NOT NULL")
    known = join_heavy(sized, stored(copies, "payload-copies"), "digest", "members", F.coalesce(F.col("page_id"), F.lit(0)))
    revisit = F.coalesce((F.col("first_id") < F.col("page_id")) | F.col("page_id").isNull(), F.lit(False)) & F.col("first_id").isNotNull()
    records = known.withColumn("revisit", revisit).select("page_id", "url", F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")).alias("payload"), "size", "digest", "first_id", "revisit")
    fs, path = _filesystem(folder)
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:12]}"
    fs.create_dir(_filesystem(staging)[1], recursive=True)
    records.write.format(FORMAT).mode("append").options(target_dir=folder, staging_dir=staging, date=date).save()
    return folder


# Reading --------------------------------------------------------------------------------

@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    stop: int


def _member(file, at: int, limit: int | None = None) -> tuple[bytes, int]:
    """The decoded gzip member that starts at ``at`` (its first ``limit`` bytes only), and where it ends."""
    file.seek(at)
    decoder, parts, size, read = zlib.decompressobj(31), [], 0, 0
    while not decoder.eof and (limit is None or size < limit):
        chunk = file.read(1 << 14)
        if not chunk:
            raise ValueError("the archive ends inside a record")
        read += len(chunk)
        parts.append(decoder.decompress(chunk) if limit is None else decoder.decompress(chunk, limit))
        size += len(parts[-1])
    return b"".join(parts), at + read - len(decoder.unused_data)


def _next_record(file, at: int, stop: int) -> int | None:
    """Where the first record from ``at`` on and before ``stop`` starts: gzip magic whose content starts like a record."""
    while at < stop:
        file.seek(at)
        chunk = file.read(min(1 << 20, stop - at + len(MAGIC) - 1))
        found = chunk.find(MAGIC)
        while found >= 0:
            try:
                if _member(file, at + found, 16)[0].startswith(b"WARC/1."):
                    return at + found
            except (ValueError, zlib.error):
                pass  # The three bytes occur inside compressed data too.
            found = chunk.find(MAGIC, found + 1)
        at += max(1, len(chunk) - len(MAGIC) + 1)
    return None


def _fields(record: bytes) -> tuple:
    """The columns of a decoded record."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])}
    block = block[: int(headers["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha256:")
    if kind == "revisit":
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        return kind, headers.get("warc-record-id"), headers.get("warc-target-uri"), headers.get("warc-refers-to"), int(sizes[0]) if sizes else None, digest or None, None
    return kind, headers.get("warc-record-id"), headers.get("warc-target-uri"), None, len(payload), hashlib.sha256(payload).hexdigest(), payload


class ArchiveReader(DataSourceReader):
    """Every task owns the records that start in its range of bytes, and reads the last one to its end."""

    def __init__(self, options: dict):
        self.path, self.split = options["path"], int(options["split_bytes"])
        self.payloads = options["payloads"] == "true"

    def partitions(self) -> list[ByteRange]:
        fs, path = _filesystem(self.path)
        prefix = self.path[: len(self.path) - len(path)] if "://" in self.path else ""
        files = [f for f in fs.get_file_info(pafs.FileSelector(path)) if f.base_name.endswith(".warc.gz")]
        ranges = [ByteRange(prefix + f.path, at, min(at + self.split, f.size)) for f in files for at in range(0, f.size, self.split)]
        return ranges or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        fs, path = _filesystem(partition.path)
        with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
            rows, held, at = [], 0, _next_record(file, partition.start, partition.stop)
            while at is not None and at < partition.stop:
                try:
                    record, after = _member(file, at)
                    rows.append(_fields(record))
                    held += len(record)
                    at = after
                except (ValueError, KeyError, zlib.error):
                    rows.append(("damaged",) + (None,) * 6)
                    at = _next_record(file, at + 1, partition.stop)
                if held > 16 << 20:
                    yield self._batch(rows)
                    rows, held = [], 0
            yield self._batch(rows)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        names = ["record_type", "record_id", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        columns = list(zip(*rows)) or [()] * 7
        shown = 7 if self.payloads else 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)][:shown], names[:shown])


class ArchiveFormat(DataSource):
    """``FORMAT`` for ``write_archives`` and ``read_archives``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return _COLUMNS + (", payload binary" if self.options["payloads"] == "true" else "")

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        writer = ArchiveWriter(dict(self.options))
        writer.date = self.options["date"]
        return writer


def read_archives(spark: SparkSession, folder: str, payloads: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row for each record of the ``.warc.gz`` files in ``folder``.

    Returns ``record_type, record_id, target_uri, refers_to, payload_bytes,
    payload_digest`` (SHA-256 in hex) and, unless ``payloads`` is off, the
    ``payload``.  Size and digest of a response are those of the payload that
    was read; a revisit has no payload and tells those of the response it
    refers to.

    Archives must have one gzip member for each record, as is usual.  Any task
    can start anywhere: it looks for the bytes that start a member, and
    checks that a record's header follows.  What doesn't decode is one row of
    type ``damaged``, and reading goes on at the next record.
    """
    ship_package(spark)
    spark.dataSource.register(ArchiveFormat)
    return spark.read.format(FORMAT).options(split_bytes=split_bytes, payloads="true" if payloads else "false").load(folder)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to archives in ``folder`` and list what these hold: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    records = read_archives(pages.sparkSession, write_archives(pages, folder), payloads=False)
    number = lambda column: F.nullif(F.regexp_extract(column, "^<urn:page:(-?[0-9]*)>$", 1), F.lit("")).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
