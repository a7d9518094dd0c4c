"""OSM PBF extracts as a Spark data source, split by file blocks.

A PBF file is a sequence of frames: a 4-byte big-endian length, a
``BlobHeader`` message and a ``Blob`` (raw or zlib-compressed) holding an
``OSMHeader`` or an ``OSMData`` primitive block.  The driver lists files only
and cuts them into ranges of bytes.  Each task looks for the first frame in
its range, reads the blocks that start there, inflates
them and decodes the protobuf messages - packed fields with vectorized
varint decoding - into Arrow batches with the decoded-extract schema.

Usage::

    register(spark)
    entities = spark.read.format("osm_pbf").load("/data/extracts/")

Coordinates are ``1e-9 * (offset + granularity * value)`` degrees;
timestamps ``date_granularity`` milliseconds.  Dense and plain nodes, ways
and relations are decoded; changesets are skipped.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "osm_pbf"
SCHEMA = (
    "id BIGINT, kind STRING, location STRUCT<longitude: DOUBLE, latitude: DOUBLE>, tags MAP<STRING, STRING>, "
    "refs ARRAY<BIGINT>, ref_types ARRAY<STRING>, ref_roles ARRAY<STRING>, version INT, changeset BIGINT, "
    "uid BIGINT, user_name STRING, edited_at TIMESTAMP"
)
MEMBER_TYPES = ("node", "way", "relation")
#: Bytes of a file that one task reads; blocks have a few hundred kilobytes.
SPLIT_BYTES = 8 << 20
#: How the header of a data block starts, after its length.
DATA_BLOCK = b"\x0a\x07OSMData"

ARROW_SCHEMA = pa.schema([
    ("id", pa.int64()), ("kind", pa.string()),
    ("location", pa.struct([("longitude", pa.float64()), ("latitude", pa.float64())])),
    ("tags", pa.map_(pa.string(), pa.string())), ("refs", pa.list_(pa.int64())),
    ("ref_types", pa.list_(pa.string())), ("ref_roles", pa.list_(pa.string())),
    ("version", pa.int32()), ("changeset", pa.int64()), ("uid", pa.int64()),
    ("user_name", pa.string()), ("edited_at", pa.timestamp("us", tz="UTC")),
])


# Protobuf wire format -----------------------------------------------------------------

def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def fields(buf: bytes) -> Iterator[tuple[int, int, object]]:
    """``(field number, wire type, value)`` of a message; length-delimited values as bytes."""
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _varint(buf, pos)
        num, wt = key >> 3, key & 7
        if wt == 0:
            val, pos = _varint(buf, pos)
        elif wt == 2:
            n, pos = _varint(buf, pos)
            val = buf[pos:pos + n]
            pos += n
        elif wt == 1:
            val = buf[pos:pos + 8]
            pos += 8
        elif wt == 5:
            val = buf[pos:pos + 4]
            pos += 4
        else:
            raise ValueError(f"unsupported wire type {wt}")
        yield num, wt, val


def packed_varints(buf: bytes) -> np.ndarray:
    """All varints of a packed field, decoded at once (as uint64)."""
    if not buf:
        return np.empty(0, np.uint64)
    b = np.frombuffer(buf, np.uint8)
    ends = np.nonzero(b < 0x80)[0]
    starts = np.r_[0, ends[:-1] + 1]
    owner = np.repeat(np.arange(len(ends)), ends - starts + 1)
    shift = (np.arange(len(b)) - starts[owner]) * 7
    vals = (b & 0x7F).astype(np.uint64) << shift.astype(np.uint64)
    return np.add.reduceat(vals, starts)


def zigzag(u: np.ndarray) -> np.ndarray:
    u = u.astype(np.uint64)
    return ((u >> np.uint64(1)).astype(np.int64)) ^ -((u & np.uint64(1)).astype(np.int64))


def _zz(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


# Blocks -------------------------------------------------------------------------------

def _frame(header: bytes) -> tuple[str, int]:
    """Type and size of the blob that follows a frame header."""
    found = {num: val for num, _, val in fields(header)}
    return bytes(found[1]).decode(), found[3]


def _header_at(f, pos: int) -> tuple[str, int, int]:
    """Type of the frame at ``pos``, and where its blob starts and ends; raises one of ``DAMAGE`` if there is none."""
    f.seek(pos)
    (length,) = struct.unpack(">I", f.read(4))
    if length > 1 << 16:
        raise ValueError("no frame starts here")
    kind, size = _frame(f.read(length))
    return kind, pos + 4 + length, pos + 4 + length + size


def first_frame(f, start: int, stop: int, size: int) -> int | None:
    """Where the first frame of a data block from ``start`` on and before ``stop`` starts.

    A place counts if another frame, or the file's end, follows its blob.
    """
    if start == 0:
        return 0
    while start < stop:
        f.seek(start)
        # The mark lies four bytes into a frame.
        chunk = f.read(min(1 << 20, stop - start) + 3 + len(DATA_BLOCK))
        at = chunk.find(DATA_BLOCK, 4)
        while at >= 0:
            try:
                end = _header_at(f, start + at - 4)[2]
                if end == size or _header_at(f, end)[0]:
                    return start + at - 4
            except DAMAGE:
                pass
            at = chunk.find(DATA_BLOCK, at + 1)
        start += 1 << 20
    return None


def _blob_data(blob: bytes) -> bytes:
    for num, _, val in fields(blob):
        if num == 1:
            return bytes(val)
        if num == 3:
            return zlib.decompress(val)
    raise ValueError("unsupported blob compression")


class _Lists:
    """A packed field of many messages: all its values, decoded at once, and where those of each message start."""

    def __init__(self, fields: list[bytes], deltas: bool = False):
        joined = b"".join(fields)
        self.values = packed_varints(joined).astype(np.int64)
        ends = np.cumsum(np.r_[0, [len(f) for f in fields]]).astype(np.int64)
        self.offsets = np.r_[0, np.cumsum(np.frombuffer(joined, np.uint8) < 0x80)][ends]
        if deltas:
            total = np.r_[0, np.cumsum(zigzag(self.values.view(np.uint64)))]
            self.values = total[1:] - np.repeat(total[self.offsets[:-1]], np.diff(self.offsets))

    def arrow(self, names: pa.Array | None = None) -> pa.ListArray:
        """One list for each message, of the values or of what they number in ``names``."""
        values = pa.array(self.values)
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values if names is None else names.take(values))


def _tags(keys: _Lists, values: _Lists, strings: pa.Array) -> pa.MapArray:
    if not np.array_equal(keys.offsets, values.offsets):
        raise ValueError("tags have keys without values")
    return pa.MapArray.from_arrays(pa.array(keys.offsets, pa.int32()), strings.take(pa.array(keys.values)), strings.take(pa.array(values.values)))


def _batch(rows: int, kind: str, **columns: pa.Array) -> pa.RecordBatch:
    """Entities of one kind; columns that aren't given are null."""
    columns["kind"] = pa.array([kind]).take(pa.array(np.zeros(rows, np.int64)))
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in ARROW_SCHEMA], schema=ARROW_SCHEMA)


def _places(lon: np.ndarray, lat: np.ndarray, missing: np.ndarray | None = None) -> pa.StructArray:
    """Locations from coordinates in units of 1e-9 degrees."""
    # Divided, so that they equal the decimal text of the same place.
    return pa.StructArray.from_arrays([pa.array(lon / 1e9), pa.array(lat / 1e9)], ["longitude", "latitude"], mask=None if missing is None else pa.array(missing))


def decode_block(data: bytes) -> list[pa.RecordBatch]:
    """The entities of one ``PrimitiveBlock``, each kind of a group in a batch of its own."""
    names: list[str] = []
    groups = []
    gran, lat_off, lon_off, date_gran = 100, 0, 0, 1000
    for num, _, val in fields(data):
        if num == 1:
            names = [s.decode("utf-8") for n, _, s in fields(val) if n == 1]
        elif num == 2:
            groups.append(val)
        elif num == 17:
            gran = val
        elif num == 18:
            date_gran = val
        elif num == 19:
            lat_off = _signed64(val)
        elif num == 20:
            lon_off = _signed64(val)
    strings = pa.array(names, pa.string())
    batches, single = [], {1: [], 3: [], 4: []}
    for g in groups:
        for num, _, val in fields(g):
            if num == 2:
                batches.append(_dense(val, strings, gran, lat_off, lon_off, date_gran))
            elif num in single:
                single[num].append({n: v for n, _, v in fields(val)})
    for num, messages in single.items():
        if messages:
            batches.append(_entities(num, messages, strings, gran, lat_off, lon_off, date_gran))
    return batches


def _entities(num: int, messages: list[dict], strings: pa.Array, gran, lat_off, lon_off, date_gran) -> pa.RecordBatch:
    """Plain nodes (1), ways (3) or relations (4), each given as its fields by number."""

    def lists(field: int, deltas: bool = False) -> _Lists:
        return _Lists([m.get(field, b"") for m in messages], deltas)

    infos = [{n: v for n, _, v in fields(m.get(4, b""))} for m in messages]

    def info(field: int, scale: int = 1) -> pa.Array:
        return pa.array([None if field not in i else _signed64(i[field]) * scale for i in infos], pa.int64())

    columns = {
        "tags": _tags(lists(2), lists(3), strings), "version": info(1), "edited_at": info(2, date_gran * 1000),
        "changeset": info(3), "uid": info(4), "user_name": strings.take(info(5)),
    }
    if num == 1:
        missing = np.array([8 not in m or 9 not in m for m in messages])
        lat, lon = (np.array([off + gran * _zz(m.get(n, 0)) for m in messages], np.float64) for n, off in ((8, lat_off), (9, lon_off)))
        return _batch(len(messages), "node", id=pa.array([_zz(m.get(1, 0)) for m in messages], pa.int64()), location=_places(lon, lat, missing), **columns)
    columns["id"] = pa.array([_signed64(m.get(1, 0)) for m in messages], pa.int64())
    if num == 3:
        return _batch(len(messages), "way", refs=lists(8, deltas=True).arrow(), **columns)
    return _batch(len(messages), "relation", refs=lists(9, deltas=True).arrow(), ref_types=lists(10).arrow(pa.array(MEMBER_TYPES)), ref_roles=lists(8).arrow(strings), **columns)


def _tag_ends(kv: np.ndarray, rows: int) -> np.ndarray:
    """Where the tags of each dense node end in ``k v k v ... 0``; a node's last tag is followed by one 0."""
    if not len(kv):
        return np.zeros(rows, np.int64)
    ends = np.nonzero(kv == 0)[0]
    if len(ends) == rows and not (np.diff(ends, prepend=-1) % 2 == 0).any():
        return ends
    # Some values are number 0 too, so only every other place can be an end.
    found, k = [], 0
    for _ in range(rows):
        while k < len(kv) and kv[k] != 0:
            k += 2
        found.append(k)
        k += 1
    return np.array(found, np.int64)


def _dense(buf: bytes, strings: pa.Array, gran, lat_off, lon_off, date_gran) -> pa.RecordBatch:
    parts = {num: val for num, _, val in fields(buf)}
    ids, lats, lons = (np.cumsum(zigzag(packed_varints(parts.get(n, b"")))) for n in (1, 8, 9))
    rows = len(ids)
    kv = packed_varints(parts.get(10, b"")).astype(np.int64)
    ends = _tag_ends(kv, rows)
    starts = np.r_[0, ends[:-1] + 1] if len(kv) else ends
    offsets = np.r_[0, np.cumsum((ends - starts) // 2)]
    at = np.repeat(starts - 2 * offsets[:-1], np.diff(offsets)) + 2 * np.arange(offsets[-1])
    columns = {"tags": pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), strings.take(pa.array(kv[at])), strings.take(pa.array(kv[at + 1])))}
    for num, _, val in fields(parts.get(5, b"")):
        raw = packed_varints(val)
        if num == 1:
            columns["version"] = pa.array(raw.astype(np.int64)[:rows])
        elif num in (2, 3, 4, 5):
            values = np.cumsum(zigzag(raw))[:rows]
            name = ("edited_at", "changeset", "uid", "user_name")[num - 2]
            columns[name] = strings.take(pa.array(values)) if num == 5 else pa.array(values * date_gran * 1000 if num == 2 else values)
    return _batch(rows, "node", id=pa.array(ids), location=_places(lon_off + gran * lons.astype(np.float64), lat_off + gran * lats.astype(np.float64)), **columns)


# Whole files --------------------------------------------------------------------------

#: What the bytes of a damaged file can raise.
DAMAGE = (ValueError, IndexError, KeyError, TypeError, struct.error, zlib.error, OverflowError, pa.ArrowException)


def file_blobs(content: bytes) -> Iterator[bytes]:
    """The blobs of a file's data blocks, still compressed; a file that is cut short raises one of ``DAMAGE``."""
    f = io.BytesIO(content)
    pos = 0
    while pos < len(content):
        kind, start, pos = _header_at(f, pos)
        if pos > len(content):
            raise ValueError("the file ends inside a block")
        if kind == "OSMData":
            yield content[start:pos]
    if not pos:
        raise ValueError("the file is empty")


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of a file, and one without a blob that tells the file's state."""
    for batch in batches:
        for file_id, content in zip(batch.column(0), batch.column(1)):
            rows, damaged = [], False
            try:
                for blob in file_blobs(content.as_py() or b""):
                    rows.append(blob)
            except DAMAGE:
                rows, damaged = [], True
            n = len(rows) + 1
            yield pa.RecordBatch.from_arrays([pa.array([file_id.as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array([damaged] * n), pa.array([*rows, None], pa.binary())], ["file_id", "block", "damaged", "blob"])


def _decode_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, damaged, blob in zip(batch.column("file_id").to_pylist(), batch.column("damaged").to_pylist(), batch.column("blob")):
            try:
                decoded = decode_block(_blob_data(blob.as_py())) if blob.is_valid else []
            except DAMAGE:
                decoded, damaged = [], True
            # A row without a kind tells the state of its file.
            for rows in decoded or [pa.RecordBatch.from_pylist([{}], schema=ARROW_SCHEMA)]:
                n = rows.num_rows
                yield pa.RecordBatch.from_arrays([pa.array([file_id] * n, pa.int64()), pa.array([damaged] * n), *rows.columns], ["file_id", "damaged", *ARROW_SCHEMA.names])


def entities_from_contents(files: DataFrame) -> DataFrame:
    """Entities of whole files held in a table ``file_id, content``: ``file_id, damaged`` and the entity columns.

    Files are cut into blocks, which spread over tasks before they are
    decoded.  Every file has a row without a kind.  A damaged file has such a
    row marked ``damaged``; if only some of its blocks are, the entities of the
    others are returned too and should be dropped with it.
    """
    from roadgrid.session import ship_package

    ship_package(files.sparkSession)
    blocks = files.select("file_id", "content").mapInArrow(_split_files, "file_id BIGINT, block INT, damaged BOOLEAN, blob BINARY")
    return blocks.repartition("file_id", "block").mapInArrow(_decode_blobs, "file_id BIGINT, damaged BOOLEAN, " + SCHEMA)


# Data source --------------------------------------------------------------------------

def _fs(path: str):
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _files(path: str) -> list[str]:
    fs, p = _fs(path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.File:
        return [path]
    sel = fs.get_file_info(pafs.FileSelector(p, recursive=True))
    prefix = path[: len(path) - len(p)] if "://" in path else ""
    return sorted(prefix + i.path for i in sel if i.type == pafs.FileType.File and i.path.endswith(".pbf")
                  and not i.base_name.startswith(("_", ".")))


@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    stop: int


class OsmPbfReader(DataSourceReader):
    """Every task reads the data blocks whose frames start in its range of bytes."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.split = int(options.get("splitBytes", SPLIT_BYTES))

    def partitions(self):
        parts = []
        for f in _files(self.path):
            fs, p = _fs(f)
            size = fs.get_file_info(p).size
            parts += [ByteRange(f, at, min(at + self.split, size)) for at in range(0, size, self.split)]
        return parts or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange):
        if not partition.path:
            return
        fs, p = _fs(partition.path)
        with fs.open_input_file(p) as f:
            pos = first_frame(f, partition.start, partition.stop, f.size())
            while pos is not None and pos < partition.stop:
                kind, start, pos = _header_at(f, pos)
                if kind == "OSMData":
                    f.seek(start)
                    yield from decode_block(_blob_data(f.read(pos - start)))


class OsmPbfSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> OsmPbfReader:
        return OsmPbfReader(dict(self.options))


def register(spark: SparkSession) -> None:
    from roadgrid.session import ship_package

    ship_package(spark)
    spark.dataSource.register(OsmPbfSource)


def read_pbf(spark: SparkSession, path: str):
    """Entities of the PBF file or folder of ``.pbf`` files at ``path``."""
    register(spark)
    return spark.read.format(FORMAT).load(path)
