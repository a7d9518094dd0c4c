"""GeoParquet datasets: a committed, retry-safe sink and a pushdown-friendly reader.

Layout.  A dataset is a folder of Parquet files.  Each file carries the
``geo`` footer key (``version``, ``primary_column`` and, for the geometry
column, ``encoding`` WKB, ``geometry_types`` and ``bbox``), the geometry as
ISO WKB and a ``bbox`` struct column (``xmin, ymin, xmax, ymax``) declared as
the geometry's covering, so spatial filters can skip row groups by the
bbox statistics before any WKB is decoded.

Writing.  Spark's Parquet writer cannot add footer metadata, so the sink is
a Python data source: every task encodes its rows with numpy and writes one
staged file; the driver's commit publishes exactly the files of the
successful attempts, so a retried task leaves no duplicate.  An existing
target is an error unless ``overwrite`` is asked; overwriting publishes a
new version folder and repoints the dataset's ``_current`` marker, and the
earlier files are left in place for their owner to remove.

Reading.  Data files are read by Spark's own Parquet scan (column pruning,
row-group skipping on ``bbox``), footers are checked by a distributed job,
and WKB is decoded with an Arrow UDF.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from roadgrid.functions import wkb
from roadgrid.session import ship_package

FORMAT = "roadgrid_geoparquet"
CURRENT_MARKER = "_current"
#: The staging folder's list of the datasets that one job writes.
DATASETS = "datasets.json"
GEO_VERSION = "1.1.0"
BBOX_TYPE = pa.struct([("xmin", pa.float64()), ("ymin", pa.float64()), ("xmax", pa.float64()), ("ymax", pa.float64())])


def _filesystem(path: str):
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _exists(path: str) -> bool:
    fs, p = _filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


@dataclass
class StagedFile:
    staged: str
    final: str


@dataclass
class StagedFiles(WriterCommitMessage):
    files: list[StagedFile]


#: Rows and bytes in a row group; a task holds no more of them than that and one batch.
ROW_GROUP = 64 * 1024
ROW_GROUP_BYTES = 16 << 20


class DataFile:
    """A file that a task writes: geometry becomes WKB, and every row gets its bbox."""

    def __init__(self, path: str, geometry: str):
        fs, p = _filesystem(path)
        self.out, self.geometry = fs.open_output_stream(p), geometry
        self.writer: pq.ParquetWriter | None = None
        self.types: set[str] = set()
        self.box = [float("inf"), float("inf"), float("-inf"), float("-inf")]
        self.waiting: list[pa.Table] = []

    def add(self, batch: pa.RecordBatch) -> None:
        place = batch.schema.get_field_index(self.geometry)
        data, x0, y0, x1, y1, seen = wkb.encode(batch.column(place))
        self.types |= seen
        if np.isfinite(x0).any():
            self.box = [min(self.box[0], np.nanmin(x0)), min(self.box[1], np.nanmin(y0)),
                        max(self.box[2], np.nanmax(x1)), max(self.box[3], np.nanmax(y1))]
        columns = [data if i == place else column for i, column in enumerate(batch.columns)]
        columns.append(pa.StructArray.from_arrays([pa.array(v) for v in (x0, y0, x1, y1)], fields=list(BBOX_TYPE)))
        self.waiting.append(pa.Table.from_arrays(columns, names=[*batch.schema.names, "bbox"]))
        if sum(t.num_rows for t in self.waiting) >= ROW_GROUP or sum(t.nbytes for t in self.waiting) >= ROW_GROUP_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.writer is None:
            self.writer = pq.ParquetWriter(self.out, self.waiting[0].schema, compression="zstd")
        if self.waiting:
            self.writer.write_table(pa.concat_tables(self.waiting), row_group_size=ROW_GROUP)
            self.waiting = []

    def close(self) -> None:
        self.flush()
        self.writer.add_key_value_metadata({"geo": geo_footer(self.geometry, self.types, self.box)})
        self.writer.close()
        self.out.close()


def geo_footer(geometry: str, types: set[str], box: list[float] | None) -> str:
    """The footer that declares the geometry column; an empty file has no bounding box."""
    column = {"encoding": "WKB", "geometry_types": sorted(types), "covering": {"bbox": {k: ["bbox", k] for k in ("xmin", "ymin", "xmax", "ymax")}}}
    if box is not None:
        column["bbox"] = [float(v) for v in box]
    return json.dumps({"version": GEO_VERSION, "primary_column": geometry, "columns": {geometry: column}})


def _runs(batch: pa.RecordBatch, column: str | None) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The rows of a batch by dataset, as the named column tells it, without that column."""
    if column is None:
        yield "", batch
        return
    runs = pc.run_end_encode(batch[column])
    rows, start = batch.drop_columns(column), 0
    for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
        yield name, rows.slice(start, end - start)
        start = end


class GeoParquetWriter(DataSourceArrowWriter):
    """Per task: write one staged file, or one for each dataset that the rows name."""

    def __init__(self, options: dict, schema: StructType):
        self.target = options["data_dir"]
        self.staging = options["staging_dir"]
        self.job = options["job_id"]
        self.geometry = options.get("geometry_column", "geometry")
        self.dataset = options.get("dataset_column")
        self.schema = schema

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        name = f"part-{ctx.partitionId() if ctx else 0:05d}-{self.job}.parquet"
        files: list[StagedFile] = []
        current, file = None, None
        for batch in iterator:
            if batch.num_rows == 0:
                continue
            for dataset, rows in _runs(batch, self.dataset):
                if file is None or dataset != current:
                    if file is not None:
                        file.close()
                    staged = _join(self.staging, f"{name}.attempt-{uuid.uuid4().hex}")
                    files.append(StagedFile(staged, _join(self.target, f"{dataset}/{name}" if dataset else name)))
                    current, file = dataset, DataFile(staged, self.geometry)
                file.add(rows)
        if file is not None:
            file.close()
        return StagedFiles(files)

    def write_empty(self, folder: str) -> None:
        """One file without rows, so that an empty layer keeps its schema."""
        fields = [pa.field(f.name, pa.binary()) if f.name == self.geometry else f for f in to_arrow_schema(self.schema) if f.name != self.dataset]
        schema = pa.schema([*fields, pa.field("bbox", BBOX_TYPE)], metadata={"geo": geo_footer(self.geometry, set(), None)})
        fs, p = _filesystem(_join(folder, f"part-00000-{self.job}.parquet"))
        with fs.open_output_stream(p) as out:
            pq.write_table(schema.empty_table(), out)

    def commit(self, messages: list[StagedFiles]) -> None:
        def publish(file: StagedFile) -> str:
            fs, src = _filesystem(file.staged)
            fs.move(src, _filesystem(file.final)[1])
            return file.final.rsplit("/", 1)[0]

        fs, staging = _filesystem(self.staging)
        folders = [self.target.rstrip("/")]
        if self.dataset:
            with fs.open_input_stream(_join(staging, DATASETS)) as listed:
                folders = [_join(self.target, name) for name in json.loads(listed.read())]
        with ThreadPoolExecutor(16) as pool:
            filled = set(pool.map(publish, [file for m in messages if m is not None for file in m.files]))
            list(pool.map(self.write_empty, [folder for folder in folders if folder not in filled]))
        fs.delete_dir(staging)

    def abort(self, messages: list[StagedFiles]) -> None:
        fs, p = _filesystem(self.staging)
        if fs.get_file_info(p).type != pafs.FileType.NotFound:
            fs.delete_dir(p)


class GeoParquetSink(DataSource):
    """``df.write.format(FORMAT)``; use :func:`write_geoparquet`, which adds the safety checks."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> GeoParquetWriter:
        return GeoParquetWriter(dict(self.options), schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(GeoParquetSink)


def write_geoparquet(df: DataFrame, path: str, overwrite: bool = False, geometry_column: str = "geometry") -> str:
    """Write ``df`` (a tagged geometry column plus attributes) as GeoParquet at ``path``.

    Fails when ``path`` exists unless ``overwrite``; returns the folder
    holding the data files.
    """
    job = uuid.uuid4().hex[:12]
    if _exists(path):
        if not overwrite:
            raise FileExistsError(f"GeoParquet target already exists: {path}")
        folder = f"_v-{job}"
        data_dir = _join(path, folder)
    else:
        folder = "."
        data_dir = path
    staging = _join(path, f"_staging-{job}")
    fs, p = _filesystem(data_dir)
    fs.create_dir(p, recursive=True)
    fs.create_dir(_filesystem(staging)[1], recursive=True)
    ship_package(df.sparkSession)
    register(df.sparkSession)
    options = {"data_dir": data_dir, "staging_dir": staging, "job_id": job, "geometry_column": geometry_column}
    try:
        df.write.format(FORMAT).mode("append").options(**options).save()
    except Exception:
        fs.delete_dir(p)  # Made above, so a retry finds the target as it was.
        raise
    mfs, marker = _filesystem(_join(path, CURRENT_MARKER))
    with mfs.open_output_stream(marker) as out:
        out.write(folder.encode())
    return data_dir


def write_datasets(df: DataFrame, root: str, names: list[str], dataset_column: str = "dataset", geometry_column: str = "geometry") -> None:
    """Write many GeoParquet datasets in one job: every row goes to ``<root>/<name>``, as its ``dataset_column`` tells.

    Rows of a dataset should lie together in the partitions of ``df``, as
    every change of name begins a new file.  Each of ``names`` becomes a
    dataset, even without rows; if one exists already, nothing is written.
    """
    fs, base = _filesystem(root.rstrip("/"))
    taken = [info.path for info in fs.get_file_info([_join(base, name) for name in names]) if info.type != pafs.FileType.NotFound]
    if taken:
        raise FileExistsError(f"GeoParquet target already exists: {taken[0]}")
    job = uuid.uuid4().hex[:12]
    staging = _join(base, f"_staging-{job}")
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(fs.create_dir, [staging, *(_join(base, name) for name in names)]))
    with fs.open_output_stream(_join(staging, DATASETS)) as out:
        out.write(json.dumps(names).encode())
    ship_package(df.sparkSession)
    register(df.sparkSession)
    options = {"data_dir": root.rstrip("/"), "staging_dir": _join(root, f"_staging-{job}"), "job_id": job, "geometry_column": geometry_column, "dataset_column": dataset_column}
    df.write.format(FORMAT).mode("append").options(**options).save()


def data_folder(path: str) -> str:
    """The folder holding a dataset's current data files."""
    marker = _join(path, CURRENT_MARKER)
    if _exists(marker):
        fs, p = _filesystem(marker)
        with fs.open_input_stream(p) as f:
            folder = f.read().decode().strip()
        return path if folder in ("", ".") else _join(path, folder)
    return path


def _check_footers(spark: SparkSession, files: list[str], geometry_column: str) -> None:
    """Fail unless every file's ``geo`` footer declares the geometry column as WKB.

    The footers are read by a Spark job over the file list; only the first
    offending file name comes back to the driver.
    """

    def check(batches):
        import pandas as pd

        for pdf in batches:
            bad = []
            for f in pdf["file"]:
                fs, p = _filesystem(f)
                with fs.open_input_file(p) as h:
                    meta = pq.read_metadata(h).metadata or {}
                reason = None
                if b"geo" not in meta:
                    reason = "no GeoParquet metadata"
                else:
                    geo = json.loads(meta[b"geo"])
                    col = geo.get("columns", {}).get(geometry_column)
                    if col is None:
                        reason = f"'{geometry_column}' is not a geometry column"
                    elif str(col.get("encoding", "")).upper() != "WKB":
                        reason = f"'{geometry_column}' is not WKB encoded"
                if reason:
                    bad.append((f, reason))
            yield pd.DataFrame(bad, columns=["file", "reason"])

    listing = spark.createDataFrame([(f,) for f in files], "file STRING")
    parts = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    bad = listing.repartition(parts).mapInPandas(check, "file STRING, reason STRING").limit(1).collect()
    if bad:
        raise ValueError(f"not a GeoParquet geometry column in {bad[0]['file']}: {bad[0]['reason']}")


_VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY_SPARK_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(_VERTEX))),
])


@F.arrow_udf(GEOMETRY_SPARK_TYPE)
def decode_wkb(data: pa.Array) -> pa.Array:
    """WKB bytes to the tagged geometry, on Arrow batches."""
    return wkb.decode(data)


def read_geoparquet(spark: SparkSession, path: str, geometry_column: str = "geometry", decode: bool = True) -> DataFrame:
    """Read a GeoParquet dataset; the geometry column comes back decoded.

    With ``decode=False`` the WKB stays as bytes, which keeps the scan free
    of Python for queries that only need attributes or the bbox.
    """
    ship_package(spark)
    folder = data_folder(path)
    raw = spark.read.parquet(folder)
    _check_footers(spark, raw.inputFiles(), geometry_column)
    if geometry_column not in raw.columns:
        raise ValueError(f"no column '{geometry_column}' in {path}")
    if not decode:
        return raw
    return raw.withColumn(geometry_column, decode_wkb(F.col(geometry_column)))
