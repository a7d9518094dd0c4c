"""Committed sink for benchmark result documents, one JSON file per run.

The input has one row per document: ``file_name`` and ``body``.  Every task
writes its documents to staged files; the driver's commit moves exactly the
files of the successful attempts to ``<folder>/<file_name>``, so a retried
or speculative task leaves no duplicate and a failed job publishes nothing.
An existing target file is an error unless ``overwrite`` is asked.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from roadgrid.session import ship_package

FORMAT = "roadgrid_result_documents"


def _filesystem(path: str):
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


@dataclass
class StagedDocuments(WriterCommitMessage):
    moves: list[tuple[str, str]] = field(default_factory=list)


class ResultDocumentWriter(DataSourceWriter):
    """Per task: write each row's body to its own staged file."""

    def __init__(self, options: dict):
        self.target = options["target_dir"]
        self.staging = options["staging_dir"]
        self.overwrite = options.get("overwrite", "false") == "true"

    def write(self, iterator: Iterator[Row]) -> StagedDocuments:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId() if ctx else 0}-{ctx.attemptNumber() if ctx else 0}-{uuid.uuid4().hex[:8]}"
        moves = []
        for row in iterator:
            name = row["file_name"]
            if not name or "/" in name:
                raise ValueError(f"result document needs a plain file name, got {name!r}")
            staged = _join(self.staging, f"{name}.attempt-{attempt}")
            fs, p = _filesystem(staged)
            with fs.open_output_stream(p) as out:
                out.write((row["body"] or "").encode("utf-8"))
            moves.append((staged, _join(self.target, name)))
        return StagedDocuments(moves)

    def commit(self, messages: list[StagedDocuments]) -> None:
        finals = [dst for m in messages if m is not None for _, dst in m.moves]
        if len(set(finals)) != len(finals):
            self.abort(messages)
            raise ValueError("two result documents share a file name")
        moves = [mv for m in messages if m is not None for mv in m.moves]
        if not self.overwrite:
            for _, dst in moves:
                fs, d = _filesystem(dst)
                if fs.get_file_info(d).type != pafs.FileType.NotFound:
                    self.abort(messages)
                    raise FileExistsError(f"result document already exists: {dst}")
        for src, dst in moves:
            fs, s = _filesystem(src)
            _, d = _filesystem(dst)
            fs.move(s, d)
        fs, p = _filesystem(self.staging)
        fs.delete_dir(p)

    def abort(self, messages: list[StagedDocuments]) -> None:
        fs, p = _filesystem(self.staging)
        if fs.get_file_info(p).type != pafs.FileType.NotFound:
            fs.delete_dir(p)


class ResultDocumentSink(DataSource):
    """``df.write.format(FORMAT)``; use :func:`write_result_documents`."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> ResultDocumentWriter:
        return ResultDocumentWriter(dict(self.options))


def write_result_documents(docs: DataFrame, folder: str, overwrite: bool = False) -> str:
    """Write each ``(file_name, body)`` row as ``<folder>/<file_name>``; returns ``folder``.

    The staging folder is made inside ``folder`` by this call and removed by
    its commit or abort.
    """
    job = uuid.uuid4().hex[:12]
    staging = _join(folder, f"_staging-{job}")
    fs, p = _filesystem(folder)
    fs.create_dir(p, recursive=True)
    fs.create_dir(_filesystem(staging)[1], recursive=True)
    spark = docs.sparkSession
    ship_package(spark)
    spark.dataSource.register(ResultDocumentSink)
    (
        docs.select("file_name", "body")
        .write.format(FORMAT)
        .mode("append")
        .option("target_dir", folder)
        .option("staging_dir", staging)
        .option("overwrite", "true" if overwrite else "false")
        .save()
    )
    return folder
