"""Session helpers: the shared scratch folder for lineage cuts and sinks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Jobs that stage data, stream with a checkpoint or
    cut lineage write below it, so executors on any machine can reach it.
    Only a local-mode session without the setting gets a fresh folder of its
    own (every task runs on this machine then); a cluster session without it
    is an error, because a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh Parquet folder below the checkpoint folder and read back.

    What follows reads files that every executor can reach instead of
    computing ``df`` again, also after an executor is lost.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``roadgrid`` importable in the session's Python workers.

    Operators that run Python on executors (the GeoParquet sink, WKB
    decoding, buffers) call this first.  The package is zipped once per
    application into the checkpoint folder and added with ``addPyFile``, so
    executors receive it from Spark whether or not it is installed there.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{checkpoint_root(spark)}/roadgrid-{uuid.uuid4().hex[:8]}.zip"
    local = target.split("://", 1)[-1] if target.startswith("file:") else target
    if "://" in local:
        local = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "roadgrid.zip")
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(local)
    _SHIPPED.add(key)
