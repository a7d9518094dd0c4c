"""Streaming jobs end where the batch jobs are, survive restarts and replays."""

import os

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from roadgrid import jobs
from roadgrid.operators import timing as T

STATS = ["run_label", "query_name", "count", "mean", "median", "stdev", "p95", "cv"]


def _split(spark, table_path, folder, parts, only=None):
    """Write a table as several files so a stream sees several batches (``only``: which parts now)."""
    t = pq.read_table(table_path)
    os.makedirs(folder, exist_ok=True)
    n = t.num_rows
    for i in range(parts) if only is None else only:
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))


def _stream(spark, folder, schema_df):
    return spark.readStream.schema(schema_df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_jobs_over_the_tables(spark):
    root = data_root("sf0.001")
    got = jobs.timing_stats_stream(spark, root).collect()
    assert_same_rows(got, jobs.timing_stats(spark, root).select(*STATS).collect())
