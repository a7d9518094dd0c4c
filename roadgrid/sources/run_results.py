"""Benchmark result documents: parse, label and quarantine.

A result document is one JSON file written by the benchmark runner:
``{config: {...}, results: [{query_name, query_file, execution_times,
statistics, query_plan, memory_stats, timestamp}, ...]}``.  The table of raw
files holds ``file_path, modified_at, body``.  Bodies are parsed with an
explicit schema on the executors; a body that is not valid JSON of that
shape is quarantined with its path instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATISTICS_TYPE = (
    "STRUCT<count: BIGINT, mean: DOUBLE, median: DOUBLE, stdev: DOUBLE, variance: DOUBLE, "
    "min: DOUBLE, max: DOUBLE, range: DOUBLE, p25: DOUBLE, p50: DOUBLE, p75: DOUBLE, "
    "p95: DOUBLE, p99: DOUBLE, coefficient_of_variation: DOUBLE>"
)
MEMORY_TYPE = "STRUCT<memory_before_mb: DOUBLE, memory_after_mb: DOUBLE, memory_delta_mb: DOUBLE>"
RESULT_TYPE = (
    "STRUCT<query_name: STRING, query_file: STRING, execution_times: ARRAY<DOUBLE>, "
    f"statistics: {STATISTICS_TYPE}, query_plan: STRING, memory_stats: ARRAY<{MEMORY_TYPE}>, timestamp: STRING>"
)
CONFIG_TYPE = (
    "STRUCT<spark: STRUCT<workers: INT, driver_memory: STRING, executor_memory: STRING, "
    "additional_config: MAP<STRING, STRING>>, "
    "dataset: STRUCT<path: STRING, format: STRING, view_name: STRING>, "
    "benchmark: STRUCT<num_runs: INT, warmup_runs: INT>, "
    "queries: STRUCT<directory: STRING>, "
    "output: STRUCT<directory: STRING, generate_plots: BOOLEAN>>"
)
DOCUMENT_TYPE = f"config {CONFIG_TYPE}, results ARRAY<{RESULT_TYPE}>, _corrupt_record STRING"

# The 14 stored statistics, in the order of the statistics CSV.
STAT_FIELDS = (
    "count", "mean", "median", "stdev", "min", "max", "range",
    "p25", "p50", "p75", "p95", "p99", "coefficient_of_variation",
)


def run_label(path: Column) -> Column:
    """File name without its last extension (``a/b.final.json`` gives ``b.final``)."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.when(name.contains("."), F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)


def _parsed(files: DataFrame) -> DataFrame:
    doc = F.from_json("body", DOCUMENT_TYPE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return files.select("file_path", "modified_at", doc.alias("doc"))


def _valid(doc: Column) -> Column:
    return doc.isNotNull() & doc["_corrupt_record"].isNull() & doc["results"].isNotNull()


def documents(files: DataFrame) -> DataFrame:
    """Valid documents: ``file_path, modified_at, run_label, config, results``."""
    p = _parsed(files)
    return p.filter(_valid(F.col("doc"))).select(
        "file_path",
        "modified_at",
        run_label(F.col("file_path")).alias("run_label"),
        F.col("doc.config").alias("config"),
        F.col("doc.results").alias("results"),
    )


def quarantined(files: DataFrame) -> DataFrame:
    """Files whose body is not a result document: ``file_path, reason``."""
    p = _parsed(files)
    reason = F.when(F.col("doc._corrupt_record").isNotNull() | F.col("doc").isNull(), F.lit("invalid JSON")).otherwise(
        F.lit("no results list")
    )
    return p.filter(~_valid(F.col("doc"))).select("file_path", reason.alias("reason"))


def read_result_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read result files from storage as ``file_path, modified_at, body`` rows.

    Each file is one whole document, so the files are read as whole texts
    and their paths and times come from the file metadata.
    """
    files = spark.read.option("wholetext", True).text(paths)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )
