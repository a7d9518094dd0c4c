"""Analytics over stored benchmark result documents.

A document is one row (one file), so everything about a single run is
computed with array expressions on that row and needs no shuffle.  Only the
comparisons across runs group or window, and those see one row per run and
query.  Runs are documents ordered by ``modified_at``, then ``file_path``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.operators import timing as T
from roadgrid.operators.timing import band
from roadgrid.sources.run_results import CONFIG_TYPE, STAT_FIELDS

STATS_CSV_COLUMNS = (
    "query_name", "count", "mean_s", "median_s", "stdev_s", "min_s", "max_s", "range_s",
    "p25_s", "p50_s", "p75_s", "p95_s", "p99_s", "cv",
)


def _array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def array_percentile(sorted_values: Column, p: float) -> Column:
    """Linear interpolation at rank ``p * (n - 1)`` of an ascending array."""
    n = F.size(sorted_values)
    idx = F.lit(p) * (n - 1)
    lo = F.floor(idx).cast("int")
    w = idx - lo
    a = F.element_at(sorted_values, lo + 1)
    b = F.element_at(sorted_values, F.least(lo + 2, n))
    return F.when(n > 0, F.when(lo + 1 >= n, a).otherwise(a * (1 - w) + b * w))


def array_stats(values: Column) -> dict[str, Column]:
    """The runner's statistics of an array of timings, as columns."""
    s = F.array_sort(values)
    n = F.size(values)
    mean = _array_sum(values) / n
    var = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / (n - 1)
    var = F.when(n > 1, var).otherwise(F.lit(0.0))
    stdev = F.sqrt(var)
    return {
        "count": n.cast("bigint"),
        "mean": mean,
        "median": array_percentile(s, 0.5),
        "stdev": stdev,
        "variance": var,
        "min": F.array_min(values),
        "max": F.array_max(values),
        "range": F.array_max(values) - F.array_min(values),
        "p25": array_percentile(s, 0.25),
        "p50": array_percentile(s, 0.5),
        "p75": array_percentile(s, 0.75),
        "p95": array_percentile(s, 0.95),
        "p99": array_percentile(s, 0.99),
        "coefficient_of_variation": F.when((n > 1) & (mean > 0), stdev / mean).otherwise(F.lit(0.0)),
    }


def results(docs: DataFrame) -> DataFrame:
    """One row per result with its 1-based position in the document."""
    return docs.select(
        "file_path", "modified_at", "run_label",
        F.posexplode("results").alias("pos", "r"),
    ).select("file_path", "modified_at", "run_label", (F.col("pos") + 1).cast("int").alias("result_pos"), "r")


def scan_run_results(docs: DataFrame) -> DataFrame:
    """One row per result; a document with no results gives one row of NULLs."""
    rows = docs.select("file_path", "run_label", F.posexplode_outer("results").alias("pos", "r"))
    r = F.col("r")
    return rows.select(
        "file_path",
        "run_label",
        (F.col("pos") + 1).cast("int").alias("result_pos"),
        r["query_name"].alias("query_name"),
        r["query_file"].alias("query_file"),
        F.when(r.isNotNull(), F.coalesce(F.size(r["execution_times"]), F.lit(0))).cast("int").alias("execution_count"),
        r["statistics"]["mean"].alias("mean"),
        F.to_timestamp_ntz(r["timestamp"]).alias("result_timestamp"),
    )


def stats_csv_rows(docs: DataFrame) -> DataFrame:
    """Stored statistics of every result, each 0 when missing; variance left out."""
    st = F.col("r.statistics")
    cols = [F.coalesce(st["count"], F.lit(0)).cast("bigint").alias("count")]
    for field, name in zip(STAT_FIELDS[1:], STATS_CSV_COLUMNS[2:]):
        cols.append(F.coalesce(st[field], F.lit(0.0)).cast("double").alias(name))
    return results(docs).select("file_path", "run_label", "result_pos", F.col("r.query_name").alias("query_name"), *cols)


def write_stats_csv(rows: DataFrame, out_dir: str) -> None:
    """Write one headed CSV per run below ``out_dir/run_label=<label>/``.

    Rows of a run go to one task, so each run's folder holds one file.
    """
    (
        rows.repartition("run_label")
        .sortWithinPartitions("run_label", "file_path", "result_pos")
        .select("run_label", *STATS_CSV_COLUMNS)
        .write.mode("errorifexists")
        .partitionBy("run_label")
        .option("header", True)
        .csv(out_dir)
    )


def analyze_run(docs: DataFrame) -> DataFrame:
    """Per document: totals, pooled timings and fastest and slowest result.

    Results with non-empty execution times count.  Fastest and slowest are
    by the mean of each result's own times, the first listed winning ties.
    """
    counted = F.filter("results", lambda r: F.coalesce(F.size(r["execution_times"]), F.lit(0)) > 0)
    pooled = F.flatten(F.transform(counted, lambda r: r["execution_times"]))
    n = F.size(pooled)
    own = F.transform(
        counted,
        lambda r, i: F.struct(
            (_array_sum(r["execution_times"]) / F.size(r["execution_times"])).alias("m"),
            i.alias("i"),
            r["query_name"].alias("q"),
        ),
    )
    slow = F.transform(own, lambda o: F.struct((-o["m"]).alias("m"), o["i"].alias("i"), o["q"].alias("q")))
    has = n > 0
    return docs.select(
        "file_path",
        "run_label",
        F.size(counted).cast("int").alias("total_queries"),
        n.cast("bigint").alias("total_executions"),
        F.when(has, _array_sum(pooled) / n).alias("mean"),
        F.when(has, array_percentile(F.array_sort(pooled), 0.5)).alias("median"),
        F.when(has, F.array_min(pooled)).alias("min"),
        F.when(has, F.array_max(pooled)).alias("max"),
        F.when(has, F.array_min(own)["q"]).alias("fastest_query"),
        F.when(has, F.array_min(slow)["q"]).alias("slowest_query"),
    )


def run_order(docs: DataFrame) -> DataFrame:
    """``(file_path, run_seq)`` over one row per document."""
    w = Window.orderBy("modified_at", "file_path")
    return docs.select("file_path", F.row_number().over(w).cast("int").alias("run_seq"))


def query_means(docs: DataFrame) -> DataFrame:
    """Per document and query name: stored mean of the first result of that name, 0 when missing."""
    r = results(docs)
    return r.groupBy("file_path", F.col("r.query_name").alias("query_name")).agg(
        F.min_by(F.coalesce(F.col("r.statistics.mean"), F.lit(0.0)), F.col("result_pos")).alias("mean")
    )


def compare_runs(docs: DataFrame) -> DataFrame:
    """First and last mean of each query present in two or more runs, and the change."""
    means = query_means(docs).join(run_order(docs), "file_path")
    per_query = means.groupBy("query_name").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.min_by("mean", "run_seq").alias("first_mean"),
        F.max_by("mean", "run_seq").alias("last_mean"),
    ).filter(F.col("runs") >= 2)
    change = F.try_divide(F.col("first_mean") - F.col("last_mean"), F.nullif(F.col("first_mean"), F.lit(0.0))) * 100.0
    return per_query.select(
        "query_name", "runs", "first_mean", "last_mean",
        F.abs(change).alias("improvement_pct"),
        F.when(change.isNull(), None).when(change < 0, "Slower").otherwise("Faster").alias("direction"),
    )


def document_query_history(docs: DataFrame, query_name: str | None = None) -> DataFrame:
    """Stored mean, median, stdev, p95 and cv of every query in every run, in run order.

    Each run contributes the first result of a name; missing figures are 0.
    """
    r = results(docs)
    if query_name is not None:
        r = r.filter(F.col("r.query_name") == query_name)
    st = F.col("r.statistics")
    first = r.groupBy("file_path", "run_label", F.col("r.query_name").alias("query_name")).agg(
        F.min_by(st, F.col("result_pos")).alias("st")
    )
    s = F.col("st")
    return first.join(run_order(docs), "file_path").select(
        "query_name", "file_path", "run_label", "run_seq",
        *[F.coalesce(s[f], F.lit(0.0)).alias(a) for f, a in
          [("mean", "mean"), ("median", "median"), ("stdev", "stdev"), ("p95", "p95"), ("coefficient_of_variation", "cv")]],
    ).orderBy("query_name", "run_seq")


def document_run_trend(docs: DataFrame) -> DataFrame:
    """Per run: unweighted mean of its query means (0 for an empty run) and its change on the previous run."""
    mean_of_means = F.aggregate(
        F.transform("results", lambda r: F.coalesce(r["statistics"]["mean"], F.lit(0.0))), F.lit(0.0), lambda a, x: a + x
    ) / F.size("results")
    per_run = docs.select("file_path", "run_label", "modified_at",
                          F.when(F.size("results") > 0, mean_of_means).otherwise(0.0).alias("mean_of_means"))
    w = Window.orderBy("modified_at", "file_path")
    prev = F.lag("mean_of_means").over(w)
    return per_run.select(
        "file_path", "run_label",
        F.row_number().over(w).cast("int").alias("run_seq"),
        "mean_of_means",
        (F.try_divide(prev - F.col("mean_of_means"), F.nullif(prev, F.lit(0.0))) * 100.0).alias("improvement_pct"),
    )


def compare_documents(docs: DataFrame, baseline_path: str) -> DataFrame:
    """Each other run's query means against one baseline document's.

    For query names in both: difference = current - baseline mean, percent of
    the baseline (0 when it is not positive), ``Faster`` when negative else
    ``Slower``.  The first result of a name counts.
    """
    means = query_means(docs)
    base = means.filter(F.col("file_path") == baseline_path).select("query_name", F.col("mean").alias("baseline_mean"))
    cur = means.filter(F.col("file_path") != baseline_path).withColumnRenamed("mean", "current_mean")
    diff = F.col("current_mean") - F.col("baseline_mean")
    return cur.join(base, "query_name").select(
        "file_path", "query_name", "current_mean", "baseline_mean", diff.alias("difference"),
        F.when(F.col("baseline_mean") > 0, diff / F.col("baseline_mean") * 100.0).otherwise(0.0).alias("percent_change"),
        F.when(diff < 0, "Faster").otherwise("Slower").alias("faster_or_slower"),
    )


def run_configs(docs: DataFrame) -> DataFrame:
    """Run settings stored in each document and its number of results."""
    c = F.col("config")
    return docs.select(
        "file_path", "run_label",
        c["spark"]["workers"].alias("workers"),
        c["spark"]["driver_memory"].alias("driver_memory"),
        c["spark"]["executor_memory"].alias("executor_memory"),
        c["dataset"]["path"].alias("dataset_path"),
        c["dataset"]["format"].alias("dataset_format"),
        c["dataset"]["view_name"].alias("view_name"),
        c["benchmark"]["num_runs"].alias("num_runs"),
        c["benchmark"]["warmup_runs"].alias("warmup_runs"),
        c["output"]["generate_plots"].alias("generate_plots"),
        F.size("results").cast("int").alias("query_count"),
    )


def run_memory_stats(docs: DataFrame) -> DataFrame:
    """Per result with memory readings: their count, means and largest delta."""
    r = results(docs).filter(F.coalesce(F.size("r.memory_stats"), F.lit(0)) > 0)
    m = F.col("r.memory_stats")

    def mean_of(field):
        vals = F.transform(m, lambda x: x[field])
        return F.aggregate(F.filter(vals, lambda v: v.isNotNull()), F.lit(0.0), lambda a, v: a + v) / F.size(
            F.filter(vals, lambda v: v.isNotNull())
        )

    return r.select(
        "file_path", "result_pos", "run_label", F.col("r.query_name").alias("query_name"),
        F.size(m).cast("int").alias("samples"),
        mean_of("memory_before_mb").alias("mean_before_mb"),
        mean_of("memory_after_mb").alias("mean_after_mb"),
        mean_of("memory_delta_mb").alias("mean_delta_mb"),
        F.array_max(F.transform(m, lambda x: x["memory_delta_mb"])).alias("max_delta_mb"),
    )


def _close(a: Column, b: Column) -> Column:
    diff = F.abs(a - b)
    return diff <= F.greatest(F.lit(1e-12), F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))


def check_document_statistics(docs: DataFrame) -> DataFrame:
    """Recompute each result's statistics from its times and flag disagreement.

    ``consistent`` is true when all 14 stored statistics are present and each
    equals its recomputed value within a relative 1e-9 (absolute 1e-12 near
    0).
    """
    r = results(docs).filter(F.coalesce(F.size("r.execution_times"), F.lit(0)) > 0)
    times = F.col("r.execution_times")
    st = F.col("r.statistics")
    fresh = array_stats(times)
    fields = list(STAT_FIELDS[:4]) + ["variance"] + list(STAT_FIELDS[4:])
    checks = [F.coalesce(_close(st[f].cast("double"), fresh[f].cast("double")), F.lit(False)) for f in fields]
    consistent = checks[0]
    for c in checks[1:]:
        consistent = consistent & c
    return r.select(
        "file_path", "result_pos", "run_label", F.col("r.query_name").alias("query_name"),
        fresh["count"].alias("count"), fresh["mean"].alias("mean"),
        st["mean"].alias("stored_mean"),
        consistent.alias("consistent"),
    )


def stability_of_documents(docs: DataFrame) -> DataFrame:
    """Band each stored result's cv and each run's mean cv."""
    r = results(docs)
    cv = F.coalesce(F.col("r.statistics.coefficient_of_variation"), F.lit(0.0))
    per_q = r.select(F.lit("query").alias("level"), "file_path", F.col("r.query_name").alias("query_name"), cv.alias("cv"))
    per_run = per_q.groupBy("file_path").agg(F.avg("cv").alias("cv")).select(
        F.lit("run").alias("level"), "file_path", F.lit(None).cast("string").alias("query_name"), "cv"
    )
    return per_q.unionByName(per_run).withColumn("band", band(F.col("cv")))


def result_documents(samples: DataFrame, config: dict | None = None) -> DataFrame:
    """One result document per run of a timing log: ``run_label, file_name, body``.

    ``samples`` are kept timing samples (see ``timing.clean_samples``).  The
    body is the runner's JSON document ``{config, results}``: one result per
    query in the order the run first executed them, each with its query
    file, its execution times in execution order, the full statistics of
    :func:`roadgrid.operators.timing.timing_stats` and the time of its last
    sample.  ``config`` (fields as in the reader's config type) is stored in
    every document; without it the document has no config.

    The statistics are computed distributed; only the document itself, the
    execution times of one run, is assembled in one row, as its file format
    requires.
    """
    g = ["run_label", "query_name"]
    stats = T.timing_stats(samples)
    per_query = samples.groupBy(*g).agg(
        F.min("query_file").alias("query_file"),
        F.array_sort(F.collect_list(F.struct("execution_no", "sample_id", "seconds"))).alias("_times"),
        F.min(F.struct("recorded_at", "execution_no")).alias("_first"),
        F.max("recorded_at").alias("_last"),
    )
    statistics = F.struct(
        *[F.col(c).alias(c) for c in ("count", "mean", "median", "stdev", "variance", "min", "max", "range",
                                       "p25", "p50", "p75", "p95", "p99")],
        F.col("cv").alias("coefficient_of_variation"),
    )
    result = F.struct(
        F.col("query_name"),
        F.col("query_file"),
        F.transform("_times", lambda t: t["seconds"]).alias("execution_times"),
        statistics.alias("statistics"),
        F.date_format("_last", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
    )
    rows = per_query.join(stats, g).select("run_label", "_first", "query_name", result.alias("result"))
    per_run = rows.groupBy("run_label").agg(
        F.array_sort(F.collect_list(F.struct("_first", "query_name", "result"))).alias("_results")
    )
    conf = F.from_json(F.lit(json.dumps(config)), CONFIG_TYPE) if config is not None else F.lit(None).cast(CONFIG_TYPE)
    doc = F.struct(conf.alias("config"), F.transform("_results", lambda r: r["result"]).alias("results"))
    return per_run.select(
        "run_label",
        F.concat(F.col("run_label"), F.lit(".json")).alias("file_name"),
        F.to_json(doc).alias("body"),
    )
