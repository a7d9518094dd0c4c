"""Benchmark timing analytics over a latency log.

The log has one row per timed execution: ``run_label, run_started_at,
query_name, execution_no, seconds`` and a ``sample_id``.  A sample counts
once per ``sample_id`` (re-sent rows are copies) and only with non-NULL
``seconds``.  Runs are ordered by ``run_started_at``, then ``run_label``.

Statistics follow the runner's definitions: percentiles interpolate
linearly at rank ``p * (n - 1)`` of the sorted samples (Spark's exact
``percentile``), stdev and variance use ``n - 1`` and are 0 for one sample,
and ``cv = stdev / mean`` is 0 when the mean is not positive.  Every result
is grouped by run, so one job covers any number of runs.

No result needs a whole run or query in one task: moments are partial
aggregates, and percentiles and sample numbers come from
:mod:`roadgrid.operators.ranking`, which spreads every group over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.operators.ranking import exact_percentiles, join_on_keys, with_group_rank
from roadgrid.session import ship_package

GROUP = ["run_label", "query_name"]
PERCENTILES = (0.25, 0.5, 0.75, 0.95, 0.99)


def clean_samples(log: DataFrame) -> DataFrame:
    """Kept samples: non-NULL seconds, one row per ``sample_id``."""
    return log.filter(F.col("seconds").isNotNull()).dropDuplicates(["sample_id"])


def run_order(samples: DataFrame) -> DataFrame:
    """``(run_label, run_seq)``: 1-based position of each run with samples.

    The window runs over one row per run, so its single partition holds the
    run list only, never the samples.
    """
    runs = samples.groupBy("run_label").agg(F.min("run_started_at").alias("run_started_at"))
    w = Window.orderBy("run_started_at", "run_label")
    return runs.select("run_label", F.row_number().over(w).cast("int").alias("run_seq"))


def band(cv: Column) -> Column:
    """Stability band of a coefficient of variation: below 0.1 excellent,
    below 0.2 good, otherwise poor."""
    return F.when(cv < 0.1, "excellent").when(cv < 0.2, "good").when(cv.isNotNull(), "poor")


def _cv(stdev: Column, mean: Column) -> Column:
    return F.when(mean > 0, stdev / mean).otherwise(F.lit(0.0))


def sample_rows(samples: DataFrame) -> DataFrame:
    """Number each kept sample 1.. by ``execution_no`` within run and query."""
    numbered = with_group_rank(
        samples.select(*GROUP, "execution_no", "sample_id", "seconds"),
        GROUP,
        ["execution_no", "sample_id"],
        bucket=F.floor(F.col("execution_no") / 4096),
        name="sample_no",
    )
    return numbered.select(
        "run_label",
        "query_name",
        F.col("sample_no").cast("int").alias("sample_no"),
        "execution_no",
        "seconds",
    )


def stats_aggregates(seconds: str = "seconds") -> list[Column]:
    """Partial-aggregate columns of the moments and extremes of one group of samples."""
    s = F.col(seconds)
    return [
        F.count(s).alias("count"),
        F.avg(s).alias("mean"),
        F.coalesce(F.stddev_samp(s), F.lit(0.0)).alias("stdev"),
        F.coalesce(F.var_samp(s), F.lit(0.0)).alias("variance"),
        F.min(s).alias("min"),
        F.max(s).alias("max"),
    ]


def _finish_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    p = F.col("_pct")
    return df.select(
        *keys,
        "count",
        "mean",
        p[1].alias("median"),
        # One sample: stdev and variance are 0 by definition.
        F.when(F.col("count") > 1, F.col("stdev")).otherwise(0.0).alias("stdev"),
        F.when(F.col("count") > 1, F.col("variance")).otherwise(0.0).alias("variance"),
        "min",
        "max",
        (F.col("max") - F.col("min")).alias("range"),
        p[0].alias("p25"),
        p[1].alias("p50"),
        p[2].alias("p75"),
        p[3].alias("p95"),
        p[4].alias("p99"),
        F.when(F.col("count") > 1, _cv(F.col("stdev"), F.col("mean"))).otherwise(0.0).alias("cv"),
    )


def timing_stats(samples: DataFrame) -> DataFrame:
    """Full statistics per run and query; groups without samples have no row.

    Moments come from a partial aggregate and percentiles from
    :func:`exact_percentiles`; the two meet on one row per group.
    """
    kept = samples.filter(F.col("seconds").isNotNull())
    agg = kept.groupBy(*GROUP).agg(*stats_aggregates())
    pct = exact_percentiles(kept, GROUP, "seconds", PERCENTILES, name="_pct")
    return _finish_stats(join_on_keys(agg, pct, GROUP), GROUP)


def timing_summary(samples: DataFrame) -> DataFrame:
    """Per run: totals, pooled figures and the fastest and slowest query.

    Ties between query means go to the smallest query name.  Everything but
    the pooled median is aggregated from one row per run and query, so a
    run's samples are reduced before they shuffle.
    """
    means = samples.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("seconds").alias("timed"),
        F.sum("seconds").alias("total"),
        F.min("seconds").alias("lo"),
        F.max("seconds").alias("hi"),
        F.avg("seconds").alias("qmean"),
    )
    per_run = means.groupBy("run_label").agg(
        F.count(F.lit(1)).cast("int").alias("total_queries"),
        F.sum("n").alias("total_executions"),
        (F.sum("total") / F.sum("timed")).alias("mean"),
        F.min("lo").alias("min"),
        F.max("hi").alias("max"),
        F.min_by("query_name", F.struct("qmean", "query_name")).alias("fastest_query"),
        F.min_by("query_name", F.struct((-F.col("qmean")).alias("neg"), "query_name")).alias("slowest_query"),
    )
    median = exact_percentiles(samples, ["run_label"], "seconds", [0.5], name="_m")
    return per_run.join(median.select("run_label", F.col("_m")[0].alias("median")), "run_label", "left").select(
        "run_label", "total_queries", "total_executions", "mean", "median", "min", "max",
        "fastest_query", "slowest_query",
    )


def query_means(samples: DataFrame) -> DataFrame:
    """``(run_label, query_name, mean)`` per group with samples."""
    return samples.groupBy(*GROUP).agg(F.avg("seconds").alias("mean"))


def first_run_label(samples: DataFrame) -> str | None:
    """Label of the earliest run (one row reaches the driver)."""
    row = samples.agg(F.min_by("run_label", F.struct("run_started_at", "run_label")).alias("r")).collect()[0]
    return row["r"]


def baseline_compare(samples: DataFrame, baseline: str | None = None) -> DataFrame:
    """Every other run's query means against the ``baseline`` run's.

    ``baseline`` defaults to the earliest run.  No change counts as
    ``Slower``; the percent change is 0 when the baseline mean is not
    positive.  Only queries with samples in both runs appear.
    """
    means = query_means(samples)
    if baseline is None:
        baseline = first_run_label(samples)
    base = means.filter(F.col("run_label") == baseline).select("query_name", F.col("mean").alias("baseline_mean"))
    cur = means.filter(F.col("run_label") != baseline).withColumnRenamed("mean", "current_mean")
    diff = F.col("current_mean") - F.col("baseline_mean")
    return cur.join(base, "query_name").select(
        "run_label",
        "query_name",
        "current_mean",
        "baseline_mean",
        diff.alias("difference"),
        F.when(F.col("baseline_mean") > 0, diff / F.col("baseline_mean") * 100.0).otherwise(0.0).alias("percent_change"),
        F.when(diff < 0, "Faster").otherwise("Slower").alias("faster_or_slower"),
    )


def query_history(samples: DataFrame, query_name: str | None = None) -> DataFrame:
    """Each query's mean, median, stdev, p95 and cv in every run that has it, in run order."""
    rows = samples if query_name is None else samples.filter(F.col("query_name") == query_name)
    stats = timing_stats(rows)
    return (
        stats.join(run_order(samples), "run_label")
        .select("query_name", "run_label", "run_seq", "mean", "median", "stdev", "p95", "cv")
        .orderBy("query_name", "run_seq")
    )


def query_trend(samples: DataFrame) -> DataFrame:
    """Change of each query's mean from its first to its last run.

    ``improvement_pct`` is the magnitude of ``(first - last) / first * 100``;
    the direction is ``Slower`` when negative, else ``Faster`` (no change is
    ``Faster``).  Both are NULL when the first mean is 0.
    """
    means = query_means(samples).join(run_order(samples), "run_label")
    per_query = means.groupBy("query_name").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.min_by("mean", "run_seq").alias("first_mean"),
        F.max_by("mean", "run_seq").alias("last_mean"),
    ).filter(F.col("runs") >= 2)
    change = F.try_divide(F.col("first_mean") - F.col("last_mean"), F.nullif(F.col("first_mean"), F.lit(0.0))) * 100.0
    return per_query.select(
        "query_name",
        "runs",
        "first_mean",
        "last_mean",
        F.abs(change).alias("improvement_pct"),
        F.when(change.isNull(), None).when(change < 0, "Slower").otherwise("Faster").alias("direction"),
    )


def run_trend(samples: DataFrame) -> DataFrame:
    """Per run: unweighted mean of its query means and the percent improvement on the previous run.

    The window over runs sees one row per run.
    """
    per_run = query_means(samples).groupBy("run_label").agg(F.avg("mean").alias("mean_of_means"))
    ordered = per_run.join(run_order(samples), "run_label")
    prev = F.lag("mean_of_means").over(Window.orderBy("run_seq"))
    return ordered.select(
        "run_label",
        "run_seq",
        "mean_of_means",
        (F.try_divide(prev - F.col("mean_of_means"), F.nullif(prev, F.lit(0.0))) * 100.0).alias("improvement_pct"),
    )


def query_cv(samples: DataFrame) -> DataFrame:
    """``(run_label, query_name, mean, stdev, cv)`` per group."""
    agg = samples.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("seconds").alias("mean"),
        F.stddev_samp("seconds").alias("sd"),
    )
    stdev = F.when(F.col("n") > 1, F.col("sd")).otherwise(0.0)
    return agg.select(*GROUP, "mean", stdev.alias("stdev"), F.when(F.col("n") > 1, _cv(stdev, F.col("mean"))).otherwise(0.0).alias("cv"))


def stability_bands(samples: DataFrame) -> DataFrame:
    """Band each query's cv per run, and each run's mean query cv."""
    cvs = query_cv(samples)
    per_query = cvs.select(F.lit("query").alias("level"), "run_label", "query_name", "cv")
    per_run = cvs.groupBy("run_label").agg(F.avg("cv").alias("cv")).select(
        F.lit("run").alias("level"), "run_label", F.lit(None).cast("string").alias("query_name"), "cv"
    )
    both = per_query.unionByName(per_run)
    return both.withColumn("band", band(F.col("cv")))


def timing_ranking(samples: DataFrame) -> DataFrame:
    """Queries ranked within each run by mean time, fastest first (ties by name)."""
    cvs = query_cv(samples)
    w = Window.partitionBy("run_label").orderBy("mean", "query_name")
    return cvs.select("run_label", "query_name", "mean", "stdev", F.row_number().over(w).cast("int").alias("rank"))


def timing_box_summary(samples: DataFrame) -> DataFrame:
    """Box-plot figures per run and query: quartiles, whiskers and outlier count.

    Whiskers reach the furthest samples within 1.5 IQR of the quartiles, and
    outliers are the samples beyond those fences.  The quartiles (one row per
    group) meet the samples in a join, and whiskers and outliers are one
    partial aggregate, so no group has to sit in one task.
    """
    quart = exact_percentiles(samples, GROUP, "seconds", [0.25, 0.5, 0.75], name="q")
    q = quart.select(*GROUP, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    s = F.col("seconds")
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    figures = join_on_keys(samples.select(*GROUP, "seconds"), q, GROUP).groupBy(*GROUP, "q1", "median", "q3").agg(
        F.min(F.when(s >= low_fence, s)).alias("lower_whisker"),
        F.max(F.when(s <= high_fence, s)).alias("upper_whisker"),
        F.count_if((s < low_fence) | (s > high_fence)).alias("outliers"),
    )
    return figures.select(
        *GROUP, "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        "lower_whisker", "upper_whisker", "outliers",
    )


def timing_density(samples: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian kernel density of each group's samples at ``points`` even steps.

    Bandwidth ``h = stdev * n ** (-1/5)`` (stdev with ``n - 1``); only groups
    with two or more samples and some spread get a curve.  The group figures
    (one row per group) meet the samples in a join.  Every task adds up whole
    curves, so what is shuffled after it depends on the number of groups and
    tasks, not of samples.
    """
    s = F.col("seconds")
    figures = samples.groupBy(*GROUP).agg(
        F.count(s).alias("n"),
        F.min(s).alias("lo"),
        F.max(s).alias("hi"),
        F.stddev_samp(s).alias("sd"),
    ).filter((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    ship_package(samples.sparkSession)
    h = F.col("sd") * F.pow(F.col("n"), F.lit(-0.2))
    framed = samples.where(s.isNotNull()).select(*GROUP, "seconds").join(figures.select(*GROUP, "n", "lo", "hi", h.alias("h")), GROUP)
    curves = framed.mapInArrow(_curve_sums(points), "run_label string, query_name string, n long, lo double, hi double, h double, sums array<double>")
    terms = curves.select(*GROUP, "n", "lo", "hi", "h", F.posexplode("sums").alias("point_no", "term"))
    x = F.col("lo") + F.col("point_no") * (F.col("hi") - F.col("lo")) / float(points - 1)
    density = F.sum("term") / (F.first("n") * F.first("h") * F.sqrt(F.lit(2.0 * 3.141592653589793)))
    return terms.groupBy(*GROUP, "point_no").agg(F.first(x).alias("x"), density.alias("density"))


#: Curves that a task of :func:`timing_density` holds before it passes them on, and samples it spreads at once.
CURVES, SPREAD = 10_000, 4096


def _curve_sums(points: int) -> Callable:
    """Sums of the kernel terms at every point, for each group that a task meets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        steps = np.arange(points) / (points - 1)

        def passed_on() -> pa.RecordBatch:
            columns = list(zip(*sums)) + [list(sums.values())]
            types = [pa.string(), pa.string(), pa.int64(), *[pa.float64()] * 3, pa.list_(pa.float64())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["run_label", "query_name", "n", "lo", "hi", "h", "sums"])

        for batch in batches:
            for group, rows in batch.to_pandas().groupby(["run_label", "query_name", "n", "lo", "hi", "h"], sort=False, dropna=False)["seconds"]:
                *_, lo, hi, h = group
                total = sums.setdefault(group, np.zeros(points))
                for start in range(0, len(rows), SPREAD):
                    z = (lo + steps * (hi - lo) - rows.to_numpy()[start : start + SPREAD, None]) / h
                    total += np.exp(-0.5 * z * z).sum(axis=0)
            if len(sums) >= CURVES:
                yield passed_on()
                sums.clear()
        if sums:
            yield passed_on()

    return run


#: Evenly spaced quantiles that an approximate figure is read from.
QUANTILE_STEPS = 200


def approx_timing_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p95 and p99 per run and query from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries across tasks, so a group of any size never has to sit
    in one task.  It gives ``QUANTILE_STEPS`` evenly spaced stored samples;
    each figure interpolates between the two around its rank
    ``p * (count - 1)``.  Groups of up to half as many samples are exact,
    larger ones are off by less than one step.
    """
    steps = [i / QUANTILE_STEPS for i in range(1, QUANTILE_STEPS + 1)]
    agg = samples.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("seconds", steps, accuracy).alias("q"),
    )

    def at(p: float) -> Column:
        rank = F.lit(p) * (F.col("count") - 1)
        low, high = (F.element_at("q", F.ceil(QUANTILE_STEPS * (k + 0.5) / F.col("count")).cast("int")) for k in (F.floor(rank), F.ceil(rank)))
        return low + (high - low) * (rank - F.floor(rank))

    return agg.select(*GROUP, "count", at(0.5).alias("p50"), at(0.95).alias("p95"), at(0.99).alias("p99"))


def regression_report(samples: DataFrame) -> DataFrame:
    """Each run against the run before it, per query, with the current run's band.

    For queries with samples in both runs: percent change of the mean (0 when
    the previous mean is not positive), ``Faster`` when the current mean is
    lower else ``Slower``, and the band of the current cv.
    """
    cvs = query_cv(samples).join(run_order(samples), "run_label")
    prev = cvs.select(
        F.col("run_label").alias("previous_label"),
        (F.col("run_seq") + 1).alias("run_seq"),
        "query_name",
        F.col("mean").alias("previous_mean"),
    )
    cur = cvs.select("run_label", "run_seq", "query_name", F.col("mean").alias("current_mean"), "cv")
    j = cur.join(prev, ["run_seq", "query_name"])
    change = F.when(
        F.col("previous_mean") > 0, (F.col("current_mean") - F.col("previous_mean")) / F.col("previous_mean") * 100.0
    ).otherwise(0.0)
    return j.select(
        "run_label", "query_name", "previous_label", "previous_mean", "current_mean",
        change.alias("percent_change"),
        F.when(F.col("current_mean") < F.col("previous_mean"), "Faster").otherwise("Slower").alias("faster_or_slower"),
        band(F.col("cv")).alias("band"),
    )
