"""Bucketed ranks and percentiles agree with Spark's ``percentile`` aggregate and ``row_number`` window."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from roadgrid.operators import timing as T

PS = [0.0, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]


@pytest.fixture(scope="module")
def skewed(spark):
    """One hot group with most rows, tiny groups, a NULL key, NULL and tied values."""
    rnd = random.Random(7)
    rows = [("hot", None if i % 97 == 0 else rnd.choice([rnd.random(), 0.5])) for i in range(30000)]
    rows += [("one", 1.0), ("two", 2.0), ("two", 2.0), ("three", 5.0), ("three", -1.0), ("three", 0.0)]
    rows += [(None, 3.0), (None, 4.0), ("nulls", None)]
    return spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(6)


def plain_percentiles(df, keys, value, ps):
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.percentile(value, F.array(*[F.lit(p) for p in ps])).alias("percentiles"))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_timing_jobs_match_the_aggregate(spark, data):
    samples = T.clean_samples(spark.read.parquet(f"{data_root(data)}/timing_samples.parquet"))
    ps = [0.25, 0.5, 0.75, 0.95, 0.99]
    expected = plain_percentiles(samples, T.GROUP, "seconds", ps).collect()
    stats = T.timing_stats(samples).select(*T.GROUP, F.array("p25", "p50", "p75", "p95", "p99").alias("percentiles"))
    assert_same_rows(stats.collect(), expected, digits=9)
    boxes = T.timing_box_summary(samples).select(*T.GROUP, F.array("q1", "median", "q3").alias("percentiles"))
    assert_same_rows(boxes.collect(), plain_percentiles(samples, T.GROUP, "seconds", ps[:3]).collect(), digits=9)
    number = F.row_number().over(Window.partitionBy(*T.GROUP).orderBy("execution_no", "sample_id"))
    numbered = samples.select(*T.GROUP, number.alias("sample_no"), "execution_no", "seconds")
    assert_same_rows(T.sample_rows(samples).collect(), numbered.collect())
