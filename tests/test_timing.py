"""Timing analytics agree with DuckDB SQL, plus the runner's hand-computed cases."""

import datetime as dt

import numpy as np
import pytest

from conftest import assert_same_rows, data_root, duck
from roadgrid import jobs
from roadgrid.operators import timing as T
from roadgrid.operators import timing_sql as S

CASES = [
    ("timing_sample_rows", S.TIMING_SAMPLE_ROWS_SQL),
    ("timing_stats", S.TIMING_STATS_SQL),
    ("timing_summary", S.TIMING_SUMMARY_SQL),
    ("baseline_compare", S.BASELINE_COMPARE_SQL),
    ("query_history", S.QUERY_HISTORY_SQL),
    ("query_trend", S.QUERY_TREND_SQL),
    ("run_trend", S.RUN_TREND_SQL),
    ("stability_bands", S.STABILITY_BANDS_SQL),
    ("timing_ranking", S.TIMING_RANKING_SQL),
    ("timing_box_summary", S.TIMING_BOX_SUMMARY_SQL),
    ("timing_density", S.TIMING_DENSITY_SQL),
    ("timing_regression_report", S.TIMING_REGRESSION_REPORT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, sql):
    root = data_root(data)
    got = getattr(jobs, name)(spark, root).collect()
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(got, expected, digits=7)


def _log(spark, rows):
    t0 = dt.datetime(2025, 1, 1)
    data = [
        (i + 1, run, t0 + dt.timedelta(days=day), q, i + 1, sec)
        for i, (run, day, q, sec) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data, "sample_id BIGINT, run_label STRING, run_started_at TIMESTAMP, query_name STRING, execution_no INT, seconds DOUBLE"
    )


def test_runner_statistics_of_one_to_five(spark):
    s = _log(spark, [("r", 0, "q", float(v)) for v in (1, 2, 3, 4, 5)])
    r = T.timing_stats(s).collect()[0]
    assert (r["count"], r["mean"], r["min"], r["max"]) == (5, 3.0, 1.0, 5.0)
    assert r["variance"] == pytest.approx(2.5)
    assert r["stdev"] == pytest.approx(1.581139, abs=1e-6)
    assert r["cv"] == pytest.approx(0.527046, abs=1e-6)
    assert [r["p25"], r["p50"], r["p75"], r["p95"], r["p99"]] == pytest.approx([2, 3, 4, 4.8, 4.96])


def test_one_sample_and_no_samples(spark):
    s = _log(spark, [("r", 0, "q", 2.0)])
    r = T.timing_stats(s).collect()[0]
    assert (r["stdev"], r["variance"], r["cv"]) == (0.0, 0.0, 0.0)
    assert T.timing_stats(s.filter("false")).count() == 0


def test_copies_and_failed_executions_drop_out(spark):
    log = spark.createDataFrame(
        [(1, "r", dt.datetime(2025, 1, 1), "q", 1, 1.0), (1, "r", dt.datetime(2025, 1, 1), "q", 1, 1.0),
         (2, "r", dt.datetime(2025, 1, 1), "q", 2, None), (3, "r", dt.datetime(2025, 1, 1), "q", 3, 3.0)],
        "sample_id BIGINT, run_label STRING, run_started_at TIMESTAMP, query_name STRING, execution_no INT, seconds DOUBLE",
    )
    rows = T.sample_rows(T.clean_samples(log)).orderBy("sample_no").collect()
    assert [(r["sample_no"], r["execution_no"]) for r in rows] == [(1, 1), (2, 3)]


def test_equal_means_and_zero_baseline(spark):
    s = _log(spark, [("a", 0, "q", 0.0), ("b", 1, "q", 0.0), ("a", 0, "z", 1.0), ("b", 1, "z", 1.0)])
    cmp = {r["query_name"]: r for r in T.baseline_compare(s).collect()}
    assert cmp["z"]["faster_or_slower"] == "Slower" and cmp["q"]["percent_change"] == 0.0
    trend = {r["query_name"]: r for r in T.query_trend(s).collect()}
    assert trend["z"]["direction"] == "Faster"
    assert trend["q"]["direction"] is None and trend["q"]["improvement_pct"] is None


def test_bands_at_their_edges(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.05,)], "cv DOUBLE")
    assert [r[0] for r in df.select(T.band(df.cv)).collect()] == ["good", "poor", "excellent"]


def test_approx_quantiles_stay_within_rank_error(spark):
    root = data_root("sf0.01")
    samples = T.clean_samples(spark.read.parquet(f"{root}/timing_samples.parquet"))
    exact = {(r[0], r[1]): sorted(r[2]) for r in samples.groupBy("run_label", "query_name").agg(
        __import__("pyspark.sql.functions", fromlist=["collect_list"]).collect_list("seconds")).collect()}
    for r in T.approx_timing_quantiles(samples).collect():
        vals = exact[(r["run_label"], r["query_name"])]
        n = len(vals)
        assert r["count"] == n
        for p, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            low, high = np.interp([p * (n - 1) - 0.01 * n, p * (n - 1) + 0.01 * n], range(n), vals)
            assert low - 1e-9 <= v <= high + 1e-9


def test_density_shuffles_curves_and_not_samples(spark, monkeypatch):
    monkeypatch.setattr(T, "SPREAD", 7)
    values = np.random.default_rng(3).gamma(2.0, size=5000)
    rows = [("r", "q", float(v)) for v in values] + [("r", "flat", 1.0)] * 3 + [("r", "one", 1.0), ("r", "q", None)]
    found = T.timing_density(spark.createDataFrame(rows, "run_label STRING, query_name STRING, seconds DOUBLE").repartition(3)).orderBy("point_no").collect()
    x, h = np.linspace(values.min(), values.max(), 100), values.std(ddof=1) * len(values) ** -0.2
    expected = np.exp(-0.5 * ((x[:, None] - values) / h) ** 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
    assert [r["query_name"] for r in found] == ["q"] * 100
    assert np.allclose([r["x"] for r in found], x) and np.allclose([r["density"] for r in found], expected)
