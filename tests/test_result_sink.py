"""Result documents written from a timing log read back to the same figures."""

import json
import os

import pytest

from conftest import assert_same_rows, data_root
from roadgrid import jobs
from roadgrid.operators import timing as T
from roadgrid.plans import runs as RUNS
from roadgrid.session import scratch_path
from roadgrid.sources import run_results as RR
from roadgrid.sources.result_sink import write_result_documents


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_documents_round_trip_to_timing_stats(spark, data):
    root = data_root(data)
    samples = T.clean_samples(spark.read.parquet(f"{root}/timing_samples.parquet"))
    folder = write_result_documents(RUNS.result_documents(samples), scratch_path(spark, "docs"))
    docs = RR.documents(RR.read_result_files(spark, f"{folder}/*.json"))
    stored = RUNS.results(docs).select(
        "run_label", "r.query_name", "r.statistics.count", "r.statistics.mean", "r.statistics.median",
        "r.statistics.stdev", "r.statistics.variance", "r.statistics.min", "r.statistics.max", "r.statistics.range",
        "r.statistics.p25", "r.statistics.p50", "r.statistics.p75", "r.statistics.p95", "r.statistics.p99",
        "r.statistics.coefficient_of_variation",
    )
    assert_same_rows(stored.collect(), T.timing_stats(samples).collect(), digits=12)

    times = {(r["run_label"], r["query_name"]): r["execution_times"]
             for r in RUNS.results(docs).select("run_label", "r.query_name", "r.execution_times").collect()}
    numbered = {}
    for r in T.sample_rows(samples).orderBy("sample_no").collect():
        numbered.setdefault((r["run_label"], r["query_name"]), []).append(r["seconds"])
    assert times == numbered
    assert {os.path.basename(r["file_path"]) for r in docs.select("file_path").collect()} == {
        f"{r['run_label']}.json" for r in samples.select("run_label").distinct().collect()}


def test_results_follow_execution_order_and_config_is_stored(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    log = spark.createDataFrame(
        [(1, "run_a", t0, "zeta", "q/zeta.sql", 1, t0, 1.0), (2, "run_a", t0, "alpha", "q/alpha.sql", 1, t0 + dt.timedelta(seconds=5), 3.0),
         (3, "run_a", t0, "zeta", "q/zeta.sql", 2, t0 + dt.timedelta(seconds=9), 2.0)],
        "sample_id BIGINT, run_label STRING, run_started_at TIMESTAMP, query_name STRING, query_file STRING, "
        "execution_no INT, recorded_at TIMESTAMP, seconds DOUBLE",
    )
    config = {"benchmark": {"num_runs": 2, "warmup_runs": 1}, "dataset": {"path": "ways", "format": "parquet", "view_name": "osm_data"}}
    doc = json.loads(RUNS.result_documents(log, config).collect()[0]["body"])
    assert [r["query_name"] for r in doc["results"]] == ["zeta", "alpha"]
    assert doc["results"][0]["execution_times"] == [1.0, 2.0]
    assert doc["results"][0]["statistics"]["median"] == 1.5
    assert doc["config"]["benchmark"] == {"num_runs": 2, "warmup_runs": 1}


def test_existing_document_is_not_overwritten(spark):
    docs = spark.createDataFrame([("r1.json", '{"results": []}')], "file_name STRING, body STRING")
    folder = write_result_documents(docs, scratch_path(spark, "docs"))
    again = spark.createDataFrame([("r1.json", '{"results": [1]}')], "file_name STRING, body STRING")
    with pytest.raises(Exception, match="already exists"):
        write_result_documents(again, folder)
    assert open(f"{folder}/r1.json").read() == '{"results": []}'
    write_result_documents(again, folder, overwrite=True)
    assert open(f"{folder}/r1.json").read() == '{"results": [1]}'
    assert sorted(os.listdir(folder)) == ["r1.json"]


def test_sink_job_reads_back_every_run(spark):
    root = data_root("odd")
    got = jobs.sink_run_results(spark, root)
    samples = T.clean_samples(spark.read.parquet(f"{root}/timing_samples.parquet"))
    assert got.count() == samples.select("run_label", "query_name").distinct().count()
