"""What jobs write besides their result, and inputs stored as folders, empty or skewed."""

import glob
import gzip
import logging
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from roadgrid import jobs
from roadgrid.operators import layers as L
from roadgrid.plans import extract as EX
from roadgrid.plans import roads as R
from roadgrid.session import scratch_path
from roadgrid.sources import geoparquet as GP


@pytest.fixture(scope="module")
def split_root(spark):
    """Tables stored as folders of several part files, one tile and one result file of them broken for the test."""
    root = scratch_path(spark, "split")
    for name in ("timing_samples", "osm_entities", "bench_result_files", "osm_xml_extracts"):
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    tiles = spark.read.parquet(f"{root}/osm_xml_extracts.parquet").limit(1)
    tiles.withColumns({"extract_id": F.lit(-1).cast("long"), "xml": F.lit("<osm><node id=")}).write.mode("append").parquet(f"{root}/osm_xml_extracts.parquet")
    files = spark.read.parquet(f"{root}/bench_result_files.parquet").limit(1)
    files.withColumns({"file_path": F.lit("broken.json"), "body": F.lit('{"config": ')}).write.mode("append").parquet(f"{root}/bench_result_files.parquet")
    return root


@pytest.mark.parametrize("stream, batch", [(jobs.timing_stats_stream, jobs.timing_stats), (jobs.points_stream, jobs.build_points), (jobs.run_results_stream, jobs.scan_run_results)])
def test_streams_read_tables_stored_as_folders(spark, split_root, stream, batch):
    assert stream(spark, split_root).count() == batch(spark, split_root).count() > 0


def test_scans_write_what_they_reject(spark, split_root):
    out = scratch_path(spark, "rejects")
    jobs.scan_osm_xml(spark, split_root, f"{out}/xml")
    assert -1 in [r["extract_id"] for r in spark.read.parquet(f"{out}/xml").collect()]
    jobs.scan_run_results(spark, split_root, f"{out}/results")
    assert "broken.json" in [r["file_path"] for r in spark.read.parquet(f"{out}/results").collect()]


def test_run_reports_write_their_tables(spark, split_root):
    out = scratch_path(spark, "reports")
    first = jobs.run_configs(spark, split_root).first()["file_path"]
    jobs.analyze_run(spark, split_root, f"{out}/a", baseline=first)
    assert glob.glob(f"{out}/a/stats/run_label=*/*.csv")
    assert "faster_or_slower" in spark.read.parquet(f"{out}/a/baseline").columns
    jobs.compare_runs(spark, split_root, f"{out}/c")
    assert spark.read.parquet(f"{out}/c/history").count() and spark.read.parquet(f"{out}/c/trend").count()


def test_dropped_entities_are_logged(spark, split_root, caplog):
    with caplog.at_level(logging.WARNING):
        dropped = [r for r in jobs.audit_dropped_entities(spark, split_root).collect() if r["dropped"]]
    assert dropped and len([m for m in caplog.messages if m.startswith("dropping")]) == len(dropped)


def test_lanes_order_reads_any_white_space_and_leading_zeros(spark):
    lanes = {1: "3", 2: "\t4 ", 3: "0000000000000000000000005", 4: "two", 5: "99999999999", 6: "-1", 7: "2147483647", 8: "2;3"}
    rows = [(i, {"name": "n", "lanes": v}, [(0.0, 0.0), (1.0, 0.0)]) for i, v in lanes.items()]
    ways = spark.createDataFrame(rows, "id BIGINT, tags MAP<STRING, STRING>, vertices ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>")
    assert [r["id"] for r in R.ways_by_lanes(ways).collect()][:5] == [7, 3, 2, 1, 6]


def test_an_extract_without_ways_gives_an_empty_layer(spark, split_root):
    nodes = spark.read.parquet(f"{split_root}/osm_entities.parquet").where("kind = 'node'")
    out = scratch_path(spark, "no-ways")
    assert {r["layer"]: r["rows"] > 0 for r in EX.extract_to_layers(nodes, out, "x.osm").collect()} == {"points": True, "ways": False}
    assert GP.read_geoparquet(spark, f"{out}/x_ways").columns == GP.read_geoparquet(spark, f"{out}/x_points").columns


def test_a_failed_write_can_be_tried_again(spark, split_root):
    layer = EX.points_for_layer(spark.read.parquet(f"{split_root}/osm_entities.parquet"))
    target = scratch_path(spark, "retry")
    with pytest.raises(Exception, match="stop here"):
        GP.write_geoparquet(layer.withColumn("bad", F.raise_error(F.lit("stop here")).cast("int")), target)
    GP.write_geoparquet(layer, target)
    assert GP.read_geoparquet(spark, target, decode=False).count() == layer.count()


def test_a_node_of_very_many_ways_is_split_over_tasks(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(old, ("64k", "32k", "-1")):
            spark.conf.set(k, v)
        others = F.when(F.col("id") % 50 == 0, F.array(F.col("id") % 200 + 100)).otherwise(F.array().cast("array<bigint>"))
        ways = spark.range(400_000).select("id", F.concat(F.array(F.lit(7).cast("bigint")), others).alias("refs")).repartition(8)
        kind = "kind STRING, id BIGINT, location STRUCT<longitude: DOUBLE, latitude: DOUBLE>, tags MAP<STRING, STRING>, refs ARRAY<BIGINT>, version INT"
        nodes = L.located_nodes(spark.createDataFrame([("node", i, (1.0, 2.0), {}, None, 1) for i in range(300)], kind))
        built = L.resolve_way_vertices(ways, nodes)
        assert built.collect()
        assert "skew=true" in built._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_xml_files_become_layers(spark):
    """A made-up map file, plain and compressed."""
    folder = scratch_path(spark, "xml-files")
    os.makedirs(folder)
    text = ('<osm version="0.6"><node id="1" version="1" lat="1" lon="2"/><node id="2" version="1" lat="1" lon="3"/>'
            '<way id="5" version="1"><nd ref="1"/><nd ref="2"/><tag k="highway" v="path"/></way></osm>')
    for name, opener in (("a.osm", open), ("b.osm.gz", gzip.open)):
        with opener(f"{folder}/{name}", "wt") as f:
            f.write(text)
        written = EX.file_to_layers(spark, f"{folder}/{name}", f"{folder}/out")
        assert dict(written.collect()) == {"points": 2, "ways": 1}
    assert GP.read_geoparquet(spark, f"{folder}/out/b_ways").first()["tags"] == {"highway": "path"}
    with pytest.raises(ValueError):
        EX.file_to_layers(spark, f"{folder}/c.shp", f"{folder}/out")
