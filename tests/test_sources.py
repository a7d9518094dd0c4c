"""Readers and writers: XML tiles, GeoParquet and stored result documents."""

import glob
import json
import os
import statistics
import xml.etree.ElementTree as ET
from datetime import datetime, timezone

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from roadgrid import jobs
from roadgrid.functions import geometry as G
from roadgrid.operators import layers as L
from roadgrid.plans import runs as RUNS
from roadgrid.session import scratch_path
from roadgrid.sources import geoparquet as GP
from roadgrid.sources import run_results as RR


def _etree_entities(xml_texts):
    """Brute-force decoding with the standard library, for comparison."""
    out = {}
    for text in xml_texts:
        try:
            root = ET.fromstring(text.encode())
        except ET.ParseError:
            continue
        for e in root:
            if e.tag not in ("node", "way", "relation"):
                continue
            tags = {t.get("k"): t.get("v") for t in e.findall("tag")}
            loc = None
            if e.tag == "node" and e.get("lat") is not None and e.get("lon") is not None:
                loc = (float(e.get("lon")), float(e.get("lat")))
            refs = types = roles = None
            if e.tag == "way":
                refs = [int(n.get("ref")) for n in e.findall("nd")]
            if e.tag == "relation":
                ms = e.findall("member")
                refs = [int(m.get("ref")) for m in ms]
                types = [m.get("type") for m in ms]
                roles = [m.get("role") for m in ms]
            ts = datetime.strptime(e.get("timestamp"), "%Y-%m-%dT%H:%M:%SZ")
            key = (e.tag, int(e.get("id")), int(e.get("version")))
            out[key] = (loc, tuple(sorted(tags.items())), refs, types, roles, ts)
    return out


def _spark_entities(rows):
    out = {}
    for r in rows:
        loc = None if r["location"] is None else (r["location"]["longitude"], r["location"]["latitude"])
        out[(r["kind"], r["id"], r["version"])] = (
            loc, tuple(sorted(r["tags"].items())), r["refs"], r["ref_types"], r["ref_roles"],
            r["edited_at"].replace(tzinfo=None) if r["edited_at"].tzinfo else r["edited_at"],
        )
    return out


# Tiles made up for the test: escapes, padded values, a hidden node, a repeat
# of one tile under a retry name, and two broken documents.
GOOD = """<?xml version='1.0' encoding='UTF-8'?>
<osm version="0.6">
  <node id="1" version="2" timestamp="2020-01-02T03:04:05Z" lat="45.5" lon="15.5"><tag k="name" v=" Ulica &amp; Šetalište "/><tag k="lit" v="yes "/></node>
  <node id="2" version="1" timestamp="2020-01-02T03:04:05Z" visible="false"/>
  <node id="3" version="1" timestamp="2020-01-02T03:04:05Z" lat="45.6" lon="15.6"/>
  <way id="10" version="3" timestamp="2021-01-01T00:00:00Z"><nd ref="1"/><nd ref="3"/><nd ref="1"/><tag k="highway" v="Residential"/></way>
  <relation id="20" version="1" timestamp="2021-01-01T00:00:00Z"><member type="way" ref="10" role=""/><member type="node" ref="3" role="stop"/></relation>
</osm>
"""
TRUNCATED = GOOD[: GOOD.index("<way") + 25]
BROKEN_END = GOOD.replace("</osm>", "</os")


def _lines(spark):
    return spark.createDataFrame(
        [(1, {"name": "a"}, [dict(x=0.1 + 0.2, y=1e-300), dict(x=-181.5, y=95.0)]),
         (2, {}, [dict(x=15.8558053, y=45.6358578), dict(x=15.8558053, y=45.6358578), dict(x=1.0, y=2.0)])],
        "id BIGINT, tags MAP<STRING, STRING>, vertices ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>",
    )


def test_geoparquet_round_trip_is_bit_exact(spark):
    lines = _lines(spark)
    path = scratch_path(spark, "gp-test")
    GP.write_geoparquet(lines.select("id", "tags", G.line_geometry("vertices").alias("geometry")), path)
    back = {r["id"]: r for r in GP.read_geoparquet(spark, path).collect()}
    for r in lines.collect():
        assert back[r["id"]]["geometry"]["type"] == "LineString"
        assert back[r["id"]]["geometry"]["parts"][0] == r["vertices"]
        assert back[r["id"]]["tags"] == r["tags"]
    b = back[1]["bbox"]
    assert (b["xmin"], b["ymin"], b["xmax"], b["ymax"]) == (-181.5, 1e-300, 0.1 + 0.2, 95.0)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    import pyarrow.parquet as pq
    geo = json.loads(pq.read_metadata(os.path.join(path, files[0])).metadata[b"geo"])
    assert geo["primary_column"] == "geometry" and geo["columns"]["geometry"]["encoding"] == "WKB"
    assert geo["columns"]["geometry"]["geometry_types"] == ["LineString"] and geo["version"]


def test_geoparquet_refuses_existing_target_unless_asked(spark):
    lines = _lines(spark).select("id", "tags", G.line_geometry("vertices").alias("geometry"))
    path = scratch_path(spark, "gp-exists")
    GP.write_geoparquet(lines, path)
    with pytest.raises(FileExistsError):
        GP.write_geoparquet(lines, path)
    GP.write_geoparquet(lines.filter("id = 2"), path, overwrite=True)
    assert [r["id"] for r in GP.read_geoparquet(spark, path).collect()] == [2]


def test_geoparquet_reader_rejects_plain_parquet(spark):
    path = scratch_path(spark, "gp-plain")
    _lines(spark).write.parquet(path)
    with pytest.raises(ValueError, match="GeoParquet"):
        GP.read_geoparquet(spark, path)


def test_reader_decodes_hand_assembled_wkb(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq
    # LINESTRING (0 0, 1 1) and POINT (2 3) in little-endian ISO WKB, written by hand.
    line = bytes.fromhex("010200000002000000" + "00" * 16 + "000000000000f03f" * 2)
    point = bytes.fromhex("0101000000" + "0000000000000040" + "0000000000000840")
    table = pa.table({"id": [1, 2], "geometry": pa.array([line, point], pa.binary())})
    geo = {"version": "1.1.0", "primary_column": "geometry", "columns": {"geometry": {"encoding": "WKB", "geometry_types": []}}}
    table = table.replace_schema_metadata({b"geo": json.dumps(geo).encode()})
    path = scratch_path(spark, "gp-hand")
    os.makedirs(path)
    pq.write_table(table, os.path.join(path, "part-0.parquet"))
    rows = {r["id"]: r["geometry"] for r in GP.read_geoparquet(spark, path).collect()}
    assert rows[1]["type"] == "LineString" and [(p["x"], p["y"]) for p in rows[1]["parts"][0]] == [(0, 0), (1, 1)]
    assert rows[2]["type"] == "Point" and [(p["x"], p["y"]) for p in rows[2]["parts"][0]] == [(2, 3)]


def test_sink_rows_and_layers(spark):
    root = data_root("sf0.001")
    ways = {r["id"]: r["vertices"] for r in L.build_ways(spark.read.parquet(f"{root}/osm_entities.parquet")).collect()}
    rows = jobs.sink_geoparquet(spark, root).collect()
    assert {r["id"] for r in rows} == set(ways)
    for r in rows:
        v = ways[r["id"]]
        assert r["num_points"] == len(v)
        assert (r["xmin"], r["xmax"]) == (min(p["x"] for p in v), max(p["x"] for p in v))
    layers = {r["layer"]: r["rows"] for r in jobs.extract_to_layers(spark, root).collect()}
    assert layers == {"points": L.build_points(spark.read.parquet(f"{root}/osm_entities.parquet")).count(), "ways": len(ways)}


def test_layer_stem_drops_every_extension():
    from roadgrid.plans.extract import layer_stem
    assert layer_stem("/data/europe/croatia-latest.osm.pbf") == "croatia-latest"
    assert layer_stem("tile.osm") == "tile"


# Result documents ------------------------------------------------------------------

def _docs(root):
    files = pd.read_parquet(f"{root}/bench_result_files.parquet")
    good = {}
    for r in files.itertuples():
        try:
            d = json.loads(r.body)
        except json.JSONDecodeError:
            continue
        if isinstance(d, dict) and isinstance(d.get("results"), list):
            good[r.file_path] = (r.modified_at, d)
    return good


def _label(path):
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name else name


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_result_documents_match_json_module(spark, data):
    root = data_root(data)
    docs = _docs(root)
    scanned = jobs.scan_run_results(spark, root).collect()
    expected = []
    for path, (_, d) in docs.items():
        if not d["results"]:
            expected.append((path, _label(path), None, None, None))
        for i, res in enumerate(d["results"], 1):
            expected.append((path, _label(path), i, res.get("query_name"), len(res.get("execution_times") or [])))
    got = [(r["file_path"], r["run_label"], r["result_pos"], r["query_name"], r["execution_count"]) for r in scanned]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    analyzed = {r["file_path"]: r for r in jobs.analyze_run(spark, root).collect()}
    for path, (_, d) in docs.items():
        counted = [x for x in d["results"] if x.get("execution_times")]
        pooled = [t for x in counted for t in x["execution_times"]]
        a = analyzed[path]
        assert a["total_queries"] == len(counted) and a["total_executions"] == len(pooled)
        if pooled:
            assert a["mean"] == pytest.approx(statistics.mean(pooled))
            assert a["median"] == pytest.approx(statistics.median(pooled))
            means = [statistics.mean(x["execution_times"]) for x in counted]
            assert a["fastest_query"] == counted[means.index(min(means))]["query_name"]
            assert a["slowest_query"] == counted[means.index(max(means))]["query_name"]
        else:
            assert a["mean"] is None and a["fastest_query"] is None

    checked = {(r["file_path"], r["result_pos"]): r for r in jobs.check_document_statistics(spark, root).collect()}
    for path, (_, d) in docs.items():
        for i, res in enumerate(d["results"], 1):
            t = res.get("execution_times") or []
            if not t:
                assert (path, i) not in checked
                continue
            c = checked[(path, i)]
            assert c["count"] == len(t) and c["mean"] == pytest.approx(statistics.mean(t))
            st = res.get("statistics") or {}
            if len(st) < 14:
                assert c["consistent"] is False


def test_compare_runs_follows_file_order(spark):
    root = data_root("sf0.1")
    docs = _docs(root)
    order = sorted(docs, key=lambda p: (docs[p][0], p))
    per_query = {}
    for p in order:
        seen = set()
        for res in docs[p][1]["results"]:
            q = res["query_name"]
            if q in seen:
                continue
            seen.add(q)
            per_query.setdefault(q, []).append((res.get("statistics") or {}).get("mean") or 0.0)
    got = {r["query_name"]: r for r in jobs.compare_runs(spark, root).collect()}
    assert set(got) == {q for q, m in per_query.items() if len(m) >= 2}
    for q, r in got.items():
        m = per_query[q]
        assert r["runs"] == len(m) and r["first_mean"] == m[0] and r["last_mean"] == m[-1]


def test_bad_json_is_quarantined(spark):
    # Bodies made up for the test: one valid, one cut short, one of the wrong shape.
    files = spark.createDataFrame(
        [("/r/a.json", datetime(2025, 1, 1), '{"config": {}, "results": []}'),
         ("/r/b.final.json", datetime(2025, 1, 2), '{"config": {}, "results": [{"query_name": "q", "exec'),
         ("/r/c.json", datetime(2025, 1, 3), '{"config": 5}')],
        "file_path STRING, modified_at TIMESTAMP, body STRING",
    )
    assert {r["file_path"] for r in RR.quarantined(files).collect()} == {"/r/b.final.json", "/r/c.json"}
    rows = RUNS.scan_run_results(RR.documents(files)).collect()
    assert len(rows) == 1 and rows[0]["result_pos"] is None and rows[0]["run_label"] == "a"
    assert RR.documents(files).select(RR.run_label(F.lit("/x/y.final.json"))).first()[0] == "y.final"


def test_stats_csv_has_one_headed_file_per_run(spark):
    root = data_root("sf0.01")
    out = scratch_path(spark, "csv-test")
    rows = jobs.sink_stats_csv(spark, root, out_dir=out).collect()
    runs = {r["run_label"] for r in rows}
    dirs = [d for d in os.listdir(out) if d.startswith("run_label=")]
    assert len(dirs) == len(runs)
    for d in dirs:
        csvs = [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".csv")]
        assert len(csvs) == 1
        with open(os.path.join(out, d, csvs[0])) as f:
            assert f.readline().strip() == ",".join(RUNS.STATS_CSV_COLUMNS)


def test_long_lines_fill_a_row_group_with_fewer_rows(spark):
    """A task holds a row group in memory, so it ends by size as well as by rows."""
    path = scratch_path(spark, "long-lines")
    vertices = F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.struct(i.cast("double").alias("x"), F.col("id").cast("double").alias("y")))
    lines = spark.range(0, 4000, 1, 1).select("id", G.line_geometry(vertices).alias("geometry"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        folder = GP.write_geoparquet(lines, path)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    (file,) = glob.glob(f"{folder}/*.parquet")
    groups = pq.ParquetFile(file).metadata
    assert groups.num_row_groups >= 2 and groups.num_rows == 4000
