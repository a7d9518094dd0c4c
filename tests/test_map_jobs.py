"""Road graph, point-to-way distances, map files and SQL results against plain Python."""

from __future__ import annotations

import json
import math
import re
import struct
import xml.etree.ElementTree as ET
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import data_root

from roadgrid import jobs
from roadgrid.operators import layers, road_graph
from roadgrid.plans import benchmark, extract

ENTITIES = "id BIGINT, kind STRING, location STRUCT<longitude: DOUBLE, latitude: DOUBLE>, tags MAP<STRING, STRING>, refs ARRAY<BIGINT>, version INT"


def lines(root: str):
    """Located nodes and, for each way, the ids of its located nodes in order."""
    best = {}
    for e in pq.read_table(f"{root}/osm_entities.parquet", columns=["id", "kind", "location", "refs", "version"]).to_pylist():
        key = (e["kind"], e["id"])
        if key not in best or e["version"] > best[key]["version"]:
            best[key] = e
    nodes = {}
    for (kind, i), e in best.items():
        at = e["location"] or {}
        if kind == "node" and at.get("longitude") is not None and at.get("latitude") is not None:
            nodes[i] = (at["longitude"], at["latitude"])
    return nodes, {i: [r for r in e["refs"] or [] if r in nodes] for (kind, i), e in best.items() if kind == "way"}


def graph(nodes, ways):
    ways = {w: [r for n, r in enumerate(refs) if not n or refs[n - 1] != r] for w, refs in ways.items()}
    ways = {w: refs for w, refs in ways.items() if len(refs) >= 2}
    uses = Counter(r for refs in ways.values() for r in refs)
    stops = {r for r, n in uses.items() if n > 1} | {refs[i] for refs in ways.values() for i in (0, -1)}
    edges, parent = {}, {s: s for s in stops}

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for w, refs in ways.items():
        start, length, number = refs[0], 0.0, 1
        for a, b in zip(refs, refs[1:]):
            length += math.dist(nodes[a], nodes[b])
            if b in stops:
                edges[w, number] = (start, b, length)
                low, high = sorted((root(start), root(b)))
                parent[high] = low
                start, length, number = b, 0.0, number + 1
    return {k: (*v, root(v[0])) for k, v in edges.items()}


def assert_graph(rows, expected):
    got = {(r["way_id"], r["edge_no"]): r for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    for key, (a, b, length, part) in expected.items():
        r = got[key]
        assert (r["from_node"], r["to_node"], r["component"]) == (a, b, part)
        assert r["length"] == pytest.approx(length, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_road_graph_equals_plain_python(spark, folder):
    root = data_root(folder)
    assert_graph(jobs.build_road_graph(spark, root).collect(), graph(*lines(root)))


def test_road_graph_of_odd_ways(spark):
    nodes = {i: (float(i), 0.0) for i in range(1, 9)}
    ways = {1: [1, 2, 3], 2: [3, 4, 4, 5, 3], 3: [6, 6], 4: [7, 8, 7], 5: [], 6: [2, 99, 8]}
    rows = [(i, "node", at, {}, None, 1) for i, at in nodes.items()] + [(w, "way", None, {}, refs, 1) for w, refs in ways.items()]
    known = {w: [r for r in refs if r in nodes] for w, refs in ways.items()}
    assert_graph(road_graph.build_road_graph(spark.createDataFrame(rows, ENTITIES)).collect(), graph(nodes, known))
    assert road_graph.build_road_graph(spark.createDataFrame([], ENTITIES)).collect() == []


def near(nodes, ways, d):
    ids, at = np.array(list(nodes)), np.array(list(nodes.values()))
    found = {}
    for w, refs in ways.items():
        if len(refs) < 2:
            continue
        best = np.full(len(ids), np.inf)
        for a, b in zip(refs, refs[1:]):
            p, u = np.array(nodes[a]), np.subtract(nodes[b], nodes[a])
            t = np.clip((at - p) @ u / (u @ u), 0, 1) if u.any() else np.zeros(len(ids))
            best = np.minimum(best, np.hypot(*(at - p - t[:, None] * u).T))
        found |= {(int(ids[i]), w): best[i] for i in np.flatnonzero(best < d)}
    return found


@pytest.mark.parametrize("d", [0.001, 0.03])
def test_points_near_ways_equal_plain_python(spark, d):
    root = data_root("sf0.001")
    rows = jobs.way_pairs_within(spark, root, d).collect()
    expected = near(*lines(root), d)
    got = {(r["point_id"], r["way_id"]): r["distance"] for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-9) for k, v in expected.items())


def xml_layers(content: bytes):
    """The rows of a well-formed XML map file."""
    best = {}
    for e in ET.fromstring(content):
        key = (e.tag, int(e.get("id", 0)))
        if e.tag in ("node", "way") and (key not in best or int(e.get("version")) > int(best[key].get("version"))):
            best[key] = e
    tags = {k: {t.get("k"): t.get("v") for t in e.iter("tag")} for k, e in best.items()}
    nodes = {i: (float(e.get("lon")), float(e.get("lat"))) for (kind, i), e in best.items() if kind == "node" and e.get("lon") and e.get("lat")}
    rows = {("points", i): (tags["node", i], [at]) for i, at in nodes.items()}
    for (kind, i), e in best.items():
        line = [nodes[int(n.get("ref"))] for n in e.iter("nd") if int(n.get("ref")) in nodes]
        if kind == "way" and len(line) >= 2:
            rows["ways", i] = (tags[kind, i], line)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_map_files_to_layers(spark, tmp_path, folder):
    files = pq.read_table(f"{data_root(folder)}/map_files.parquet").to_pylist()
    out = str(tmp_path / "maps")
    rows = jobs.map_files_to_layers(spark, data_root(folder), out).collect()
    got = {f["file_id"]: {} for f in files}
    for r in rows:
        assert (r["layer"], r["id"]) not in got[r["file_id"]]
        got[r["file_id"]][r["layer"], r["id"]] = (r["tags"], [tuple(v) for v in r["vertices"]])
    damaged = {r["file_id"] for r in spark.read.parquet(f"{out}/_damaged").collect()}
    unsupported = {r["file_id"] for r in spark.read.parquet(f"{out}/_unsupported").collect()}
    assert unsupported == {f["file_id"] for f in files if not f["file_path"].endswith((".osm", ".pbf"))}
    for f in files:
        if f["file_path"].endswith(".osm"):
            try:
                expected = xml_layers(f["content"])
            except ET.ParseError:
                expected = {}
                assert f["file_id"] in damaged
            assert got[f["file_id"]] == expected
        elif f["file_path"].endswith(".pbf"):
            at = 0
            while at < len(f["content"]):
                size = struct.unpack(">I", f["content"][at : at + 4])[0]
                header = f["content"][at + 4 : at + 4 + size]
                # Field 3 comes last in these headers and gives the size of the block.
                value = sum((b & 127) << 7 * n for n, b in enumerate(re.search(rb"\x18([\x80-\xff]*[\x00-\x7f])\Z", header, re.S)[1]))
                at += 4 + size + value
            assert (f["file_id"] in damaged) == (at != len(f["content"]))
            assert bool(got[f["file_id"]]) == (f["file_id"] not in damaged)
        if f["file_id"] not in damaged | unsupported:
            stem = f["file_path"].split("/")[-1].split(".")[0]
            assert all(list(Path(out, str(f["file_id"]), f"{stem}_{layer}").glob("*.parquet")) for layer in ("points", "ways"))
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.map_files_to_layers(spark, data_root(folder), out)


def test_map_files_without_a_readable_file(spark, tmp_path):
    # Made-up contents: cut XML, bytes that are no map, an empty file and another ending.
    rows = [(1, "a.osm", b"<osm><node id='1'"), (2, "b.pbf", b"\x00\x00\x00\xffno map"), (3, "c.pbf", b""), (4, "d.txt", b"x"), (5, "e.osm", None)]
    files = spark.createDataFrame(rows, "file_id BIGINT, file_path STRING, content BINARY")
    assert extract.map_files_to_layers(files, str(tmp_path / "maps")).collect() == []
    assert {r["file_id"] for r in spark.read.parquet(str(tmp_path / "maps/_damaged")).collect()} == {1, 2, 3, 5}


def test_spatial_sql_results(spark):
    root = data_root("sf0.001")
    nodes, ways = lines(root)
    chords = {w: math.dist(nodes[refs[0]], nodes[refs[-1]]) for w, refs in ways.items() if len(refs) >= 2}
    rows = jobs.spatial_sql_results(spark, root).where("query_name = 's01_chord'").collect()
    assert {r["id"]: pytest.approx(r["value"], abs=1e-12) for r in rows} == chords


def test_benchmark_writes_its_document(spark, tmp_path):
    ways = layers.build_ways(spark.read.parquet(f"{data_root('sf0.001')}/osm_entities.parquet"))
    texts = [("b", "2.sql", "SELECT id, ST_Length(geometry) FROM osm_data"), ("a", "1.sql", "SELECT count(*) FROM osm_data"), ("c", "3.sql", "SELECT 1")]
    catalogue = spark.createDataFrame(texts, "query_name STRING, query_file STRING, sql_text STRING")
    rows = benchmark.run_benchmark(ways, catalogue, str(tmp_path), num_runs=3, warmup_runs=1, names=["a", "b"], with_plans=True, with_memory=True).collect()
    assert [(r["query_name"], r["execution_count"], r["result_rows"]) for r in rows] == [("a", 3, 1), ("b", 3, ways.count())]
    assert all(0 < r["min_s"] <= r["median_s"] <= r["p95_s"] <= r["max_s"] for r in rows)
    document = json.loads((tmp_path / "benchmark.json").read_text())
    assert document["config"]["benchmark"] == {"num_runs": 3, "warmup_runs": 1}
    for r, result in zip(rows, document["results"]):
        assert len(result["execution_times"]) == 3 == len(result["memory_stats"]) == result["statistics"]["count"]
        assert result["statistics"]["mean"] == r["mean_s"] and "Physical Plan" in result["query_plan"]


def test_map_files_with_negative_ids(spark, tmp_path):
    node = b"<osm><node id='1' version='1' lat='2.0' lon='3.0'/></osm>"
    files = spark.createDataFrame([(-7, "a.osm", node), (8, "a.osm", node)], "file_id BIGINT, file_path STRING, content BINARY")
    rows = extract.map_files_to_layers(files, str(tmp_path / "maps")).collect()
    assert sorted((r["file_id"], r["layer"], r["id"]) for r in rows) == [(-7, "points", 1), (8, "points", 1)]


def test_map_files_take_as_many_jobs_however_many_they_are(spark, tmp_path):
    way = b"<osm><node id='1' version='1' lat='2.0' lon='3.0'/><node id='2' version='1' lat='%d.0' lon='3.0'/><way id='1' version='1'><nd ref='1'/><nd ref='2'/></way></osm>"

    def jobs_for(count: int) -> int:
        files = spark.createDataFrame([(i, "a.osm", way % (i + 3)) for i in range(count)], "file_id BIGINT, file_path STRING, content BINARY")
        spark.sparkContext.setJobGroup(f"maps-{count}", "layers of map files")
        rows = extract.map_files_to_layers(files, str(tmp_path / f"maps-{count}")).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        ends = {r["file_id"]: [tuple(v) for v in r["vertices"]] for r in rows if r["layer"] == "ways"}
        assert ends == {i: [(3.0, 2.0), (3.0, i + 3.0)] for i in range(count)} and len(rows) == 3 * count
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"maps-{count}"))

    assert 0 < jobs_for(9) <= jobs_for(2) + 3


def test_relation_members_without_types(spark):
    from roadgrid.operators import layers

    schema = ("id BIGINT, kind STRING, location STRUCT<longitude: DOUBLE, latitude: DOUBLE>, tags MAP<STRING, STRING>, refs ARRAY<BIGINT>,"
              " ref_types ARRAY<STRING>, version INT, edited_at TIMESTAMP")
    entities = spark.createDataFrame([(1, "relation", None, {}, [5, 6, 5], None, 1, None), (2, "relation", None, {}, [5, 5], ["way"], 1, None)], schema)
    ways = spark.createDataFrame([(5, [(0.0, 0.0), (1.0, 0.0)])], "id BIGINT, vertices ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>")
    rows = layers.relation_members(entities, ways).collect()
    assert sorted((r["id"], r["member_pos"], r["ref_type"] or "") for r in rows) == [(1, 1, ""), (1, 3, ""), (2, 1, "way"), (2, 2, "")]
