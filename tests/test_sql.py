"""The SQL functions agree with the DataFrame functions on the way layer."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from roadgrid import jobs
from roadgrid.functions import geometry as G
from roadgrid.plans import catalogue
from roadgrid.plans import roads as R


@pytest.fixture(scope="module")
def layer(spark):
    ways = jobs.build_ways(spark, data_root("sf0.01"))
    catalogue.expose_way_layer(ways, "osm_data_test")
    return ways


def test_measures_match(spark, layer):
    sql = spark.sql("""
      SELECT id, ST_Length(geometry) AS length, ST_NumPoints(geometry) AS n,
        ST_X(ST_StartPoint(geometry)) AS sx, ST_Y(ST_EndPoint(geometry)) AS ey,
        ST_Envelope(geometry).type AS et, ST_X(ST_Centroid(geometry)) AS cx
      FROM osm_data_test""").collect()
    df = {r["id"]: r for r in layer.select(
        "id", G.line_length("vertices").alias("length"), G.num_points("vertices").alias("n"),
        G.start_point("vertices")["x"].alias("sx"), G.end_point("vertices")["y"].alias("ey"),
        G.envelope("vertices")["type"].alias("et"), G.centroid("vertices")["x"].alias("cx")).collect()}
    assert len(sql) == len(df)
    for r in sql:
        d = df[r["id"]]
        assert r["length"] == pytest.approx(d["length"], rel=1e-12)
        assert (r["n"], r["sx"], r["ey"], r["et"]) == (d["n"], d["sx"], d["ey"], d["et"])
        assert r["cx"] == pytest.approx(d["cx"], rel=1e-12)


def test_window_intersects_matches(spark, layer):
    wkt = "POLYGON((15.94 45.81, 15.95 45.81, 15.95 45.83, 15.94 45.83, 15.94 45.81))"
    sql = {r[0] for r in spark.sql(f"SELECT id FROM osm_data_test WHERE ST_Intersects(geometry, ST_GeomFromWKT('{wkt}'))").collect()}
    assert sql == {r["id"] for r in R.window_filter(layer).collect()}


def test_buffer_area_matches(spark, layer):
    rows = spark.sql("SELECT id, ST_Area(ST_Buffer(geometry, 0.001)) AS a FROM osm_data_test ORDER BY id LIMIT 40").collect()
    ref = {r["id"]: r["buffer_area"] for r in R.way_buffers(layer).collect()}
    for r in rows:
        assert r["a"] == pytest.approx(ref[r["id"]], rel=1e-6)


@pytest.mark.parametrize("a,b,d", [
    ("LINESTRING (0 0, 2 2)", "LINESTRING (0 2, 2 0)", 0.0),
    ("LINESTRING (0 0, 4 0)", "LINESTRING (2 1, 2 5)", 1.0),
    ("LINESTRING (0 0, 1 0)", "LINESTRING (3 0, 4 0)", 2.0),
    ("LINESTRING (0 0, 4 0, 4 4, 0 4, 0 0)", "LINESTRING (1 2, 2 2)", 1.0),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))", "LINESTRING (1 2, 2 2)", 0.0),
])
def test_distance_cases(spark, layer, a, b, d):
    got = spark.sql(f"SELECT ST_Distance(ST_GeomFromWKT('{a}'), ST_GeomFromWKT('{b}'))").first()[0]
    assert got == pytest.approx(d)


def test_catalogue_runs_every_file(spark):
    root = data_root("sf0.001")
    rows = jobs.sql_over_view(spark, root).collect()
    listed = spark.read.parquet(f"{root}/bench_queries.parquet").count()
    assert len(rows) == listed
    assert [r["position"] for r in rows] == sorted(r["position"] for r in rows)


def test_make_line_keeps_the_order_of_its_points(spark, layer):
    row = spark.sql("SELECT ST_AsText(ST_MakeLine(array(ST_Point(3D, 4D), NULL, ST_Point(0D, 0D), ST_Point(1D, 0D)))) AS line").first()
    assert row["line"] == "LINESTRING (3.0 4.0, 0.0 0.0, 1.0 0.0)"
    assert spark.sql("SELECT ST_MakeLine(array(ST_Point(3D, 4D), NULL)) AS line").first()["line"] is None
