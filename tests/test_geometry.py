"""Geometry column functions on hand-computed cases."""

import math

import pytest
from pyspark.sql import functions as F

from roadgrid.functions import geometry as G

LINE = "ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>"


def line_df(spark, lines):
    return spark.createDataFrame([(i, [dict(x=float(x), y=float(y)) for x, y in l]) for i, l in enumerate(lines)],
                                 f"id INT, v {LINE}")


def test_length_centroid_envelope(spark):
    df = line_df(spark, [[(0, 0), (3, 0), (3, 4)], [(0, 0), (3, 0)], [(1, 1), (1, 1)], [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]])
    b = G.bounds("v")
    rows = df.select(
        G.line_length("v").alias("len"), G.centroid("v").alias("c"),
        G.envelope_type(b["xmin"], b["ymin"], b["xmax"], b["ymax"]).alias("t"),
        G.envelope("v").alias("e"), G.num_points("v").alias("n"),
    ).collect()
    assert [r["len"] for r in rows] == [7.0, 3.0, 0.0, 16.0]
    assert rows[0]["c"]["x"] == pytest.approx(2.357142857) and rows[0]["c"]["y"] == pytest.approx(1.142857143)
    assert (rows[1]["c"]["x"], rows[1]["c"]["y"]) == (1.5, 0.0)
    assert (rows[2]["c"]["x"], rows[2]["c"]["y"]) == (1.0, 1.0)
    assert (rows[3]["c"]["x"], rows[3]["c"]["y"]) == (2.0, 2.0)
    assert [r["t"] for r in rows] == ["POLYGON", "LINESTRING", "POINT", "POLYGON"]
    assert rows[0]["e"]["type"] == "Polygon" and [(p["x"], p["y"]) for p in rows[0]["e"]["parts"][0]] == [
        (0, 0), (0, 4), (3, 4), (3, 0), (0, 0)]
    assert [r["n"] for r in rows] == [3, 2, 2, 5]


@pytest.mark.parametrize("line,expected", [
    ([(-1, 1), (3, 1)], True),      # crosses with no vertex inside
    ([(0.5, 0.5), (1, 1)], True),   # contained
    ([(2, 2), (3, 3)], True),       # touches a corner
    ([(1.5, 3), (3, 1.5)], False),  # only the boxes overlap
    ([(-1, -1), (3, -1), (3, 3), (-1, 3), (-1, -1)], False),  # a closed line encloses nothing
])
def test_intersects_box(spark, line, expected):
    df = line_df(spark, [line])
    assert df.select(G.intersects_box("v", 0, 0, 2, 2)).collect()[0][0] is expected


@pytest.mark.parametrize("a,b,d", [
    ([(0, 0), (2, 2)], [(0, 2), (2, 0)], 0.0),
    ([(0, 0), (4, 0)], [(2, 1), (2, 5)], 1.0),
    ([(0, 0), (1, 0)], [(3, 0), (4, 0)], 2.0),
    ([(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 2), (2, 2)], 1.0),
])
def test_line_distance(spark, a, b, d):
    df = spark.createDataFrame([([dict(x=float(x), y=float(y)) for x, y in a], [dict(x=float(x), y=float(y)) for x, y in b])],
                               f"a {LINE}, b {LINE}")
    assert df.select(G.line_distance("a", "b")).collect()[0][0] == pytest.approx(d)


def test_wkt_round_trip_is_exact(spark):
    vals = [15.8558053, 45.6358578, 0.1 + 0.2, 1e-7, -181.5, 95.0, 123456789.123]
    pts = [dict(x=vals[i], y=vals[(i + 3) % len(vals)]) for i in range(len(vals))]
    df = spark.createDataFrame([(pts,)], f"v {LINE}")
    g = df.select(G.line_geometry("v").alias("g"))
    back = g.select(G.from_wkt(G.to_wkt("g")).alias("p")).collect()[0]["p"]
    assert back["type"] == "LineString"
    assert [(p["x"], p["y"]) for p in back["parts"][0]] == [(p["x"], p["y"]) for p in pts]


def test_from_wkt_shapes_and_malformed(spark):
    # Texts made up for the test, including broken ones.
    texts = ["POINT (1 2)", "LINESTRING (0 0, 1 1, 2 0)", "POLYGON ((0 0, 2 0, 2 2, 0 0), (0.5 0.5, 1 0.5, 1 1, 0.5 0.5))",
             "LINESTRING (0 0)", "POINT (1)", "CIRCLE (1 2)", "LINESTRING (0 0, 1 x)", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    rows = df.select(G.from_wkt("t").alias("g")).collect()
    kinds = [r["g"]["type"] if r["g"] else None for r in rows]
    assert kinds == ["Point", "LineString", "Polygon", None, None, None, None, None]
    area = df.select(G.area(G.from_wkt("t")).alias("a")).collect()
    assert area[2]["a"] == pytest.approx(2.0 - 0.125) and area[1]["a"] == 0.0


def test_area_of_square_ring(spark):
    df = spark.createDataFrame([("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))",)], "t STRING")
    assert df.select(G.area(G.from_wkt("t"))).collect()[0][0] == 16.0
