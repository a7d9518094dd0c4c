"""Layers ordered by place: nothing is lost and a window meets few files."""

import glob

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roadgrid.functions import geometry as G
from roadgrid.operators.clustering import cluster_by_place, curve_position
from roadgrid.plans import roads
from roadgrid.session import scratch_path
from roadgrid.sources import geoparquet as GP


def test_curve_visits_quarters_one_after_the_other(spark):
    places = spark.createDataFrame([(-90.0, -45.0), (90.0, -45.0), (-90.0, 45.0), (90.0, 45.0), (-181.5, -95.0), (400.0, 95.0)], "x DOUBLE, y DOUBLE")
    found = [r[0] / 4**19 for r in places.select(curve_position(F.col("x"), F.col("y"))).collect()]
    assert [int(f) for f in found] == [0, 1, 2, 3, 0, 3] and found[4] == 0 and found[5] * 4**19 == 4**20 - 1


def test_a_window_skips_most_files_of_a_stored_layer(spark, capsys):
    rng = np.random.default_rng(7)
    starts = np.column_stack([rng.uniform(13, 19, 8000), rng.uniform(42, 46, 8000)])
    # Every hundredth way goes on to a location that does not exist.
    ends = np.where(np.arange(8000)[:, None] % 100 == 0, [-181.5, 95.0], starts + 0.001)
    rows = [(i, {"name": str(i)}, [tuple(map(float, a)), tuple(map(float, b))]) for i, (a, b) in enumerate(zip(starts, ends))]
    ways = spark.createDataFrame([*rows, (9000, None, None)], "id BIGINT, tags MAP<STRING, STRING>, vertices ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>")
    ordered = cluster_by_place(ways, G.bounds("vertices"), files=32)
    assert ordered.columns == ways.columns and ordered.count() == 8001
    path, box = scratch_path(spark, "clustered"), (15.0, 44.0, 15.2, 44.2)
    GP.write_geoparquet(ordered.where("id < 9000").select("id", "tags", G.line_geometry("vertices").alias("geometry")), path)
    met = total = 0
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.read_metadata(name)
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            columns = {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}
            met += columns["bbox.xmin"].min <= box[2] and columns["bbox.xmax"].max >= box[0] and columns["bbox.ymin"].min <= box[3] and columns["bbox.ymax"].max >= box[1]
            total += 1
    assert total >= 30 and met <= total / 4
    found = roads.stored_window_filter(spark, path, box)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, roads.window_filter(ways, box).collect())) != []
    found.explain("formatted")
    assert "LessThanOrEqual(bbox.xmin,15.2)" in capsys.readouterr().out
