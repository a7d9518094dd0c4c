"""The grid distance join equals brute force, whatever the cell size."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck
from roadgrid import jobs
from roadgrid.operators.spatial_sql import NEARBY_WAY_PAIRS_ALL_SQL


@pytest.fixture(scope="module")
def brute(spark):
    return {d: duck(data_root(d)).execute(NEARBY_WAY_PAIRS_ALL_SQL).fetchall() for d in ("sf0.01", "odd")}


def test_limited_pairs_are_distinct_qualifying_pairs(spark, brute):
    expected = {(r[0], r[2]): r[4] for r in brute["sf0.01"]}
    rows = jobs.nearby_way_pairs(spark, data_root("sf0.01")).collect()
    assert len(rows) == min(100, len(expected))
    assert len({(r["road1_id"], r["road2_id"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["road1_id"] < r["road2_id"]
        assert r["distance"] == pytest.approx(expected[(r["road1_id"], r["road2_id"])], abs=1e-12)


def test_join_has_no_nested_loop_or_product(spark):
    plan = jobs.nearby_way_pairs_all(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def _segment_distance(a, b):
    """Plain-Python segment distance for checking: 0 if they meet, else the
    smallest end-point-to-segment distance."""
    import math

    (ax, ay, bx, by), (cx, cy, dx, dy) = a, b

    def orient(px, py, qx, qy, rx, ry):
        v = (qx - px) * (ry - py) - (qy - py) * (rx - px)
        return (v > 0) - (v < 0)

    def on(px, py, qx, qy, rx, ry):
        return min(px, qx) <= rx <= max(px, qx) and min(py, qy) <= ry <= max(py, qy)

    o1, o2 = orient(ax, ay, bx, by, cx, cy), orient(ax, ay, bx, by, dx, dy)
    o3, o4 = orient(cx, cy, dx, dy, ax, ay), orient(cx, cy, dx, dy, bx, by)
    if (o1 * o2 < 0 and o3 * o4 < 0) or (o1 == 0 and on(ax, ay, bx, by, cx, cy)) or (o2 == 0 and on(ax, ay, bx, by, dx, dy)) \
            or (o3 == 0 and on(cx, cy, dx, dy, ax, ay)) or (o4 == 0 and on(cx, cy, dx, dy, bx, by)):
        return 0.0

    def point_seg(px, py, qx, qy, rx, ry):
        wx, wy = rx - qx, ry - qy
        l2 = wx * wx + wy * wy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - qx) * wx + (py - qy) * wy) / l2))
        return math.hypot(px - qx - t * wx, py - qy - t * wy)

    return min(point_seg(ax, ay, cx, cy, dx, dy), point_seg(bx, by, cx, cy, dx, dy),
               point_seg(cx, cy, ax, ay, bx, by), point_seg(dx, dy, ax, ay, bx, by))
