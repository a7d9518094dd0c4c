"""Planar geometry as Spark column expressions.

A line is an ``ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>`` of vertices in order
(x = longitude, y = latitude).  All measures are planar, in the units of the
coordinates (degrees for map data).  Every function here builds a Spark
expression, so the work stays in the JVM and Catalyst sees through it; NULL in
gives NULL out.

The tagged geometry type used at format boundaries is
``STRUCT<type: STRING, parts: ARRAY<ARRAY<STRUCT<x, y>>>>``: a Point is one
part holding one vertex, a LineString one part, a Polygon its shell followed
by its holes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERTEX_TYPE = "STRUCT<x: DOUBLE, y: DOUBLE>"
VERTICES_TYPE = f"ARRAY<{VERTEX_TYPE}>"
GEOMETRY_TYPE = f"STRUCT<type: STRING, parts: ARRAY<ARRAY<{VERTEX_TYPE}>>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(x, y) -> Column:
    """A vertex from an x (longitude) and a y (latitude) column."""
    return F.struct(_col(x).cast("double").alias("x"), _col(y).cast("double").alias("y"))


def num_points(vertices) -> Column:
    """Number of vertices, repeats included."""
    return F.size(_col(vertices))


def start_point(vertices) -> Column:
    """First vertex of a line, NULL for an empty one."""
    return F.try_element_at(_col(vertices), F.lit(1))


def end_point(vertices) -> Column:
    """Last vertex of a line, NULL for an empty one."""
    return F.try_element_at(_col(vertices), F.lit(-1))


def _segments(vertices: Column, fn) -> Column:
    """Apply ``fn(a, b)`` to each consecutive vertex pair; empty for < 2 vertices."""
    n = F.size(vertices)
    return F.when(
        n >= 2,
        F.zip_with(F.slice(vertices, 1, n - 1), F.slice(vertices, 2, n - 1), fn),
    ).otherwise(F.array().cast(f"ARRAY<DOUBLE>"))


def _seg_len(a: Column, b: Column) -> Column:
    dx = b["x"] - a["x"]
    dy = b["y"] - a["y"]
    return F.sqrt(dx * dx + dy * dy)


def line_length(vertices) -> Column:
    """Sum of the Euclidean lengths of the segments, in coordinate units."""
    v = _col(vertices)
    n = F.size(v)
    return F.when(
        v.isNotNull(),
        F.aggregate(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            F.lit(0.0),
            lambda acc, i: acc
            + F.when(i < n, _seg_len(F.element_at(v, i), F.element_at(v, i + 1))).otherwise(0.0),
        ),
    )


def bounds(vertices) -> Column:
    """Bounding box ``STRUCT<xmin, ymin, xmax, ymax>`` of the vertices."""
    v = _col(vertices)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def envelope_type(xmin, ymin, xmax, ymax) -> Column:
    """Shape a bounding rectangle collapses to: POINT, LINESTRING or POLYGON."""
    flat_x = _col(xmin) == _col(xmax)
    flat_y = _col(ymin) == _col(ymax)
    return (
        F.when(flat_x & flat_y, F.lit("POINT"))
        .when(flat_x | flat_y, F.lit("LINESTRING"))
        .otherwise(F.lit("POLYGON"))
    )


def envelope(vertices) -> Column:
    """The bounding rectangle as a tagged geometry.

    A flat rectangle collapses to a LineString (one extent zero) or a Point
    (both zero); otherwise it is the closed ring xmin ymin, xmin ymax,
    xmax ymax, xmax ymin, xmin ymin.
    """
    b = bounds(vertices)
    lo = point(b["xmin"], b["ymin"])
    hi = point(b["xmax"], b["ymax"])
    kind = envelope_type(b["xmin"], b["ymin"], b["xmax"], b["ymax"])
    ring = F.array(
        lo,
        point(b["xmin"], b["ymax"]),
        hi,
        point(b["xmax"], b["ymin"]),
        lo,
    )
    parts = (
        F.when(kind == "POINT", F.array(F.array(lo)))
        .when(kind == "LINESTRING", F.array(F.array(lo, hi)))
        .otherwise(F.array(ring))
    )
    type_name = (
        F.when(kind == "POINT", F.lit("Point"))
        .when(kind == "LINESTRING", F.lit("LineString"))
        .otherwise(F.lit("Polygon"))
    )
    return F.when(_col(vertices).isNotNull(), F.struct(type_name.alias("type"), parts.alias("parts")))


def centroid(vertices) -> Column:
    """Length-weighted mean of segment midpoints; a zero-length line gives its first vertex."""
    v = _col(vertices)
    n = F.size(v)
    zero = F.struct(F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"), F.lit(0.0).alias("sl"))

    def step(acc, i):
        a = F.element_at(v, i)
        b = F.element_at(v, i + 1)
        seg = _seg_len(a, b)
        return F.struct(
            (acc["sx"] + seg * (a["x"] + b["x"]) / 2.0).alias("sx"),
            (acc["sy"] + seg * (a["y"] + b["y"]) / 2.0).alias("sy"),
            (acc["sl"] + seg).alias("sl"),
        )

    sums = F.aggregate(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), zero,
                       lambda acc, i: F.when(i < n, step(acc, i)).otherwise(acc))
    first = F.element_at(v, 1)
    return F.when(
        n >= 1,
        F.when(
            sums["sl"] > 0,
            point(sums["sx"] / sums["sl"], sums["sy"] / sums["sl"]),
        ).otherwise(point(first["x"], first["y"])),
    )


def line_geometry(vertices) -> Column:
    """Wrap a vertex array as a tagged LineString."""
    v = _col(vertices)
    return F.when(v.isNotNull(), F.struct(F.lit("LineString").alias("type"), F.array(v).alias("parts")))


def point_geometry(x, y) -> Column:
    """A tagged Point from two coordinate columns."""
    return F.struct(F.lit("Point").alias("type"), F.array(F.array(point(x, y))).alias("parts"))


def geometry_vertices(geometry) -> Column:
    """All vertices of the first part of a tagged geometry (a line's vertices)."""
    return F.try_element_at(_col(geometry)["parts"], F.lit(1))


def intersects_box(vertices, xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """True when the line shares at least one point with the closed rectangle.

    A vertex inside counts, as does a segment that crosses or touches the
    rectangle with no vertex inside.  A segment and an axis-aligned rectangle
    are disjoint exactly when their boxes are, or when all four corners lie
    strictly on one side of the segment's line (separating axis test).
    """
    v = _col(vertices)
    n = F.size(v)
    corners = [(xmin, ymin), (xmin, ymax), (xmax, ymin), (xmax, ymax)]

    def seg_hits(a, b):
        box = (
            (F.least(a["x"], b["x"]) <= xmax)
            & (F.greatest(a["x"], b["x"]) >= xmin)
            & (F.least(a["y"], b["y"]) <= ymax)
            & (F.greatest(a["y"], b["y"]) >= ymin)
        )
        dx = b["x"] - a["x"]
        dy = b["y"] - a["y"]
        sides = [dx * (cy - a["y"]) - dy * (cx - a["x"]) for cx, cy in corners]
        all_pos = sides[0] > 0
        all_neg = sides[0] < 0
        for s in sides[1:]:
            all_pos = all_pos & (s > 0)
            all_neg = all_neg & (s < 0)
        return box & ~(all_pos | all_neg)

    def vertex_in(p):
        return (p["x"] >= xmin) & (p["x"] <= xmax) & (p["y"] >= ymin) & (p["y"] <= ymax)

    segment_hit = F.exists(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: (i < n) & seg_hits(F.element_at(v, i), F.element_at(v, i + 1)),
    )
    return F.exists(v, vertex_in) | segment_hit


def point_segment_distance(px, py, ax, ay, bx, by) -> Column:
    """Distance from point p to segment ab (a point when a = b)."""
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / len2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    qx = ax + t * dx
    qy = ay + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_segment(ax, ay, bx, by, px, py) -> Column:
    return (
        (F.least(ax, bx) <= px) & (px <= F.greatest(ax, bx))
        & (F.least(ay, by) <= py) & (py <= F.greatest(ay, by))
    )


def segments_intersect(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """True when closed segments ab and cd share a point (touching included)."""
    o1 = _orient(ax, ay, bx, by, cx, cy)
    o2 = _orient(ax, ay, bx, by, dx, dy)
    o3 = _orient(cx, cy, dx, dy, ax, ay)
    o4 = _orient(cx, cy, dx, dy, bx, by)
    proper = (o1 != o2) & (o3 != o4) & (o1 * o2 <= 0) & (o3 * o4 <= 0)
    touch = (
        ((o1 == 0) & _on_segment(ax, ay, bx, by, cx, cy))
        | ((o2 == 0) & _on_segment(ax, ay, bx, by, dx, dy))
        | ((o3 == 0) & _on_segment(cx, cy, dx, dy, ax, ay))
        | ((o4 == 0) & _on_segment(cx, cy, dx, dy, bx, by))
    )
    return proper | touch


def segment_distance(ax, ay, bx, by, cx, cy, dx, dy) -> Column:
    """Smallest distance between closed segments ab and cd; 0 when they meet."""
    return F.when(segments_intersect(ax, ay, bx, by, cx, cy, dx, dy), F.lit(0.0)).otherwise(
        F.least(
            point_segment_distance(ax, ay, cx, cy, dx, dy),
            point_segment_distance(bx, by, cx, cy, dx, dy),
            point_segment_distance(cx, cy, ax, ay, bx, by),
            point_segment_distance(dx, dy, ax, ay, bx, by),
        )
    )


def line_distance(a_vertices, b_vertices) -> Column:
    """Smallest planar distance between two lines (all segment pairs).

    This is the direct form for a pair of rows; the distance join computes the
    same value segment by segment without building all pairs of one row.
    """
    a = _col(a_vertices)
    b = _col(b_vertices)
    na = F.size(a)
    nb = F.size(b)

    def seg_idx(n):
        return F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))

    def pair_min(i):
        p = F.element_at(a, i)
        q = F.element_at(a, F.least(i + 1, na))
        return F.array_min(
            F.transform(
                seg_idx(nb),
                lambda j: segment_distance(
                    p["x"], p["y"], q["x"], q["y"],
                    F.element_at(b, j)["x"], F.element_at(b, j)["y"],
                    F.element_at(b, F.least(j + 1, nb))["x"], F.element_at(b, F.least(j + 1, nb))["y"],
                ),
            )
        )

    return F.array_min(F.transform(seg_idx(na), pair_min))


def ring_area(ring) -> Column:
    """Absolute shoelace area of a closed ring, measured from its first vertex."""
    r = _col(ring)
    n = F.size(r)
    o = F.element_at(r, 1)

    def term(i):
        a = F.element_at(r, i)
        b = F.element_at(r, i + 1)
        return (a["x"] - o["x"]) * (b["y"] - o["y"]) - (b["x"] - o["x"]) * (a["y"] - o["y"])

    total = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(i < n, term(i)).otherwise(0.0),
    )
    return F.abs(total) / 2.0


def area(geometry) -> Column:
    """Area of a tagged geometry: shell less holes for a Polygon, 0 otherwise."""
    g = _col(geometry)
    parts = g["parts"]
    shell = ring_area(F.element_at(parts, 1))
    holes = F.aggregate(
        F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))), lambda r: ring_area(r)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    hole_total = F.when(F.size(parts) > 1, holes).otherwise(F.lit(0.0))
    return F.when(g.isNull(), F.lit(None).cast("double")).when(
        g["type"] == "Polygon", shell - hole_total
    ).otherwise(F.lit(0.0))


def _fmt(c: Column) -> Column:
    """Shortest round-trip decimal text of a double."""
    return c.cast("string")


def _coords_text(vertices: Column) -> Column:
    return F.array_join(F.transform(vertices, lambda p: F.concat_ws(" ", _fmt(p["x"]), _fmt(p["y"]))), ", ")


def to_wkt(geometry) -> Column:
    """WKT text of a tagged Point, LineString or Polygon."""
    g = _col(geometry)
    parts = g["parts"]
    rings = F.array_join(F.transform(parts, lambda r: F.concat(F.lit("("), _coords_text(r), F.lit(")"))), ", ")
    first = F.element_at(parts, 1)
    return (
        F.when(g["type"] == "Point", F.concat(F.lit("POINT ("), _coords_text(first), F.lit(")")))
        .when(g["type"] == "LineString", F.concat(F.lit("LINESTRING ("), _coords_text(first), F.lit(")")))
        .when(g["type"] == "Polygon", F.concat(F.lit("POLYGON ("), rings, F.lit(")")))
    )


_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_PAIR = rf"\s*({_NUM})\s+({_NUM})\s*"


def from_wkt(text) -> Column:
    """Parse POINT, LINESTRING or POLYGON WKT text into the tagged geometry.

    Coordinates are parsed with Spark's exact decimal-to-double conversion, so
    the shortest round-trip text of a double gives back that double.
    Malformed text gives NULL.
    """
    t = F.trim(_col(text))
    upper = F.upper(t)
    kind = (
        F.when(upper.rlike(r"^POINT\s*\("), F.lit("Point"))
        .when(upper.rlike(r"^LINESTRING\s*\("), F.lit("LineString"))
        .when(upper.rlike(r"^POLYGON\s*\("), F.lit("Polygon"))
    )
    body = F.regexp_extract(t, r"^[A-Za-z]+\s*\((.*)\)\s*$", 1)

    def parse_ring(ring_text):
        pairs = F.split(ring_text, ",")
        return F.transform(
            pairs,
            lambda p: F.struct(
                F.regexp_extract(p, rf"^{_PAIR}$", 1).try_cast("double").alias("x"),
                F.regexp_extract(p, rf"^{_PAIR}$", 2).try_cast("double").alias("y"),
            ),
        )

    ring_texts = F.regexp_extract_all(body, F.lit(r"\(([^()]*)\)"), 1)
    parts = (
        F.when(kind == "Polygon", F.transform(ring_texts, parse_ring))
        .otherwise(F.array(parse_ring(body)))
    )
    valid_pairs = F.forall(parts, lambda r: (F.size(r) > 0) & F.forall(r, lambda p: p["x"].isNotNull() & p["y"].isNotNull()))
    well_formed = (
        kind.isNotNull()
        & valid_pairs
        & F.when(kind == "Point", F.size(F.element_at(parts, 1)) == 1)
        .when(kind == "LineString", F.size(F.element_at(parts, 1)) >= 2)
        .otherwise((F.size(parts) >= 1) & ~body.rlike(r"^\s*$"))
    )
    return F.when(well_formed, F.struct(kind.alias("type"), parts.alias("parts")))
