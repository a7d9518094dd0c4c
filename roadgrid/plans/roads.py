"""Road queries over a way layer (``id, tags, vertices``).

Each function takes the way layer as a DataFrame and returns the query's
table.  Tag lookups are exact: case and white space matter, a missing key is
NULL and an empty string is a value.  Lengths are planar, in degrees, and are
computed once per row before any aggregate.  Limits without an order return
any qualifying rows; no result is sorted only to make a limit repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.functions import geometry as G
from roadgrid.sources import geoparquet as GP

MAJOR_CLASSES = ("primary", "secondary", "tertiary")
# Window of the fixed spatial filter: x 15.94-15.95, y 45.81-45.83 (closed).
WINDOW_BOX = (15.94, 45.81, 15.95, 45.83)


def _tag(key: str):
    return F.col("tags")[key]


def _measured(ways: DataFrame) -> DataFrame:
    return ways.withColumn("length", G.line_length("vertices"))


def count_ways(ways: DataFrame) -> DataFrame:
    """Number of built ways, whatever their tags."""
    return ways.agg(F.count(F.lit(1)).alias("total_roads"))


def length_totals(ways: DataFrame) -> DataFrame:
    """Count of ways and the sum, mean and maximum of their lengths."""
    m = ways.select(G.line_length("vertices").alias("length"))
    return m.agg(
        F.count(F.lit(1)).alias("road_count"),
        F.sum("length").alias("total_length"),
        F.avg("length").alias("avg_length"),
        F.max("length").alias("max_length"),
    )


def length_by_class(ways: DataFrame) -> DataFrame:
    """Ways and total length per non-NULL highway value, most frequent first."""
    m = ways.select(_tag("highway").alias("highway_type"), G.line_length("vertices").alias("length"))
    return (
        m.filter(F.col("highway_type").isNotNull())
        .groupBy("highway_type")
        .agg(F.count(F.lit(1)).alias("road_count"), F.sum("length").alias("total_length"))
        .orderBy(F.col("road_count").desc())
    )


def lit_ways(ways: DataFrame) -> DataFrame:
    """Ways whose lit tag is exactly ``yes``."""
    return ways.filter(_tag("lit") == "yes").select(
        "id",
        _tag("name").alias("road_name"),
        _tag("highway").alias("highway_type"),
        _tag("lit").alias("lighting"),
        G.line_length("vertices").alias("length"),
    )


def length_by_surface(ways: DataFrame) -> DataFrame:
    """Ways, total and mean length per non-NULL surface value, longest total first."""
    m = ways.select(_tag("surface").alias("surface_type"), G.line_length("vertices").alias("length"))
    return (
        m.filter(F.col("surface_type").isNotNull())
        .groupBy("surface_type")
        .agg(
            F.count(F.lit(1)).alias("road_count"),
            F.sum("length").alias("total_length"),
            F.avg("length").alias("avg_length"),
        )
        .orderBy(F.col("total_length").desc())
    )


def named_envelopes(ways: DataFrame, limit: int | None = 100) -> DataFrame:
    """Bounding rectangle, its collapsed shape and length of named ways (any ``limit``)."""
    named = ways.filter(_tag("name").isNotNull())
    if limit is not None:
        named = named.limit(limit)
    b = G.bounds("vertices")
    return named.select(
        "id",
        _tag("name").alias("road_name"),
        b["xmin"].alias("xmin"),
        b["ymin"].alias("ymin"),
        b["xmax"].alias("xmax"),
        b["ymax"].alias("ymax"),
        G.envelope_type(b["xmin"], b["ymin"], b["xmax"], b["ymax"]).alias("envelope_type"),
        G.line_length("vertices").alias("length"),
    )


def major_ways(ways: DataFrame, classes=MAJOR_CLASSES) -> DataFrame:
    """Primary, secondary and tertiary ways with name and ref, longest first."""
    return (
        ways.filter(_tag("highway").isin(*classes))
        .select(
            "id",
            _tag("name").alias("road_name"),
            _tag("highway").alias("highway_type"),
            _tag("ref").alias("road_ref"),
            G.line_length("vertices").alias("length"),
        )
        .orderBy(F.col("length").desc())
    )


def named_centroids(ways: DataFrame, limit: int | None = 100) -> DataFrame:
    """Centroid and length of named ways (any ``limit``)."""
    named = ways.filter(_tag("name").isNotNull())
    if limit is not None:
        named = named.limit(limit)
    c = G.centroid("vertices")
    return named.select(
        "id",
        _tag("name").alias("road_name"),
        c["x"].alias("centroid_x"),
        c["y"].alias("centroid_y"),
        G.line_length("vertices").alias("length"),
    )


def lanes_number(text):
    """Lanes text read as a whole number: optional sign, surrounding white space
    ignored, within INT range; anything else is NULL."""
    sign = F.regexp_extract(text, r"^\s*([+-]?)[0-9]+\s*$", 1)
    digits = F.regexp_extract(text, r"^\s*[+-]?0*([0-9]+)\s*$", 1)
    as_long = F.when(F.length(digits).between(1, 10), F.concat(sign, digits).try_cast("bigint"))
    return F.when(as_long.between(-2147483648, 2147483647), as_long.cast("int"))


def ways_by_lanes(ways: DataFrame) -> DataFrame:
    """Named ways with a lanes tag, most lanes first; unreadable lanes last."""
    m = ways.filter(_tag("name").isNotNull() & _tag("lanes").isNotNull()).select(
        "id",
        _tag("name").alias("road_name"),
        _tag("highway").alias("highway_type"),
        _tag("lanes").alias("num_lanes"),
        G.line_length("vertices").alias("length"),
    )
    return m.orderBy(lanes_number(F.col("num_lanes")).desc_nulls_last())


def class_profile(ways: DataFrame) -> DataFrame:
    """Per non-NULL highway value: length statistics and lit and asphalt counts."""
    m = ways.select(
        _tag("highway").alias("highway_type"),
        (_tag("lit") == "yes").alias("is_lit"),
        (_tag("surface") == "asphalt").alias("is_asphalt"),
        G.line_length("vertices").alias("length"),
    )
    return (
        m.filter(F.col("highway_type").isNotNull())
        .groupBy("highway_type")
        .agg(
            F.count(F.lit(1)).alias("segment_count"),
            F.sum("length").alias("total_length"),
            F.avg("length").alias("avg_length"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
            F.count_if(F.coalesce(F.col("is_lit"), F.lit(False))).alias("lit_count"),
            F.count_if(F.coalesce(F.col("is_asphalt"), F.lit(False))).alias("asphalt_count"),
        )
        .orderBy(F.col("total_length").desc())
    )


def window_filter(ways: DataFrame, box=WINDOW_BOX) -> DataFrame:
    """Ways sharing at least one point with the closed rectangle ``box``.

    The cheap bounding-box comparison runs first (and is pushed into a
    GeoParquet scan when the layer carries its ``bbox``); the exact vertex
    and segment test runs only on its survivors.
    """
    xmin, ymin, xmax, ymax = box
    b = G.bounds("vertices")
    boxed = ways.select("id", "tags", "vertices", b.alias("b")).filter(
        (F.col("b.xmin") <= xmax) & (F.col("b.xmax") >= xmin) & (F.col("b.ymin") <= ymax) & (F.col("b.ymax") >= ymin)
    )
    return boxed.filter(G.intersects_box("vertices", xmin, ymin, xmax, ymax)).select(
        "id",
        _tag("name").alias("road_name"),
        _tag("highway").alias("highway_type"),
        G.line_length("vertices").alias("length"),
    )


def stored_window_filter(spark: SparkSession, path: str, box=WINDOW_BOX) -> DataFrame:
    """:func:`window_filter` over a way layer written as GeoParquet.

    The scan skips files and row groups whose boxes lie outside the window,
    and only ways whose own box meets it are decoded.
    """
    xmin, ymin, xmax, ymax = box
    rows = GP.read_geoparquet(spark, path, decode=False).filter(
        (F.col("bbox.xmin") <= xmax) & (F.col("bbox.xmax") >= xmin) & (F.col("bbox.ymin") <= ymax) & (F.col("bbox.ymax") >= ymin)
    )
    return window_filter(rows.select("id", "tags", GP.decode_wkb("geometry")["parts"][0].alias("vertices")), box)


def way_endpoints(ways: DataFrame, limit: int | None = 100) -> DataFrame:
    """First and last vertex and length of any ``limit`` ways."""
    rows = ways if limit is None else ways.limit(limit)
    s = G.start_point("vertices")
    e = G.end_point("vertices")
    return rows.select(
        "id",
        _tag("name").alias("road_name"),
        s["x"].alias("start_x"),
        s["y"].alias("start_y"),
        e["x"].alias("end_x"),
        e["y"].alias("end_y"),
        G.line_length("vertices").alias("length"),
    )


def most_complex_ways(ways: DataFrame, limit: int = 100, min_points: int = 10) -> DataFrame:
    """The ``limit`` ways with the most vertices among those with more than ``min_points``.

    ``avg_segment_length`` divides the length by the vertex count, not the
    segment count.  Ways tied at the cut-off go by ascending id, so the
    answer is repeatable.  Runs as a per-partition top-k followed by one
    merge.
    """
    m = ways.select(
        "id",
        _tag("name").alias("road_name"),
        _tag("highway").alias("highway_type"),
        G.num_points("vertices").alias("num_points"),
        "vertices",
    ).filter(F.col("num_points") > min_points)
    top = m.orderBy(F.col("num_points").desc(), F.col("id")).limit(limit)
    return top.select(
        "id",
        "road_name",
        "highway_type",
        "num_points",
        G.line_length("vertices").alias("length"),
        (G.line_length("vertices") / F.col("num_points")).alias("avg_segment_length"),
    ).orderBy(F.col("num_points").desc(), F.col("id"))


def way_lengths(ways: DataFrame) -> DataFrame:
    """Vertex count and planar length of every way."""
    return ways.select("id", G.num_points("vertices").alias("num_points"), G.line_length("vertices").alias("length"))


def way_envelopes(ways: DataFrame) -> DataFrame:
    """Bounding rectangle of every way and the shape it collapses to when flat."""
    b = G.bounds("vertices")
    return ways.select(
        "id",
        b["xmin"].alias("xmin"),
        b["ymin"].alias("ymin"),
        b["xmax"].alias("xmax"),
        b["ymax"].alias("ymax"),
        G.envelope_type(b["xmin"], b["ymin"], b["xmax"], b["ymax"]).alias("envelope_type"),
    )


def way_centroids(ways: DataFrame) -> DataFrame:
    """Length-weighted centroid of every way."""
    c = G.centroid("vertices")
    return ways.select("id", c["x"].alias("centroid_x"), c["y"].alias("centroid_y"))


def way_start_end_points(ways: DataFrame) -> DataFrame:
    """First and last vertex and vertex count of every way."""
    s = G.start_point("vertices")
    e = G.end_point("vertices")
    return ways.select(
        "id",
        s["x"].alias("start_x"),
        s["y"].alias("start_y"),
        e["x"].alias("end_x"),
        e["y"].alias("end_y"),
        G.num_points("vertices").alias("num_points"),
    )


BUFFER_RADIUS = 0.001


def way_buffers(ways: DataFrame, radius: float = BUFFER_RADIUS) -> DataFrame:
    """Buffer area (round caps and joins, holes excluded) and length of every way."""
    from roadgrid.functions.buffer_udf import buffer_area
    from roadgrid.session import ship_package

    ship_package(ways.sparkSession)
    return ways.select("id", G.line_length("vertices").alias("length"), buffer_area("vertices", radius).alias("buffer_area"))


def major_way_buffers(ways: DataFrame, radius: float = BUFFER_RADIUS, limit: int | None = 50,
                      classes=MAJOR_CLASSES) -> DataFrame:
    """Buffer polygon (WKT) and its area for any ``limit`` major ways.

    The limit is applied before buffering, so only those rows are buffered.
    """
    from roadgrid.functions.buffer_udf import buffer_wkt_and_area
    from roadgrid.session import ship_package

    ship_package(ways.sparkSession)
    rows = ways.filter(_tag("highway").isin(*classes))
    if limit is not None:
        rows = rows.limit(limit)
    b = buffer_wkt_and_area("vertices", radius)
    return rows.select("id", _tag("name").alias("road_name"), "vertices", b.alias("b")).select(
        "id", "road_name", F.col("b.wkt").alias("buffer_geom"),
        G.line_length("vertices").alias("original_length"), F.col("b.area").alias("buffer_area"),
    )


def geometries_from_wkt(texts: DataFrame, id_col: str = "id", kind_col: str = "kind", text_col: str = "wkt") -> DataFrame:
    """Parse a column of WKT texts; report type, vertex count and first and last vertex.

    Malformed text gives NULL geometry fields.  Parsing is exact: the
    shortest round-trip text of a double gives back that double.
    """
    g = G.from_wkt(F.col(text_col))
    v = G.geometry_vertices(g)
    first = G.start_point(v)
    last = G.end_point(v)
    return texts.select(
        F.col(id_col).alias("id"),
        F.col(kind_col).alias("kind"),
        g["type"].alias("geometry_type"),
        F.when(g.isNotNull(), G.num_points(v)).cast("int").alias("num_points"),
        first["x"].alias("first_x"),
        first["y"].alias("first_y"),
        last["x"].alias("last_x"),
        last["y"].alias("last_y"),
    )
