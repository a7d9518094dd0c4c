"""Extract-to-layer jobs: decoded or XML extracts to GeoParquet layers.

The entity table is read once per layer job; the point and way layers are
written by the committed GeoParquet sink, so a retried task never leaves a
duplicate file, and an existing target is an error unless overwrite is
asked.  Each job reports the rows written per layer.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.functions import geometry as G
from roadgrid.operators import entities as E
from roadgrid.operators.clustering import cluster_by_place
from roadgrid.operators import layers as L
from roadgrid.session import stored
from roadgrid.sources import geoparquet as GP
from roadgrid.sources import osm_pbf as P
from roadgrid.sources import osm_xml as X

log = logging.getLogger(__name__)


def layer_stem(source_name: str) -> str:
    """Name of a source without folders and without every extension
    (``europe/croatia.osm.pbf`` gives ``croatia``)."""
    base = re.split(r"[/\\]", source_name.rstrip("/"))[-1]
    return base.split(".", 1)[0] or base


def points_for_layer(entities: DataFrame) -> DataFrame:
    pts = L.build_points(entities)
    return pts.select("id", "tags", G.point_geometry(F.col("x"), F.col("y")).alias("geometry"))


def ways_for_layer(entities: DataFrame, files: int | None = None) -> DataFrame:
    """The way layer as it is written: ordered by place, so that window queries skip most of it."""
    ways = cluster_by_place(L.build_ways(entities), G.bounds("vertices"), files)
    return ways.select("id", "tags", G.line_geometry("vertices").alias("geometry"))


def _written(spark: SparkSession, path: str) -> int:
    return GP.read_geoparquet(spark, path, decode=False).count()


def extract_to_layers(entities: DataFrame, out_dir: str, source_name: str, overwrite: bool = False) -> DataFrame:
    """Write ``<stem>_points`` and ``<stem>_ways`` below ``out_dir``.

    Dropped nodes, ways and relations are counted per kind and logged.
    Returns ``(layer, rows)`` with the rows found in each written layer.
    """
    spark = entities.sparkSession
    stem = layer_stem(source_name)
    E.audit_dropped_entities(entities, warn=True)
    points_path = f"{out_dir.rstrip('/')}/{stem}_points"
    ways_path = f"{out_dir.rstrip('/')}/{stem}_ways"
    for p in (points_path, ways_path):
        if GP._exists(p) and not overwrite:
            raise FileExistsError(f"layer target already exists: {p}")
    GP.write_geoparquet(points_for_layer(entities), points_path, overwrite=overwrite)
    GP.write_geoparquet(ways_for_layer(entities), ways_path, overwrite=overwrite)
    counts = [("points", _written(spark, points_path)), ("ways", _written(spark, ways_path))]
    return spark.createDataFrame(counts, "layer STRING, rows BIGINT")


def xml_extract_to_layers(
    documents: DataFrame, out_dir: str, source_name: str, overwrite: bool = False, quarantine_dir: str | None = None
) -> DataFrame:
    """Parse XML tiles, quarantine malformed ones, and write their layers.

    Entity versions repeated across tiles count once and the highest
    version of each entity wins (as in any decoded extract).
    """
    bad = X.quarantined(documents, keys=tuple(k for k in ("extract_id", "file_name") if k in documents.columns))
    if quarantine_dir is not None:
        bad.write.mode("errorifexists").parquet(quarantine_dir)
    n_bad = bad.count()
    if n_bad:
        log.warning("quarantined %d malformed XML documents", n_bad)
    entities = stored(X.entities_from_documents(documents), "decoded-entities")
    return extract_to_layers(entities, out_dir, source_name, overwrite=overwrite)


def file_to_layers(
    spark: SparkSession, path: str, out_dir: str, overwrite: bool = False, quarantine_dir: str | None = None
) -> DataFrame:
    """Write the layers of a map file, read by its extension: ``.pbf``, or ``.osm`` and ``.xml`` (also compressed).

    The layers take their names from the file's.  Other extensions raise ``ValueError``.
    """
    if re.search(r"\.pbf$", path, re.IGNORECASE):
        return extract_to_layers(stored(P.read_pbf(spark, path), "decoded-entities"), out_dir, path, overwrite=overwrite)
    if re.search(r"\.(osm|xml)(\.gz|\.bz2)?$", path, re.IGNORECASE):
        return xml_extract_to_layers(X.read_xml_files(spark, path), out_dir, path, overwrite=overwrite, quarantine_dir=quarantine_dir)
    raise ValueError(f"no reader for map file: {path}")


def features_by_file(entities: DataFrame) -> DataFrame:
    """Both layers of many extracts, each from its own entities alone: ``file_id, layer, id, tags, vertices``.

    Ids are unique only within a file, so the layers are built with ids that name the file too.
    """

    def named(i: Column) -> Column:
        return F.struct("file_id", i.alias("id"))

    own = entities.withColumns({"id": named(F.col("id")), "refs": F.transform("refs", named)})
    points = L.build_points(own).select("id", "tags", F.array(F.struct("x", "y")).alias("vertices"))
    layers = points.withColumn("layer", F.lit("points")).unionByName(L.build_ways(own).withColumn("layer", F.lit("ways")))
    return layers.select("id.file_id", "layer", "id.id", "tags", "vertices")


def map_files_to_layers(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the point and way layer of every map file in a table ``file_id, file_path, content``.

    Paths ending in ``.osm`` are read as XML and those in ``.pbf`` as binary.
    A file's layers are ``<out_dir>/<file_id>/<stem>_points`` and ``_ways``,
    built from its own entities alone and written even when empty; an existing
    target fails the job.  Damaged files add nothing and are listed in
    ``<out_dir>/_damaged``, files with another ending in ``<out_dir>/_unsupported``.

    All files are decoded in one pass, and their layers built and written in
    another, however many there are.  Returns the written rows of all files:
    ``file_id, layer, id, tags, vertices``.
    """
    spark, out = files.sparkSession, out_dir.rstrip("/")
    is_xml, is_pbf = F.col("file_path").endswith(".osm"), F.col("file_path").endswith(".pbf")
    xml = X.document_entities(files.where(is_xml).select("file_id", F.col("content").cast("string").alias("xml")), keys=("file_id",))
    xml = xml.withColumn("damaged", ~F.col("well_formed")).drop("well_formed")
    decoded = P.entities_from_contents(files.where(is_pbf)).select(xml.columns).unionByName(xml)
    path = f"{out}/_entities"
    decoded.write.parquet(path)
    entities = spark.read.schema(decoded.schema).parquet(path)

    listed = files.select("file_id", "file_path")
    damaged = entities.where("damaged").select("file_id").distinct()
    listed.where(is_xml | is_pbf).join(damaged, "file_id", "left_semi").write.parquet(f"{out}/_damaged")
    listed.where(~(is_xml | is_pbf)).write.parquet(f"{out}/_unsupported")

    # One name for each file reaches the driver, as each file has datasets of its own.
    good = listed.where(is_xml | is_pbf).join(damaged, "file_id", "left_anti").collect()
    if not good:
        return spark.createDataFrame([], "file_id BIGINT, layer STRING, id BIGINT, tags MAP<STRING, STRING>, vertices ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>")
    stems = {file["file_id"]: f"{file['file_id']}/{layer_stem(file['file_path'])}" for file in good}
    targets = spark.createDataFrame(list(stems.items()), "file_id BIGINT, target STRING")
    features = features_by_file(entities.where(F.col("kind").isNotNull())).join(targets, "file_id")
    rows = features.select(F.concat_ws("_", "target", "layer").alias("dataset"), "id", "tags", "vertices")
    clustered = cluster_by_place(rows, G.bounds("vertices"), within=("dataset",))
    geometry = F.when(F.col("dataset").endswith("_points"), G.point_geometry(F.col("vertices")[0]["x"], F.col("vertices")[0]["y"])).otherwise(G.line_geometry("vertices"))
    GP.write_datasets(clustered.select("dataset", "id", "tags", geometry.alias("geometry")), out, [f"{stem}_{layer}" for stem in stems.values() for layer in ("points", "ways")])

    written = GP.read_geoparquet(spark, f"{out}/{{-,}}[0-9]*/*_{{points,ways}}")
    place = r"/(-?\d+)/[^/]+_(points|ways)/[^/]+$"
    return written.select(
        F.regexp_extract("_metadata.file_path", place, 1).cast("bigint").alias("file_id"), F.regexp_extract("_metadata.file_path", place, 2).alias("layer"),
        "id", "tags", F.col("geometry.parts")[0].alias("vertices"),
    )


def export_features(entities: DataFrame, strict: bool = False) -> DataFrame:
    """Current nodes and ways as one feature table ``osm_id, kind, tags, geometry``.

    Only valid node locations count (both coordinates, within range); a way
    is a line through the refs that resolve to valid nodes, kept with at
    least two.  In strict mode an invalid current node location fails the
    job, naming the node.  ``geometry`` is the tagged geometry here and
    becomes WKB when written.
    """
    if strict:
        E.validate_node_locations(entities, strict=True)
    coords = E.current_node_coordinates(entities)
    valid = coords.filter(E.has_coordinates(F.col("x"), F.col("y")) & E.in_range(F.col("x"), F.col("y")))
    nodes = E.current_entities(entities, "node").select("id", "tags")
    points = nodes.join(valid, "id").select(
        F.col("id").alias("osm_id"), F.lit("node").alias("kind"), "tags",
        G.point_geometry(F.col("x"), F.col("y")).alias("geometry"),
    )
    ways = L.build_ways(entities, nodes=valid.select(F.col("id").alias("node_id"), "x", "y")).select(
        F.col("id").alias("osm_id"), F.lit("way").alias("kind"), "tags", G.line_geometry("vertices").alias("geometry")
    )
    return points.unionByName(ways)


def export_point_way_wkb(entities: DataFrame, out_dir: str, strict: bool = False, overwrite: bool = False) -> DataFrame:
    """Write the feature table with WKB geometry and return the written rows."""
    GP.write_geoparquet(export_features(entities, strict=strict), out_dir, overwrite=overwrite)
    return GP.read_geoparquet(entities.sparkSession, out_dir, decode=False).select("osm_id", "kind", "tags", "geometry")


def sink_way_layer(entities: DataFrame, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Write the way layer as GeoParquet; return the rows read back without geometry.

    The read-back rows carry each way's bbox and vertex count; the count is
    taken from the WKB length (9 header bytes, then 16 per vertex), so no
    geometry is decoded.
    """
    GP.write_geoparquet(ways_for_layer(entities), out_dir, overwrite=overwrite)
    back = GP.read_geoparquet(entities.sparkSession, out_dir, decode=False)
    return back.select(
        "id",
        F.col("bbox.xmin").alias("xmin"),
        F.col("bbox.ymin").alias("ymin"),
        F.col("bbox.xmax").alias("xmax"),
        F.col("bbox.ymax").alias("ymax"),
        ((F.octet_length("geometry") - 9) / 16).cast("int").alias("num_points"),
    )
