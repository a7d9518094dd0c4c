"""Point, way and relation-member layers built from decoded entities.

* Points: current nodes with both coordinates, tagged or not.
* Ways: each current way's refs resolve, in order and with repeats, to
  current nodes with both coordinates; other refs are skipped and ways with
  under two resolved vertices are dropped.  Closed ways stay lines.
* Relation members: one row per member position whose ref names a built way.

The way build is one pass of equi-joins and one ordered aggregation:

1. reduce the way rows to the current version of each way; the
   ``row_number() = 1`` filter keeps one row per way and map task before
   the shuffle, so copies and old versions never travel;
2. ``posexplode`` the current refs into ``(way_id, pos, node_id)`` and join
   them to current node coordinates on ``node_id``; both sides shuffle right
   below the join, so adaptive execution can split a node id referenced very often;
3. group by ``way_id`` collecting ``(pos, x, y)`` in ``pos`` order;
4. join to the current way rows ``(id, tags)``, which are partitioned by
   the way id already, like the aggregate.

Tags are attached once per way, never carried on every vertex.  A way's
vertex list is the line itself, one row per way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.functions import geometry as G
from roadgrid.operators.entities import current_entities, current_node_coordinates, has_coordinates, has_refs

WAY_COLUMNS = ["id", "tags", "vertices"]


def located_nodes(entities: DataFrame) -> DataFrame:
    """``(node_id, x, y)`` of current nodes with both coordinates."""
    return (
        current_node_coordinates(entities)
        .filter(has_coordinates(F.col("x"), F.col("y")))
        .select(F.col("id").alias("node_id"), "x", "y")
    )


def build_points(entities: DataFrame) -> DataFrame:
    """The point layer: ``id, tags, x, y`` of current nodes with both coordinates."""
    nodes = current_entities(entities, "node")
    x = F.col("location.longitude")
    y = F.col("location.latitude")
    return nodes.filter(has_coordinates(x, y)).select("id", "tags", x.alias("x"), y.alias("y"))


def resolve_way_vertices(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolve way refs to ordered vertices: ``(way_id, vertices)``.

    ``ways`` holds ``id, refs`` with one row per way; ``nodes`` holds
    ``node_id, x, y``.  Refs resolve in order with repeats; refs without a
    node are skipped, and ways with no resolved ref get no row.

    The ordering is computed in the aggregate itself: filters placed on the
    layer later cannot be pushed below an aggregate, so the sort runs once
    per way instead of once per reference to ``vertices``.
    """
    refs = ways.filter(has_refs(F.col("refs"))).select(
        F.col("id").alias("way_id"), F.posexplode("refs").alias("pos", "node_id")
    )
    ordered = F.array_sort(F.collect_list(F.struct("pos", "x", "y")))
    vertices = F.transform(ordered, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    # An id that went through an expression is shuffled anew right below the
    # join, which lets adaptive execution split a node that very many ways share.
    fresh = nodes.select(F.greatest("node_id", "node_id").alias("node_id"), "x", "y")
    return refs.join(fresh, "node_id").groupBy("way_id").agg(vertices.alias("vertices"))


def build_ways(entities: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """The way layer: ``id, tags, vertices`` of every current way with two or more resolved vertices.

    Only the current version counts: a current version with NULL or empty
    refs, or with fewer than two resolved, drops the way even when an older
    version had refs.
    """
    nodes = located_nodes(entities) if nodes is None else nodes
    current = current_entities(entities.filter(F.col("kind") == "way"), "way").select("id", "tags", "refs")
    resolved = resolve_way_vertices(current.select("id", "refs"), nodes)
    return (
        current.select("id", "tags")
        .join(resolved, F.col("id") == F.col("way_id"))
        .filter(F.size("vertices") >= 2)
        .select("id", "tags", "vertices")
    )


def with_measures(ways: DataFrame) -> DataFrame:
    """Add ``num_points``, ``length`` and the bounding box to a way layer, once."""
    b = G.bounds(F.col("vertices"))
    return ways.select(
        "*",
        G.num_points("vertices").alias("num_points"),
        G.line_length("vertices").alias("length"),
        b["xmin"].alias("xmin"),
        b["ymin"].alias("ymin"),
        b["xmax"].alias("xmax"),
        b["ymax"].alias("ymax"),
    )


def relation_members(entities: DataFrame, ways: DataFrame, way_members_only: bool = False) -> DataFrame:
    """Relation members that match a built way.

    One row per member position (``member_pos`` from 1) whose ref equals a
    built way's id.  By default the member type is ignored, so a node member
    sharing a way's id matches; ``way_members_only`` keeps members of type
    ``way`` only.  Repeated members give repeated rows.  ``tags`` are the
    relation's, ``vertices`` the way's.
    """
    rels = current_entities(entities, "relation").filter(has_refs(F.col("refs")))
    members = rels.select(
        "id",
        "tags",
        "ref_types",
        F.posexplode("refs").alias("p", "ref"),
    ).select(
        "id",
        (F.col("p") + 1).cast("int").alias("member_pos"),
        "ref",
        F.get("ref_types", F.col("p")).alias("ref_type"),
        "tags",
    )
    if way_members_only:
        members = members.filter(F.col("ref_type") == "way")
    lines = ways.select(F.col("id").alias("way_id"), "vertices")
    out = members.join(lines, members["ref"] == lines["way_id"]).drop("way_id")
    cols = ["id", "member_pos", "ref"] + ([] if way_members_only else ["ref_type"]) + ["tags", "vertices"]
    return out.select(*cols)


def relation_member_lengths(entities: DataFrame, ways: DataFrame) -> DataFrame:
    """Per relation: count and total length of its ``way`` members that are built ways.

    Lengths are measured once per way and joined to the member rows, so no
    vertex list travels through the member join.  Repeated members count
    again.
    """
    rels = current_entities(entities, "relation").filter(has_refs(F.col("refs")))
    members = rels.select(
        F.col("id").alias("relation_id"),
        F.col("tags")["name"].alias("relation_name"),
        F.explode(F.arrays_zip(F.col("refs").alias("ref"), F.col("ref_types").alias("ref_type"))).alias("m"),
    ).filter(F.col("m.ref_type") == "way").select("relation_id", "relation_name", F.col("m.ref").alias("ref"))
    lengths = ways.select(F.col("id").alias("ref"), G.line_length("vertices").alias("length"))
    return (
        members.join(lengths, "ref")
        .groupBy("relation_id", "relation_name")
        .agg(F.count(F.lit(1)).alias("member_ways"), F.sum("length").alias("total_length"))
    )
