"""Decoded map entities: current versions, location checks and dirt reports.

An extract can hold several versions of one entity and exact repeated rows.
OSM ids are unique only within a kind, so the key is ``(kind, id)`` and the
current entity is the row with the highest ``version``; rows equal in
``(kind, id, version)`` are copies.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

KINDS = ("node", "way", "relation")


def current_entities(entities: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per entity: its highest version, copies collapsed.

    With ``kind`` the rows are filtered first and partitioned by ``id`` alone,
    so the result comes out hash-partitioned on the id that later joins use.
    The ``row_number() = 1`` filter lets Spark limit each group before the
    shuffle.
    """
    if kind is None:
        rows, keys = entities, ["kind", "id"]
    else:
        rows, keys = entities.filter(F.col("kind") == kind), ["id"]
    w = Window.partitionBy(*keys).orderBy(F.col("version").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def current_node_coordinates(entities: DataFrame) -> DataFrame:
    """``(id, x, y)`` of every current node; coordinates may be NULL.

    ``max_by`` over two scalar columns runs as a hash aggregate with a
    map-side partial step, so only one row per node and map task is shuffled.
    """
    nodes = entities.filter(F.col("kind") == "node")
    return nodes.groupBy("id").agg(
        F.max_by(F.col("location.longitude"), F.col("version")).alias("x"),
        F.max_by(F.col("location.latitude"), F.col("version")).alias("y"),
    )


def has_coordinates(x: Column, y: Column) -> Column:
    return x.isNotNull() & y.isNotNull()


def in_range(x: Column, y: Column) -> Column:
    """Longitude within [-180, 180] and latitude within [-90, 90], bounds valid."""
    return x.between(-180.0, 180.0) & y.between(-90.0, 90.0)


def has_refs(refs: Column) -> Column:
    return refs.isNotNull() & (F.size(refs) > 0)


def invalid_node_locations(entities: DataFrame) -> DataFrame:
    """Current nodes whose location is unset or out of range.

    ``reason`` is ``missing`` when the location or a coordinate is NULL, else
    ``out_of_range``.  Coordinates are returned as stored.
    """
    nodes = current_node_coordinates(entities)
    reason = F.when(~has_coordinates(F.col("x"), F.col("y")), F.lit("missing")).when(
        ~in_range(F.col("x"), F.col("y")), F.lit("out_of_range")
    )
    return (
        nodes.select("id", F.col("x").alias("longitude"), F.col("y").alias("latitude"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def validate_node_locations(entities: DataFrame, strict: bool = False) -> DataFrame:
    """Invalid current node locations; in strict mode fail naming an offending id.

    The strict check is an aggregate on the executors: one ``raise_error``
    fires if any row is invalid, and only a single id travels to the driver.
    """
    bad = invalid_node_locations(entities)
    if strict:
        first = bad.agg(F.min("id").alias("id"), F.count("*").alias("n")).collect()[0]
        if first["n"]:
            raise ValueError(f"invalid location for node {first['id']} ({first['n']} invalid nodes)")
    return bad


def audit_dropped_entities(entities: DataFrame, warn: bool = True) -> DataFrame:
    """Per kind: current entities and those the layer builders drop.

    Dropped nodes lack a location or a coordinate; dropped ways and relations
    have NULL or empty refs.  One pass over the current entities; with
    ``warn`` a warning is logged for each kind with drops (the table is a
    handful of rows).
    """
    cur = current_entities(entities).select("kind", "location", "refs")
    dropped = F.when(
        F.col("kind") == "node",
        ~has_coordinates(F.col("location.longitude"), F.col("location.latitude")),
    ).otherwise(~has_refs(F.col("refs")))
    out = cur.groupBy("kind").agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(dropped).alias("dropped"),
    )
    if warn:
        for row in out.filter(F.col("dropped") > 0).collect():
            what = "a location" if row["kind"] == "node" else "references"
            log.warning("dropping %d %s entities without %s", row["dropped"], row["kind"], what)
    return out


def extract_quality_report(entities: DataFrame) -> DataFrame:
    """Count each kind of dirt in a decoded extract.

    Rows for a fixed set of ``(kind, issue)`` pairs, zero when clean:
    repeated rows and superseded versions for every kind; nodes without a
    location or out of range; ways and relations without refs; way refs that
    do not resolve to a located current node; ways with refs but under two
    resolved vertices; relation members naming no current entity of their
    type.
    """
    keyed = entities.select("kind", "id", "version")
    # Repeats: rows minus distinct (kind, id, version) rows.
    distinct_rows = keyed.groupBy("kind", "id", "version").agg(F.count(F.lit(1)).alias("copies"))
    top = Window.partitionBy("kind", "id")
    versions = distinct_rows.withColumn("top", F.max("version").over(top))
    per_kind = versions.groupBy("kind").agg(
        F.sum(F.col("copies") - 1).alias("repeated_row"),
        F.count_if(F.col("version") < F.col("top")).alias("older_version"),
    )
    generic = per_kind.select(
        "kind",
        F.explode(
            F.array(
                F.struct(F.lit("repeated_row").alias("issue"), F.col("repeated_row").alias("entities")),
                F.struct(F.lit("older_version").alias("issue"), F.col("older_version").alias("entities")),
            )
        ).alias("r"),
    ).select("kind", "r.issue", "r.entities")

    cur = current_entities(entities)
    nodes = cur.filter(F.col("kind") == "node").select(
        "id", F.col("location.longitude").alias("x"), F.col("location.latitude").alias("y")
    )
    node_issues = nodes.agg(
        F.count_if(~has_coordinates(F.col("x"), F.col("y"))).alias("no_location"),
        F.count_if(has_coordinates(F.col("x"), F.col("y")) & ~in_range(F.col("x"), F.col("y"))).alias("out_of_range"),
    ).select(
        F.lit("node").alias("kind"),
        F.explode(
            F.array(
                F.struct(F.lit("no_location").alias("issue"), F.col("no_location").alias("entities")),
                F.struct(F.lit("out_of_range").alias("issue"), F.col("out_of_range").alias("entities")),
            )
        ).alias("r"),
    ).select("kind", "r.issue", "r.entities")

    no_refs = cur.filter(F.col("kind").isin("way", "relation")).groupBy("kind").agg(
        F.count_if(~has_refs(F.col("refs"))).alias("entities")
    ).select("kind", F.lit("no_refs").alias("issue"), "entities")

    located = nodes.filter(has_coordinates(F.col("x"), F.col("y"))).select(F.col("id").alias("node_id"))
    way_refs = cur.filter((F.col("kind") == "way") & has_refs(F.col("refs"))).select(
        F.col("id").alias("way_id"), F.explode("refs").alias("node_id")
    )
    resolved = way_refs.join(located.withColumn("hit", F.lit(True)), "node_id", "left")
    per_way = resolved.groupBy("way_id").agg(
        F.count_if(F.col("hit").isNull()).alias("unresolved"),
        F.count_if(F.col("hit").isNotNull()).alias("resolved"),
    )
    way_issues = per_way.agg(
        F.coalesce(F.sum("unresolved"), F.lit(0)).cast("bigint").alias("unresolved_ref"),
        F.count_if(F.col("resolved") < 2).alias("under_two_vertices"),
    ).select(
        F.lit("way").alias("kind"),
        F.explode(
            F.array(
                F.struct(F.lit("unresolved_ref").alias("issue"), F.col("unresolved_ref").alias("entities")),
                F.struct(F.lit("under_two_vertices").alias("issue"), F.col("under_two_vertices").alias("entities")),
            )
        ).alias("r"),
    ).select("kind", "r.issue", "r.entities")

    members = cur.filter((F.col("kind") == "relation") & has_refs(F.col("refs"))).select(
        F.explode(F.arrays_zip(F.col("refs").alias("ref"), F.col("ref_types").alias("ref_type"))).alias("m")
    ).select(F.col("m.ref").alias("id"), F.col("m.ref_type").alias("kind"))
    present = cur.select("kind", "id").withColumn("hit", F.lit(True))
    member_issue = (
        members.join(present, ["kind", "id"], "left")
        .agg(F.count_if(F.col("hit").isNull()).alias("entities"))
        .select(F.lit("relation").alias("kind"), F.lit("unresolved_member").alias("issue"), "entities")
    )

    expected = entities.sparkSession.createDataFrame(
        [(k, i) for k in KINDS for i in ("repeated_row", "older_version")]
        + [("node", "no_location"), ("node", "out_of_range"), ("way", "no_refs"), ("relation", "no_refs"),
           ("way", "unresolved_ref"), ("way", "under_two_vertices"), ("relation", "unresolved_member")],
        "kind STRING, issue STRING",
    )
    counted = generic.unionByName(node_issues).unionByName(no_refs).unionByName(way_issues).unionByName(member_issue)
    return (
        F.broadcast(expected)
        .join(counted, ["kind", "issue"], "left")
        .select("kind", "issue", F.coalesce(F.col("entities"), F.lit(0)).cast("bigint").alias("entities"))
    )
