"""A routable graph from ways that share nodes.

Ways are split at their stops: nodes where a way starts or ends, or that
occur more than once over all ways.  Every stretch between two stops is an
edge.  Edges that hang together, in any direction, form a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.operators.entities import current_entities, has_refs
from roadgrid.operators.layers import located_nodes
from roadgrid.session import stored


def _rekeyed(df: DataFrame, key: str) -> DataFrame:
    """The same rows; Spark shuffles them anew below a join on ``key``, where it can split a hot key."""
    return df.withColumn(key, F.col(key).bitwiseXOR(F.lit(0).cast("bigint")))


def way_nodes(entities: DataFrame) -> DataFrame:
    """``way_id, pos, node_id, x, y, step, is_end`` of the located nodes of every current way.

    A node that follows itself directly counts once; ways left with under two
    nodes are dropped.  ``step`` is the distance from the node before.
    """
    ways = current_entities(entities, "way").filter(has_refs(F.col("refs")))
    refs = ways.select(F.col("id").alias("way_id"), F.posexplode("refs").alias("pos", "node_id"))
    placed = refs.join(_rekeyed(located_nodes(entities), "node_id"), "node_id")
    in_way = Window.partitionBy("way_id").orderBy("pos")
    before = {f"prev_{c}": F.lag(c).over(in_way) for c in ("node_id", "x", "y")}
    moved = placed.withColumns(before).where("prev_node_id IS NULL OR prev_node_id != node_id")
    step = F.coalesce(F.hypot(F.col("x") - F.col("prev_x"), F.col("y") - F.col("prev_y")), F.lit(0.0))
    ends = moved.withColumns({"step": step, "is_first": F.col("prev_node_id").isNull(), "is_last": F.lead("pos").over(in_way).isNull()})
    return ends.where("NOT (is_first AND is_last)").select("way_id", "pos", "node_id", "prev_node_id", "step", (F.col("is_first") | F.col("is_last")).alias("is_end"))


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for the links ``a, b``: the smallest node that each node reaches.

    Alternates two steps until nothing changes.  Large-star: every node links
    its larger neighbours to its smallest neighbour.  Small-star: it links its
    smaller neighbours and itself to the smallest of them.  A node linked to
    itself only is a component of its own.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    edges, before = links.where("a != b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = stored(both.where("b > a").join(_rekeyed(least, "a"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large-star")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(_rekeyed(low, "a"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(low.select("a", "low")).where("a != b").distinct(), "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def build_road_graph(entities: DataFrame) -> DataFrame:
    """Edges between stops: ``way_id, edge_no, from_node, to_node, length, component``.

    ``edge_no`` counts from 1 in way order; a loop has equal ends.  The
    lengths of a way's edges add up to its length.  ``component`` is the
    smallest stop that can be reached over edges in any direction.
    """
    nodes = stored(way_nodes(entities), "way-nodes")
    stops = nodes.groupBy("node_id").agg(F.count(F.lit(1)).alias("uses"), F.max("is_end").alias("ends")).where("uses > 1 OR ends").select("node_id", F.lit(1).alias("stop"))
    marked = nodes.join(_rekeyed(stops, "node_id"), "node_id", "left")
    passed = Window.partitionBy("way_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    numbered = marked.withColumn("edge_no", F.sum(F.coalesce("stop", F.lit(0))).over(passed).cast("int")).where("edge_no IS NOT NULL")
    edges = stored(
        numbered.groupBy("way_id", "edge_no").agg(
            F.min_by("prev_node_id", "pos").alias("from_node"), F.max_by("node_id", "pos").alias("to_node"), F.sum("step").alias("length")
        ),
        "edges",
    )
    parts = connected(edges.select(F.col("from_node").alias("a"), F.col("to_node").alias("b")))
    return edges.join(_rekeyed(parts, "node"), F.col("from_node") == F.col("node")).select("way_id", "edge_no", "from_node", "to_node", "length", "component")
