"""Run a catalogue of SQL files over the way layer exposed as a view.

The way layer is written once as a Parquet table below the checkpoint
folder and exposed under the view name (``osm_data`` by default) with the
``ST_*`` functions registered, so every SQL file reads the stored layer
rather than rebuilding it.  The catalogue is a small table of SQL texts:
its statements are planned on the driver, as any SQL is, and each runs as
an ordinary distributed query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.functions import geometry as G
from roadgrid.functions import sql as SQLF
from roadgrid.plans.sql_joins import join_by_pairs
from roadgrid.session import scratch_path

VIEW_NAME = "osm_data"


def expose_way_layer(ways: DataFrame, view_name: str = VIEW_NAME, path: str | None = None) -> DataFrame:
    """Write the layer (``id, tags, geometry``) and register it as ``view_name``."""
    spark = ways.sparkSession
    path = path or scratch_path(spark, "way-layer")
    ways.select("id", "tags", G.line_geometry("vertices").alias("geometry")).write.mode("errorifexists").parquet(path)
    layer = spark.read.parquet(path)
    layer.createOrReplaceTempView(view_name)
    SQLF.register(spark)
    return layer


def query_results(ways: DataFrame, queries: DataFrame, view_name: str = VIEW_NAME) -> DataFrame:
    """All result rows of SQL texts run over the way layer: ``query_name, id, label, value``.

    ``queries`` holds ``query_name, sql_text``; each text selects ``id, label, value``.
    """
    spark = ways.sparkSession
    views = {view_name: expose_way_layer(ways, view_name)}
    results = [
        spark.sql(SQLF.by_batch(join_by_pairs(q["sql_text"], views))).select(
            F.lit(q["query_name"]).alias("query_name"), F.col("id").cast("bigint").alias("id"), F.col("label").cast("string").alias("label"), F.col("value").cast("double").alias("value")
        )
        for q in queries.select("query_name", "sql_text").orderBy("query_name").collect()
    ]
    return reduce(DataFrame.unionByName, results, spark.createDataFrame([], "query_name STRING, id BIGINT, label STRING, value DOUBLE"))


def run_catalogue(ways: DataFrame, catalogue: DataFrame, view_name: str = VIEW_NAME, in_suite_only: bool = False) -> DataFrame:
    """Row count of every catalogue query run over the way layer.

    Returns ``query_name, position, in_suite, result_rows`` in listing
    order.
    """
    spark = ways.sparkSession
    views = {view_name: expose_way_layer(ways, view_name)}
    entries = catalogue.filter(F.col("in_suite")) if in_suite_only else catalogue
    listed = entries.select("query_name", "position", "in_suite", "sql_text").orderBy("position").collect()
    counts = [
        spark.sql(SQLF.by_batch(join_by_pairs(e["sql_text"], views))).agg(F.count(F.lit(1)).alias("result_rows")).select(
            F.lit(e["query_name"]).alias("query_name"),
            F.lit(e["position"]).cast("int").alias("position"),
            F.lit(e["in_suite"]).alias("in_suite"),
            "result_rows",
        )
        for e in listed
    ]
    if not counts:
        return spark.createDataFrame([], "query_name STRING, position INT, in_suite BOOLEAN, result_rows BIGINT")
    return reduce(DataFrame.unionByName, counts)
