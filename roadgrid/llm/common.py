"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.session import scratch_path

#: White space that separates words; everything else belongs to a word.
SPACE = r"\x20\x09-\x0D"


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written to a fresh Parquet folder below the shared checkpoint folder and read back.

    This cuts the lineage: what follows reads files that every executor can
    reach, so a lost executor costs its running tasks only.  Spark decodes
    thousands of rows of a file at once, so ``rows_per_file`` should limit
    files whose rows are megabytes each.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, order: list[Column], value: Column) -> tuple[DataFrame, int]:
    """Rows with ``before``: the total of ``value`` over all rows that come earlier in ``order``.

    Also returns the total over all rows.  Rows are range-partitioned by the
    whole order, so equal leading keys spread over tasks; each partition adds
    up its own rows and one total per partition carries over to the next.
    ``order`` should end in a column that tells equal rows apart as far as
    that matters: rows equal in all of it come in any order.
    """
    ranged = df.withColumn("value", value).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    kept = stored(ranged, "ordered")
    parts = kept.groupBy("part").agg(F.sum("value").alias("part_total"))
    # One row for each partition.
    starts = parts.select("part", (F.sum("part_total").over(Window.orderBy("part")) - F.col("part_total")).alias("start"))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = kept.agg(F.sum("value")).first()[0] or 0
    rows = (
        kept.withColumn("inside", F.sum("value").over(inside) - F.col("value"))
        .join(F.broadcast(starts), "part")
        .withColumn("before", F.col("start") + F.col("inside"))
        .drop("part", "start", "inside", "value")
    )
    return rows, total


#: Rows of a lookup table that may be broadcast.
HEAVY = 1000


def join_heavy(rows: DataFrame, lookup: DataFrame, key: str, weight: str, spread: Column) -> DataFrame:
    """Left join of ``rows`` with ``lookup``, which has one row for each ``key``, where some keys hold very many rows.

    The ``HEAVY`` keys with the largest ``weight`` are broadcast.  Their rows
    need no partner from the shuffle that joins all others, where they are
    dealt evenly by ``spread``.  A null key finds nothing and is dealt like
    them.  ``lookup`` should be a stored table, as it is read twice.
    """
    names = [c for c in lookup.columns if c != key]
    top = lookup.orderBy(F.desc(weight), key).limit(HEAVY).select(F.col(key).alias("_top"), F.struct(*names).alias("_near"))
    near = rows.join(F.broadcast(top), F.col(key) == F.col("_top"), "left").drop("_top")
    # Keys are hashes or names of places; none starts with this mark.
    dealt = F.concat(F.lit("~"), F.xxhash64(spread).cast("string")).cast(lookup.schema[key].dataType)
    asked = near.withColumn("_asked", F.when(F.col("_near").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(dealt))
    far = asked.join(lookup.select(F.col(key).alias("_key"), F.struct(*names).alias("_far")), F.col("_asked") == F.col("_key"), "left")
    found = far.withColumn("_found", F.coalesce("_near", "_far"))
    return found.select(*rows.columns, *[F.col("_found")[n].alias(n) for n in names])
