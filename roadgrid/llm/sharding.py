"""Shard a corpus along a Hilbert curve through its metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.llm.common import stored
from roadgrid.session import scratch_path

#: Each dimension has this many bits, so 32 steps.
BITS = 5


def hilbert_index(df: DataFrame, axes: list[str], bits: int = BITS, name: str = "curve") -> DataFrame:
    """Add column ``name``: the position of the cell ``axes`` on a Hilbert curve.

    ``axes`` name integer columns from 0 to ``2**bits - 1``.  Going from the
    highest bit down, each axis either flips the lower bits of the first axis
    or exchanges them with its own, which turns every sub-cube so that the
    curve stays connected; Gray coding the result and interleaving its bits
    gives the index.
    """
    cells = df.withColumns({f"h{i}": F.col(a).cast("int") for i, a in enumerate(axes)})
    last = len(axes) - 1
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(axes)):
            first, own = F.col("h0"), F.col(f"h{i}")
            high = own.bitwiseAND(1 << level) != 0
            swap = F.when(high, F.lit(0)).otherwise(first.bitwiseXOR(own).bitwiseAND(low))
            cells = cells.withColumn("swap", swap)
            flipped = F.when(high, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(F.col("swap")))
            cells = cells.withColumns({"h0": flipped} | ({f"h{i}": own.bitwiseXOR(F.col("swap"))} if i else {}))
    for i in range(1, len(axes)):
        cells = cells.withColumn(f"h{i}", F.col(f"h{i}").bitwiseXOR(F.col(f"h{i - 1}")))
    turn = F.lit(0)
    for level in range(bits - 1, 0, -1):
        turn = turn.bitwiseXOR(F.when(F.col(f"h{last}").bitwiseAND(1 << level) != 0, F.lit((1 << level) - 1)).otherwise(0))
    cells = cells.withColumn("turn", turn)
    index = F.lit(0)
    for level in range(bits - 1, -1, -1):
        for i in range(len(axes)):
            bit = F.shiftright(F.col(f"h{i}").bitwiseXOR(F.col("turn")), level).bitwiseAND(1)
            index = index * 2 + bit
    return cells.withColumn(name, index).drop("swap", "turn", *[f"h{i}" for i in range(len(axes))])


def steps_by_value(df: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """A table ``value, step``: the distinct values of ``column`` in order, cut into steps of about equal row counts.

    There is one row for each distinct value in the window; meant for columns like source or language.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy(F.col("value").asc_nulls_last()))
    share = (upto - F.col("n")) / F.sum("n").over(Window.partitionBy())
    return counts.select("value", F.floor(share * (1 << bits)).cast("int").alias("step"))


#: What a cell of the curve is made of.
AXES = ["source_step", "lang_step", "size_step"]


def _in_cells(rows: DataFrame, steps: dict[str, DataFrame]) -> DataFrame:
    """Add the ``AXES`` to rows with ``lang, source, size``, by the steps of their values."""
    rows = rows.withColumn("size_step", F.least(F.floor(F.log2(F.col("size"))), F.lit((1 << BITS) - 1)).cast("int"))
    for column, values in steps.items():
        rows = rows.join(values.withColumnRenamed("step", f"{column}_step"), F.col(column).eqNullSafe(F.col("value")), "left").drop("value")
    return rows


def _in_runs(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``curve, run``: a small cell lies in one run, a large one is dealt over several by a hash of its rows."""
    share = F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(1 << 20)) * F.col("runs")
    return rows.join(F.broadcast(cells), AXES, "left").withColumn("run", (F.col("first_run") + F.shiftright(share, 20)).cast("int")).drop("first_run", "runs")


def write_shards(docs: DataFrame, folder: str, shards: int = 16) -> DataFrame:
    """Write a corpus as ``shards`` runs of a Hilbert curve through source, language and size.

    Takes ``doc_id, text, lang, source`` (other columns are ignored) and
    writes them to the new ``folder`` with ``size`` (UTF-8 bytes of the text
    plus one), ``text_crc32, curve`` (index of its cell) and ``slot`` (its
    place in the shard, from 0).  Each shard has a folder ``shard=N`` with
    files sorted by slot, each a run of slots.  Returns the written table.

    The documents of a shard are near each other in all three dimensions at
    once, so a filter on any of them skips most files by the minima and maxima
    that these hold.  Shards hold equally many documents, give or take one.

    A first pass counts the documents of each cell and cuts the curve into as
    many runs as Spark has shuffle partitions.  With the runs' sizes known, the
    second pass moves every text once, to the task that writes its run.

    A null text counts as empty for its size; null sources and languages come
    last.  Within a run, equal texts of a cell are neighbours and ``doc_id``
    breaks ties.  With fewer documents than shards some shards stay empty.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", "text", "lang", "source", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sizes = stored(whole.drop("text"), "shard-input")
    steps = {column: stored(steps_by_value(sizes, column), "steps") for column in ("lang", "source")}
    narrow = stored(_in_cells(sizes, steps).select(*AXES, "doc_id", "text_crc32"), "cells")

    # At most 2 ** (3 * BITS) cells, and about as many runs as partitions.
    count, tasks = narrow.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    length = max(1, -(-count // tasks))
    before = F.sum("n").over(Window.orderBy("curve")) - F.col("n")
    cells = stored(hilbert_index(stored(narrow.groupBy(*AXES).agg(F.count(F.lit(1)).alias("n")), "cell-sizes"), AXES), "curve").withColumn("before", before)
    cells = stored(cells.selectExpr(*AXES, "curve", f"before DIV {length} AS first_run", f"greatest(1, n DIV {length}) AS runs"), "first-runs")
    before = F.sum("n").over(Window.orderBy("run")) - F.col("n")
    runs = stored(_in_runs(narrow, cells).groupBy("run").agg(F.count(F.lit(1)).alias("n")).select("run", before.alias("start")), "runs")

    order = ["curve", "text_crc32", "doc_id"]
    dealt = _in_runs(_in_cells(whole, steps), cells).join(F.broadcast(runs), "run", "left").repartitionById(tasks + 1, F.col("run")).sortWithinPartitions(*order)
    # The number of a row in its partition, which is one run.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = dealt.withColumn("place", F.col("start") + row).withColumn("shard", F.expr(f"CAST(place * {shards} DIV {max(count, 1)} AS INT)"))
    placed = placed.withColumn("slot", F.expr(f"place - (CAST(shard AS BIGINT) * {count} + {shards - 1}) DIV {shards}"))
    placed = placed.select("doc_id", "text", "lang", "source", "size", "text_crc32", "curve", "slot", "shard")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)


def shard_by_curve(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The place of every document in freshly written shards.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard,
    curve``.  Size and checksum are those of the written texts.  The shards
    follow the law ``rows``: their counts differ by one at most.  So one more
    shard would move many documents, and ``grown_shard`` is null.  See
    ``write_shards``.
    """
    text = F.coalesce("text", F.lit(""))
    written = write_shards(docs, scratch_path(docs.sparkSession, "shards"), shards)
    return written.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
