"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.llm.common import SPACE, in_order, stored

#: Weights that the sources get in turn, in the order of their names.
WEIGHTS = (5, 2, 1)


def fill_level(rows: DataFrame, wanted: str, *within: str) -> DataFrame:
    """``rows`` with ``level``, at which the sum of ``min(cap, level * weight)`` is ``wanted``.

    There is one level for all rows with equal ``within``; it is null where
    all caps together hold less.  Rows are ordered by the level at which each
    is full, and the level is the first that does not fill the row it was
    computed for.  The windows are meant for a few rows in each group.
    """
    full_at = F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(0.0)
    order = Window.partitionBy(*within).orderBy("full_at", "name")
    levels = (
        rows.withColumn("full_at", full_at)
        .withColumn("capped", F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("open_weight", F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("try", F.when(F.col("open_weight") > 0, (F.col(wanted) - F.coalesce("capped", F.lit(0.0))) / F.col("open_weight")))
    )
    first = F.min(F.when(F.col("try") <= F.col("full_at"), F.struct("full_at", "try"))).over(Window.partitionBy(*within))["try"]
    return levels.withColumn("level", first).drop("full_at", "capped", "open_weight", "try")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words the mix takes from each source: ``source, source_size, target``.

    The sources, by name with null last, weigh ``weights`` in turn and divide
    ``share`` times the total size by weight.  A target never passes ``most``
    times its source's size; what is left over goes to the other sources by
    weight.  All targets are then ``min(most * source_size, level * weight)``
    for one common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = totals.select("source", "source_size", F.col("source").alias("name"), weight.alias("weight"), (most * F.col("source_size")).alias("cap"))
    levels = fill_level(named.withColumn("wanted", share * F.sum("source_size").over(Window.partitionBy())), "wanted")
    return levels.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def pareto_priority(share: Column, *key: Column, seed: int = 17) -> Column:
    """Random odds over inclusion odds; the rows with the smallest values form the sample."""
    u = (F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    return (u / (1 - u)) / (share / (1 - share))


def grade(size: Column) -> Column:
    """The binary logarithm of a whole number from 1 on, rounded down."""
    return F.length(F.bin(size)) - 1


def inclusion_chances(sizes: DataFrame, rooms: DataFrame) -> DataFrame:
    """The chance of one more copy, for each source and class of sizes: ``source, grade, chance``.

    Documents with ``size`` from ``2**grade`` up to the next power of two are
    a class.  Chances grow with the square root of the size, as long documents
    teach more about long contexts, up to 1.  They are set so that the words
    expected from a source (``source, room``) are what its target has room for.
    """
    classes = sizes.where("size > 0").groupBy("source", grade(F.col("size")).alias("grade")).agg(F.sum("size").cast("double").alias("cap"))
    classes = classes.join(rooms.select(F.col("source").alias("room_of"), "room"), F.col("source").eqNullSafe(F.col("room_of"))).drop("room_of")
    favour = F.pow(F.lit(2.0), F.col("grade") / 2)
    levels = fill_level(classes.withColumns({"name": F.col("grade"), "weight": F.col("cap") * favour}), "room", "source")
    return levels.select("source", "grade", F.least(F.lit(1.0), F.coalesce(F.col("level") * favour, F.lit(1.0))).alias("chance"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id, text, source`` (other columns are ignored) and returns one
    row per document: ``doc_id, size`` (words), ``source_size, target`` (of
    its source, see ``source_targets``), ``copies`` and ``taken`` (size times
    copies).

    A source whose target is r times its size gives every document the whole
    copies in r.  For the rest of r some documents get one more copy, with
    unequal chances (``inclusion_chances``): they are ranked by Pareto priority
    and taken in that order while the words fit into the source's target.  A
    long document can end a pass early, so passes over what still fits go on
    until nothing does.  Priorities come from ``doc_id`` and ``size``, so a
    rerun takes the same.

    Null and empty texts have size 0 and take part without effect.  A null
    source is a source of its own.  Rows that share a ``doc_id`` are separate
    documents.  An empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, most).coalesce(1), "targets")
    # The whole copies, and the words of one more copy that the target still has room for.
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + 1e-12)
    targets = targets.select("source", "source_size", "target", whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("room"))
    chances = stored(inclusion_chances(sizes, targets).coalesce(1), "chances")

    def with_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
        """``rows`` with what ``facts`` says about each source."""
        return rows.join(facts.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    rows = with_source(sizes, targets).withColumn("class", F.when(F.col("size") > 0, grade(F.col("size"))))
    same = F.col("source").eqNullSafe(F.col("name")) & (F.col("class") == F.col("grade"))
    rows = rows.join(chances.withColumnRenamed("source", "name"), same, "left").drop("name", "grade", "class")
    chance = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), F.coalesce("chance", F.lit(0.0))))
    rows = rows.withColumn("priority", pareto_priority(chance, F.col("doc_id"), F.col("size"))).drop("chance")
    order = [F.col("source").asc_nulls_last(), F.col("priority"), F.col("doc_id"), F.col("size")]
    fitting = (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    left, done = stored(rows.withColumn("gap", F.col("room")), "left"), []
    while True:
        # Gaps only shrink, so what is too long now stays out.
        done.append(left.where(~fitting).withColumn("extra", F.lit(0)))
        open_rows = left.where(fitting)
        if open_rows.isEmpty():
            break
        ranked, _ = in_order(open_rows, order, F.col("size"))
        # The words of a source start where its first row does.
        ranked = with_source(ranked, ranked.groupBy("source").agg(F.min("before").alias("start")))
        fits = F.col("before") - F.col("start") + F.col("size") <= F.col("gap")
        ranked = stored(ranked.withColumn("fits", fits).drop("before", "start"), "ranked")
        filled = ranked.groupBy("source").agg(F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).alias("filled"))
        done.append(ranked.where("fits").drop("fits").withColumn("extra", F.lit(1)))
        left = stored(with_source(ranked.where("NOT fits").drop("fits"), filled).withColumn("gap", F.col("gap") - F.col("filled")).drop("filled"), "left")
    chosen = reduce(DataFrame.unionByName, done)
    copies = (F.col("whole") + F.col("extra")).cast("long")
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))
