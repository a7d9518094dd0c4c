"""Exact deduplication by sorting texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.common import SPACE, stored
from roadgrid.session import ship_package

#: Length of the leading text that the sampled splitters hold.
PREFIX = 32

_RUNS = "doc_id long, text_sha256 string, keep_id long, group_size long, part int, side int, head boolean, edge_text string"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the sorted rows of one partition into runs of equal texts.

    Each text is compared in full with the one before it.  The last run of a
    batch stays open, as the next batch may go on with it.
    """
    part = TaskContext.get().partitionId()
    names = [f.split()[0] for f in _RUNS.split(", ")]
    side, open_ids, open_text, open_sha = 1, [], None, None

    def rows(ids, sha, starts, sizes, texts, first_side, last_side):
        sides = np.zeros(len(sizes), np.int32)
        sides[-1] = last_side
        sides[0] = first_side or sides[0]
        run = np.repeat(np.arange(len(sizes)), sizes)
        head = np.zeros(len(ids), bool)
        head[starts] = True
        edge = pa.array([None] * len(ids), pa.string()) if not sides.any() else pa.array(
            [texts[i] if s else None for i, s in enumerate(sides)], pa.string()).take(pa.array(np.where(head, run, -1), mask=~head))
        return pa.RecordBatch.from_arrays(
            [ids, sha, ids.take(pa.array(starts[run])), pa.array(sizes[run]), pa.array(np.full(len(ids), part, np.int32)), pa.array(sides[run]), pa.array(head), edge], names
        )

    def close(last_side):
        ids = pa.concat_arrays(open_ids)
        return rows(ids, pa.array([open_sha] * len(ids), pa.string()), np.zeros(1, np.int64), np.array([len(ids)]), [open_text], side, last_side)

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids, sha, text = (batch.column(i) for i in range(3))
        new = np.ones(n, bool)
        new[0] = not open_ids or text[0].as_py() != open_text
        if n > 1:
            new[1:] = pc.not_equal(text.slice(1), text.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        until = starts[0] if len(starts) else n
        if until:
            open_ids.append(ids.slice(0, until))
        if not len(starts):
            continue
        if open_ids:
            yield close(0)
            side = 0
        a, b = starts[0], starts[-1]
        if b > a:
            heads = starts[:-1] - a
            texts = {0: text[int(a)].as_py()} if side else {}
            yield rows(ids.slice(a, b - a), sha.slice(a, b - a), heads, np.diff(starts), texts, side, 0)
            side = 0
        open_ids, open_text, open_sha = [ids.slice(b)], text[int(b)].as_py(), sha[int(b)].as_py()
    if open_ids:
        yield close(2)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find the texts that are equal apart from white space and pick the row to keep.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row per
    document: ``doc_id, keep_id`` (of the row that stays), ``group_size,
    kept`` and ``text_sha256`` (of the text without white space).  The longest
    original text stays, then the smallest ``doc_id``.

    Rows are range-partitioned by the start of the normalised text, its hash
    and the order of preference, so that a group of any size spreads over as
    many tasks as it fills.  Each task sorts its rows outside memory where
    needed and compares neighbours in full.  A group that crosses partitions
    shows in their first and last runs only: two rows per partition, which
    are matched by their full text and sent back to all tasks.

    Null texts count as empty; all empty texts are one group.  A null
    ``doc_id`` comes last.  Rows that share a ``doc_id`` are separate rows, of
    which one stays.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    plain = F.regexp_replace(text, f"[{SPACE}]+", "")
    rows = docs.select("doc_id", plain.alias("plain"), F.length(text).alias("length")).withColumn("sha", F.sha2("plain", 256))
    order = [F.substring("plain", 1, PREFIX), F.col("sha"), F.col("length").desc(), F.col("doc_id").asc_nulls_last()]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(order[0], order[1], F.col("plain"), *order[2:])
    runs = stored(placed.select("doc_id", "sha", "plain").mapInArrow(_runs, _RUNS), "runs")
    at = F.struct("part", "side", "keep_id")
    crossing = (
        runs.where("head AND side > 0")
        .groupBy("edge_text")
        .agg(F.sum("group_size").alias("total"), F.min(at).alias("first"), F.collect_list(at).alias("all"))
        .where(F.size("all") > 1)
        .select("total", "first", F.explode("all").alias("run"))
        .select(F.col("run.part").alias("part"), F.col("run.side").alias("side"), "total", F.col("first.keep_id").alias("first_id"), (F.col("run.part") == F.col("first.part")).alias("home"))
    )
    # At most two rows for each partition.
    found = runs.join(F.broadcast(crossing), ["part", "side"], "left")
    return found.select(
        "doc_id",
        F.when(F.col("total").isNull(), F.col("keep_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("head") & F.coalesce("home", F.lit(True))).alias("kept"),
        "text_sha256",
    )
