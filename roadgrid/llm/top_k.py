"""Exact top-k inner products by MaxScore over sharded postings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.llm.common import stored
from roadgrid.session import ship_package

#: Vectors in one shard, queries in one block, and blocks that one task searches a shard for.
SHARD, QUERIES, BLOCKS = 4096, 512, 16
#: Partitions of the search, at most.
TASKS = 20_000

_HITS = "query_id long, vec_id long, score long"


def _packed(rows: DataFrame, groups: int, name: str) -> DataFrame:
    """Rows ``vec_id, units`` dealt into numbered groups."""
    dealt = rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    return dealt.groupBy(name).agg(F.collect_list(F.struct("vec_id", "units")).alias(f"{name}_rows"))


def _matrix(rows: pa.StructScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components; vectors shorter than ``width`` are filled up with zeros."""
    values = rows.values
    ids, units = values.field("vec_id").to_numpy(), values.field("units")
    lengths = units.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = units.flatten().to_numpy()
    return ids, matrix


def _search(query: np.ndarray, query_id: int, ids: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of one shard for one query.

    ``postings`` has one row for each term (dimension).  A term adds between
    its least and its greatest contribution to a score.  The terms with the
    widest range are essential: their postings are read for all vectors.  As
    soon as the rest cannot lift most vectors to the k-th best score that is
    certain by then, only those still competitive are probed for it.
    """
    bounds = np.stack([query * low, query * high])
    least, most = bounds.min(axis=0), bounds.max(axis=0)
    terms = np.argsort(least - most, kind="stable")
    rest_low, rest_high = least.sum(), most.sum()
    alive, score = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    alive = alive[ids != query_id]
    score = score[alive]
    for start in range(0, len(terms), 8):
        for t in terms[start : start + 8]:
            if query[t]:
                score += query[t] * (postings[t] if len(alive) == len(ids) else postings[t][alive])
            rest_low, rest_high = rest_low - least[t], rest_high - most[t]
        if len(alive) > k:
            threshold = np.partition(score, len(score) - k)[len(score) - k] + rest_low
            competitive = score + rest_high >= threshold
            if competitive.mean() < 0.9:
                alive, score = alive[competitive], score[competitive]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[best]], score[best]


def _searcher(k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, block = batch.column("shard_rows")[i], batch.column("block_rows")[i]
                width = max(int(x.values.field("units").value_lengths().to_numpy().max()) for x in (shard, block))
                ids, matrix = _matrix(shard, width)
                query_ids, queries = _matrix(block, width)
                postings = np.ascontiguousarray(matrix.T)
                low, high = matrix.min(axis=0), matrix.max(axis=0)
                hits = [_search(q, n, ids, postings, low, high, k) for n, q in zip(query_ids, queries)]
                counts = [len(x) for x, _ in hits]
                columns = [np.repeat(query_ids, counts), np.concatenate([x for x, _ in hits]), np.concatenate([x for _, x in hits])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector.

    Takes ``vec_id, embedding`` (other columns are ignored).  Components count
    as ``floor(scale * x)``, so scores are exact integers.  ``is_query``
    selects the queries, which search all rows but their own.  Returns
    ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller
    ``vec_id``; with fewer candidates all are returned.

    Vectors are dealt into shards of bounded size and queries into blocks;
    every block meets every shard once, and the meetings of one shard with a
    few blocks are a task's work.  A shard searches its postings by MaxScore
    and returns ``k`` hits per query, which are merged at the end.

    Vectors that are null or hold a null, infinite or not-a-number component
    take no part, nor do rows without ``vec_id``.  Missing components of
    shorter vectors count as zero, so an empty vector scores 0 with all others.  Of rows with one ``vec_id`` and equal
    scores each is a hit.  An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    units = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    rows = stored(vectors.where(fine & F.col("vec_id").isNotNull()).select("vec_id", units.alias("units"), F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    asking = rows.where("asks")
    n_shards, n_blocks = max(1, -(-rows.count() // SHARD)), max(1, -(-asking.count() // QUERIES))
    n_teams = -(-n_blocks // BLOCKS)
    shards = _packed(rows.select("vec_id", "units"), n_shards, "shard").withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(n_teams - 1))))
    blocks = _packed(asking.select("vec_id", "units"), n_blocks, "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    # A given number of partitions keeps small shards, whose search takes long, from being put together.
    tasks, place = min(n_shards * n_teams * 2, TASKS), ["shard", "team"]
    blocks = blocks.withColumn("team", F.floor(F.col("block") / BLOCKS).cast("int"))
    meetings = shards.repartition(tasks, *place).join(blocks.repartition(tasks, *place), place)
    hits = meetings.select("shard_rows", "block_rows").mapInArrow(_searcher(k), _HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
