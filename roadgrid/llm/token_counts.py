"""Token totals that follow a changing corpus."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.llm.tokens import default_ranks_file, encoding, token_ids
from roadgrid.session import scratch_path, ship_package

KEYS = ["source", "lang", "tokenizer"]
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch_id string, attempt string"


def _counter(ranks) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks.value)
        for batch in batches:
            counts = [len(token_ids(tokenizer, text or "")) for text in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("tokens", pa.array(counts, pa.int64()))

    return count


def count_tokens(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id, source, lang, tokens, tokenizer`` for every whole text; null texts have no tokens.

    The tokenizer version is the start of its vocabulary file's SHA-256.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_file or default_ranks_file(), "rb") as f:
        content = f.read()
    ranks = spark.sparkContext.broadcast(content)  # The vocabulary file: under a megabyte.
    counted = docs.select("doc_id", "source", "lang", "text").mapInArrow(_counter(ranks), "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(hashlib.sha256(content).hexdigest()[:12]))


class TokenTotals:
    """Additive token totals by source, language and tokenizer version, kept in one folder.

    Every batch of changes is reduced to signed sums per key before it is
    written, so a hot source costs one row per task and key.  Each attempt to
    apply a batch adds one file that appears as a whole, and only the first
    attempt of a batch counts: applying it again, after a failure or by
    mistake, leaves the totals as they are.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def apply(self, batch_id: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None, revised: tuple[DataFrame, DataFrame] | None = None) -> None:
        """Commit one batch of changes, each in the columns of ``count_tokens``.

        ``revised`` holds the old and the new counts of changed documents.
        """
        old, new = revised or (None, None)
        changes = []
        for rows, sign in ((inserted, 1), (new, 1), (deleted, -1), (old, -1)):
            if rows is not None:
                signed = (sign * F.coalesce("tokens", F.lit(0))).cast("long")
                changes.append(rows.select(*KEYS, F.lit(sign).cast("long").alias("documents"), signed.alias("tokens")))
        if not changes:
            return
        sums = reduce(DataFrame.unionByName, changes).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        named = sums.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)})
        named.repartition(1).write.parquet(f"{self.folder}/batch-{attempt}")  # One row per key, in one file.

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all committed batches; keys that add up to nothing are left out."""
        try:
            deltas = self.spark.read.schema(_DELTAS).parquet(f"{self.folder}/batch-*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            deltas = self.spark.createDataFrame([], _DELTAS)
        first = deltas.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        sums = deltas.join(first, ["batch_id", "attempt"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def token_totals(docs: DataFrame, ranks_file: str | None = None, folder: str | None = None) -> DataFrame:
    """Count a corpus as the first batch of a fresh set of totals and return them.

    Takes ``doc_id, text, source, lang`` (other columns are ignored).  Null
    sources and languages are keys of their own.  An empty table gives no totals.
    """
    totals = TokenTotals(docs.sparkSession, folder or scratch_path(docs.sparkSession, "token-totals"))
    totals.apply("initial", inserted=count_tokens(docs, ranks_file))
    return totals.totals()
