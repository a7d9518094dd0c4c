"""Filter urls by listed hosts and paths with a Bloom filter cascade."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.llm.common import stored
from roadgrid.session import ship_package

#: (verdict, host, start of the path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: The verdict on urls that no listed key covers.
UNLISTED = "allow"


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter over 64-bit key hashes; ``number`` picks its hash functions."""

    number: int
    probes: int
    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, number: int, probes: int) -> BloomLevel:
        """A filter that about one other key in ``2**probes`` passes by mistake."""
        empty = cls(number, probes, np.zeros(max(8, math.ceil(len(keys) * probes / math.log(2) / 8)), np.uint8))
        places = np.unique(empty._places(keys))
        np.bitwise_or.at(empty.bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
        return empty

    def _places(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys.view(np.uint64) ^ np.uint64((self.number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        step = (mixed * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)
        return (mixed + np.arange(self.probes, dtype=np.uint64)[:, None] * step) % np.uint64(8 * len(self.bits))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        places = self._places(keys)
        return ((self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership for every key of the universe it was built for.

    Level 0 holds the listed keys, level 1 the other keys of the universe that
    pass level 0 by mistake, level 2 the listed keys that pass level 1 by
    mistake, and so on until nobody passes by mistake.  The first level that
    rejects a key decides: an even one says that it is not listed, an odd one that it is.
    """

    levels: tuple[BloomLevel, ...]

    def has(self, keys: np.ndarray) -> np.ndarray:
        listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for level in self.levels:
            passed = level.passes(keys[open_])
            listed[open_[~passed]] = level.number % 2 == 1
            open_ = open_[passed]
        listed[open_] = len(self.levels) % 2 == 1
        return listed


def build_cascade(listed: np.ndarray, universe: DataFrame, size: int) -> BloomCascade:
    """The cascade for ``listed`` key hashes over ``universe``, a table ``hash`` with ``size`` distinct rows.

    Level 0 lets about one key in size / listed pass by mistake, so what the
    driver gets of the universe is about as long as the list, however large the corpus is.
    """
    spark = universe.sparkSession
    listed = np.unique(np.asarray(listed, np.int64))
    if not len(listed):
        return BloomCascade(())
    first = BloomLevel.of(listed, 0, max(1, math.ceil(math.log2(max(2, size / len(listed))))))
    shared = spark.sparkContext.broadcast((first, listed))  # Both as long as the list.

    def mistakes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, own = shared.value
        for batch in batches:
            keys = batch.column(0).to_numpy()
            passed = keys[level.passes(keys)]
            yield pa.RecordBatch.from_arrays([pa.array(passed[~np.isin(passed, own)])], ["hash"])

    inside, outside = listed, np.array([r[0] for r in universe.mapInArrow(mistakes, "hash long").collect()], np.int64)
    levels = [first]
    while len(outside):
        levels.append(BloomLevel.of(outside, len(levels), 2))
        inside, outside = outside, inside[levels[-1].passes(inside)]
    return BloomCascade(tuple(levels))


def _judge(shared) -> Callable:
    """The first key of each url that a cascade holds, from 1, and whether it is blocked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocked, allowed = shared.value
        for batch in batches:
            keys = batch.column("hashes")
            lengths = keys.value_lengths().to_numpy()
            flat = keys.flatten().to_numpy()
            blocks = blocked.has(flat)
            hits = np.flatnonzero(blocks | allowed.has(flat))
            ends = np.cumsum(lengths)
            row, at = np.unique(np.searchsorted(ends, hits, side="right"), return_index=True)
            place, stop = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, bool)
            place[row] = hits[at] - (ends - lengths)[row] + 1
            stop[row] = blocks[hits[at]]
            yield batch.drop_columns(["hashes"]).append_column("place", pa.array(place)).append_column("blocked", pa.array(stop))

    return run


def _hashes(spark: SparkSession, keys: list[str]) -> np.ndarray:
    rows = spark.createDataFrame([(k,) for k in keys], "key string").select(F.xxhash64("key")).collect() if keys else []
    return np.array([r[0] for r in rows], np.int64)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Allow or block every url by listed hosts and paths.

    Takes ``page_id, url`` (other columns are ignored) and returns one row per
    page: ``page_id, host, path, rule, verdict``.  The host runs from after the
    first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; the
    path goes on up to ``?``, ``#`` or the end.  A rule covers its host and all
    subdomains where the path starts with the rule's; the longest one decides.

    A url has a key for each parent domain and each path length that rules
    have.  The keys of all pages are the universe for which a cascade of
    blocked and one of allowed keys are exact; looking a url up needs no join.

    A url that is null or has no ``://`` has an empty host and path and no
    rule.  Urls without a rule are allowed.  An empty table gives an empty result.
    """
    spark = pages.sparkSession
    ship_package(spark)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = "://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    split = pages.select("page_id", F.translate(F.regexp_extract(url, parts, 1), upper, lower).alias("host"), F.regexp_extract(url, parts, 2).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n in sorted({len(path) for _, _, path in rules}, reverse=True)]) if rules else F.array().cast("array<int>")
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(fitting, lambda n: F.concat(d, F.substring("path", F.lit(1), n)))))
    longest_first = F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))
    keyed = split.withColumn("keys", longest_first).withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k)))

    universe = stored(keyed.select(F.explode("hashes").alias("hash")).distinct(), "url-keys")
    size = universe.count()
    cascades = tuple(build_cascade(_hashes(spark, [host + path for v, host, path in rules if v == verdict]), universe, size) for verdict in ("block", "allow"))
    shared = spark.sparkContext.broadcast(cascades)  # As long as the list of rules.
    judged = keyed.mapInArrow(_judge(shared), "page_id long, host string, path string, keys array<string>, place int, blocked boolean")
    listed = F.col("place") > 0
    return judged.select(
        "page_id", "host", "path", F.when(listed, F.element_at("keys", F.greatest("place", F.lit(1)))).alias("rule"),
        F.when(~listed, F.lit(UNLISTED)).when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow")).alias("verdict"),
    )
