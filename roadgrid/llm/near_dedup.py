"""Near-duplicate groups by MinHash, exact confirmation and connected components."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.llm.common import stored
from roadgrid.session import ship_package

#: Bands of a signature and hash minima in each, from 0.85 on: a pair at that
#: similarity shares no band once in 13,000 times.
BANDS, ROWS = 30, 8
#: For lower thresholds: at 0.8, once in 12,000 times.
LOW_BANDS, LOW_ROWS = 40, 7
#: Signatures may miss the wanted agreement by this many standard deviations before a pair is ruled out.
SLACK = 5.0
#: Documents that meet in one comparison block, on either side.
BLOCK = 256

_NODE = "node long, signature binary, words binary"


class _Sketcher:
    """Shingle sets and MinHash signatures; the same hash functions on every machine."""

    def __init__(self, width: int, bands: int, rows: int):
        draw = np.random.default_rng(20_240_607)
        odd = lambda n: draw.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.width, self.bands, self.rows = width, bands, rows
        self.word, self.mix = odd(width), odd(2)
        self.a, self.b = odd(bands * rows)[:, None], odd(bands * rows)[:, None]
        self.band = odd(rows)

    def words(self, text: str | None) -> np.ndarray:
        """A 32-bit hash for each word; bytes lower-case A to Z and split at ASCII white space only."""
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        return np.fromiter(map(zlib.crc32, found), np.uint32, len(found))

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """The sorted distinct hashes of all runs of ``width`` words; of the whole text, if it is shorter."""
        if not len(words):
            return np.empty(0, np.uint64)
        wide = words.astype(np.uint64)
        runs = max(1, len(wide) - self.width + 1)
        total = np.full(runs, min(len(wide), self.width), np.uint64)
        for i in range(min(len(wide), self.width)):
            total = (total ^ (wide[i : i + runs] * self.word[i])) * self.mix[0]
            total ^= total >> np.uint64(31)
        return np.unique(total)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        low = np.full(len(self.a), np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(shingles), 2048):
            hashed = self.a * shingles[i : i + 2048]
            hashed += self.b
            np.minimum(low, hashed.min(axis=1), out=low)
        return low

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """One key for each band; keys of different bands never mean the same bucket."""
        total = ((minima >> np.uint64(7)).reshape(self.bands, self.rows) * self.band).sum(axis=1) + np.arange(self.bands, dtype=np.uint64)
        return ((total ^ (total >> np.uint64(32))) * self.mix[1]).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketches(s: _Sketcher) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column(1).to_pylist():
                own = s.shingles(s.words(text))
                sizes.append(len(own))
                nodes.append(_node(own) if len(own) else None)
                keys.append(s.buckets(s.minima(own)) if len(own) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "buckets"]
            )

    return run


def _contents(s: _Sketcher) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                words = s.words(text)
                own = s.shingles(words)
                rows.append((_node(own), s.minima(own).astype(np.uint8).tobytes(), words.tobytes()) if len(own) else (None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))] if rows else
                                             [pa.array([], pa.int64()), pa.array([], pa.binary()), pa.array([], pa.binary())], ["node", "signature", "words"])

    return run


def _confirmer(s: _Sketcher, percent: int) -> Callable:
    """Compare every document of one block with those of another until it has a link to each component there."""
    floor = percent / 100
    floor -= SLACK * (floor * (1 - floor) / (s.bands * s.rows)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                ours, theirs = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                signatures = np.frombuffer(b"".join(x["signature"] for x in theirs), np.uint8).reshape(len(theirs), -1)
                sets: dict[int, np.ndarray] = {}
                for probe in ours:
                    alike = (signatures == np.frombuffer(probe["signature"], np.uint8)).mean(axis=1)
                    likely = np.flatnonzero(alike >= floor)
                    if not len(likely):
                        continue
                    mine, linked = s.shingles(np.frombuffer(probe["words"], np.uint32)), {probe["root"]}
                    for j in likely[np.argsort(-alike[likely], kind="stable")].tolist():
                        if theirs[j]["root"] in linked:
                            continue
                        if j not in sets:
                            sets[j] = s.shingles(np.frombuffer(theirs[j]["words"], np.uint32))
                        both = len(np.intersect1d(mine, sets[j], assume_unique=True))
                        if 100 * both >= percent * (len(mine) + len(sets[j]) - both):
                            found.append((probe["node"], theirs[j]["node"]))
                            linked.add(theirs[j]["root"])
            yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], pa.int64()) for n in (0, 1)], ["a", "b"])

    return run


def _blocks(members: DataFrame, contents: DataFrame, name: str) -> DataFrame:
    """Members of each team with their contents, in blocks of about ``BLOCK`` whatever the size of the team."""
    sizes = members.groupBy("team").agg(F.count(F.lit(1)).alias("size"))
    dealt = members.join(sizes, "team").withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)))
    packed = dealt.join(contents, "node").groupBy("team", "block").agg(F.collect_list(F.struct("node", "root", "signature", "words")).alias(name))
    return packed.drop("block")


def _confirmed(probes: DataFrame, teams: DataFrame, contents: DataFrame, s: _Sketcher, percent: int) -> DataFrame:
    """Links ``a, b`` between probes and the members of their teams, both ``team, node, root``.

    Every probe is compared with every member of another component (``root``);
    one link to each component is enough.
    """
    pairs = _blocks(probes, contents, "ours").join(_blocks(teams, contents, "theirs"), "team")
    return stored(pairs.select("ours", "theirs").mapInArrow(_confirmer(s, percent), "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """Connected components ``node, root`` of the links ``a, b``; the root is the smallest node.

    Alternates two steps until nothing changes.  Large-star: every node links
    its larger neighbours to its smallest neighbour.  Small-star: it links its
    smaller neighbours and itself to the smallest of them.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low")).where("a != b").distinct()
        edges = stored(small, "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b"), F.col("b")).distinct())
        before = now


def _open_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``bucket, node, root, largest`` for the buckets that hold several components.

    A component goes by its root; a node without links is one of its own.
    ``largest`` is the root of the bucket's largest component.
    """
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    placed = members.select("bucket", "node").join(roots.join(sizes, "root"), "node", "left")
    placed = placed.withColumns({"root": F.coalesce("root", "node"), "members": F.coalesce("members", F.lit(1))})
    rank = F.struct("members", "root")
    buckets = placed.groupBy("bucket").agg(F.min(rank).alias("least"), F.max(rank).alias("most")).where("least != most")
    return stored(placed.join(buckets.select("bucket", F.col("most.root").alias("largest")), "bucket").drop("members"), "open")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least ``percent`` in 100.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row per
    document: ``doc_id, n_shingles, component_id`` (smallest ``doc_id`` that
    links reach) and ``kept`` (whether that is its own).  Words are lower-cased
    (A to Z) and split at ASCII white space; a text shorter than ``width``
    words is one shingle.

    1. Documents with equal shingle sets become one node, however many there are.
    2. Many hash minima per node, in bands, put similar nodes in common buckets.
    3. In each bucket all nodes are candidates of one of them.  Each node
       follows the two that it shares most buckets with.  Signatures rule out
       what is clearly unlike; full shingle sets confirm the rest.
    4. Links give components.  Where a bucket still holds several, the nodes
       outside the largest are compared with all of its nodes, then with each
       other, both in blocks.  So no link between nodes of one bucket is
       missed, and a group that hangs together never needs all its pairs.

    Texts that are null or have no words have no shingles and link to nothing.
    Rows that share a ``doc_id`` are separate documents.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    s = _Sketcher(width, *((BANDS, ROWS) if percent >= 85 else (LOW_BANDS, LOW_ROWS)))
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketches(s), "doc_id long, n_shingles long, node long, buckets array<long>"), "sketches")
    nodes = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    members = nodes.select("node", "doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min_by("node", F.xxhash64("node")).alias("team")).where("size > 1").drop("size")
    members = stored(members.join(shared, "bucket"), "members")

    wanted = members.select("doc_id").distinct().withColumnRenamed("doc_id", "wanted")
    contents = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text").mapInArrow(_contents(s), _NODE)
    contents = stored(contents.where("node IS NOT NULL").dropDuplicates(["node"]), "contents")

    hits = members.where("node != team").groupBy("node", "team").agg(F.count(F.lit(1)).alias("hits"))
    best = Window.partitionBy("node").orderBy(F.desc("hits"), "team")
    followers = hits.withColumn("place", F.row_number().over(best)).where("place <= 2").select("team", "node", F.col("node").alias("root"))
    leaders = followers.select("team").distinct().select("team", F.col("team").alias("node"), F.col("team").alias("root"))
    links = _confirmed(followers, leaders, contents, s, percent)

    roots = components(links)
    rest = _open_buckets(members, roots).where("root != largest")
    probes = stored(rest.select(F.col("largest").alias("team"), "node", "root").distinct(), "probes")
    alone = probes.select("team").distinct().join(roots, F.col("team") == F.col("node"), "left_anti").select("team", F.col("team").alias("node"), F.col("team").alias("root"))
    teams = roots.select(F.col("root").alias("team"), "node", "root").join(probes.select("team").distinct(), "team", "left_semi").union(alone)
    links = links.union(_confirmed(probes, teams, contents, s, percent))

    roots = components(links)
    rest = rest.select(F.col("bucket").alias("team"), "node").join(roots, "node", "left").select("team", "node", F.coalesce("root", "node").alias("root"))
    several = rest.groupBy("team").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rest = stored(rest.join(several.select("team"), "team"), "rest")
    links = links.union(_confirmed(rest, rest, contents, s, percent))

    roots = components(links)
    named = nodes.select("node", F.col("doc_id").alias("lowest")).join(roots, "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node"))
    lowest = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    classes = named.join(lowest, "root").select("node", "component_id")
    out = sketches.drop("buckets").join(classes, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
