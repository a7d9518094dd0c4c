"""A trie of conversations by shared first turns, built in batches with a z-fast index of its nodes.

The trie is kept as paths.  A path belongs to one conversation: it holds the
turns that this conversation added when it was inserted, and hangs at a depth
of the path that its first turns follow.  A node of the compacted trie is a
depth of a path at which another path hangs, or a conversation ends.  The
turns between two nodes are an edge.

Every edge is listed under the hash of one prefix, that at the depth in the
edge with most trailing zero bits (its handle).  So a conversation of n turns
finds the edge on which it leaves the trie with about log n lookups, each a
join of all conversations with the list (fat binary search).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.llm.common import join_heavy, stored
from roadgrid.session import ship_package

#: Bytes of a prefix hash.
WIDTH = 16
#: One conversation in this many is in the first batch, all others in the second.
FIRST_BATCH = 8
#: Characters of conversation ids that travel in one row to be hashed.
CHUNK = 1 << 20

#: Where a conversation runs: the paths that it follows, each with the depth at which it leaves it.
_TRAIL = "array<struct<owner: bigint, depth: int>>"


# Conversations ---------------------------------------------------------------------------

def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn lists into ``path``, the hashes of all prefixes in one binary, and ``chars``, the characters up to each."""
    for batch in batches:
        paths, chars = [], []
        for turns in batch.column(1).to_pylist():
            path, sums, last, total = [], [], b"", 0
            for turn in turns or ():
                last = hashlib.blake2b(last + turn["digest"], digest_size=WIDTH).digest()
                total += turn["chars"]
                path.append(last)
                sums.append(total)
            paths.append(b"".join(path))
            chars.append(sums)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), pa.array(chars, pa.list_(pa.int64()))], ["conv_id", "path", "chars"])


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, chars`` for every conversation; texts are left behind."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("chars"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    lists = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return stored(lists.mapInArrow(_chain, "conv_id long, path binary, chars array<long>"), "conversations")


def _prefix(path: Column, depth: Column) -> Column:
    """The hash of the first ``depth`` turns."""
    return F.substring(path, (depth - 1) * WIDTH + 1, F.lit(WIDTH))


def _shared(path: Column, other: Column, start: Column, stop: Column) -> Column:
    """How deep two paths agree, from a depth ``start`` on where they do and no deeper than ``stop``."""
    depths = F.when(start < stop, F.sequence(start + 1, stop)).otherwise(F.array().cast("array<int>"))
    return start + F.size(F.filter(depths, lambda d: _prefix(path, d) == _prefix(other, d)))


def _fattest(low: Column, high: Column) -> Column:
    """The number in (``low``, ``high``] with most trailing zero bits; ``high`` if there is none."""
    below_top = F.pow(F.lit(2), F.length(F.bin(low.bitwiseXOR(high))) - 1).cast("int")
    return high - F.pmod(high, below_top)


def _root() -> Column:
    """The trail of a conversation that follows no path yet."""
    return F.array(F.struct(F.lit(None).cast("long").alias("owner"), F.lit(0).alias("depth"))).cast(_TRAIL)


def _place(at: Column) -> Column:
    """The name of a place in the trie, from its path's owner and depth."""
    return F.concat(F.coalesce(at["owner"].cast("string"), F.lit("root")), F.lit(":"), at["depth"].cast("string"))


# Insertion -------------------------------------------------------------------------------

def _insert(waiting: DataFrame) -> DataFrame:
    """Place conversations that know their ``trail`` so far: adds ``start``, null for those that end inside the trie.

    Of all conversations that go on with the same turn where they leave the
    trie, a random one is inserted with all its turns.  The others follow its
    path as far as they agree, and the next round sees to the rest.  As the
    choice is random, the number of rounds is about the logarithm of the
    largest group.
    """
    placed = []
    left = F.element_at("trail", -1)["depth"]
    while True:
        placed.append(waiting.where(left == F.col("n")).withColumn("start", F.lit(None).cast("int")))
        going = waiting.where(left < F.col("n")).withColumn("next", _prefix(F.col("path"), left + 1))
        if going.isEmpty():
            break
        pick = F.struct(F.xxhash64("seq").alias("draw"), "seq", "path", "n")
        picked = stored(going.groupBy("next").agg(F.min(pick).alias("rep"), F.count(F.lit(1)).alias("members")), "trie-paths")
        met = stored(join_heavy(going, picked, "next", "members", F.col("seq")), "trie-met")
        own = F.col("rep.seq") == F.col("seq")
        placed.append(met.where(own).select(*waiting.columns, left.alias("start")))
        depth = _shared(F.col("path"), F.col("rep.path"), left + 1, F.least("n", "rep.n"))
        step = F.array(F.struct(F.col("rep.seq").alias("owner"), depth.alias("depth"))).cast(_TRAIL)
        waiting = met.where(~own).withColumn("trail", F.concat("trail", step)).select(*waiting.columns)
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return stored(result, "trie-placed")


def _nodes(placed: DataFrame) -> DataFrame:
    """Nodes of the compacted trie: where they lie and what their subtrees hold.

    Every conversation counts at each step of its trail, and at the end of its
    own path; what is at a depth or deeper on a path is in the subtree there.
    The root is the node without ``owner``.
    """
    inserted = F.col("start").isNotNull()
    steps = F.transform("trail", lambda s, i: F.struct(s["owner"].alias("owner"), s["depth"].alias("depth"), F.lit(False).alias("own"), (inserted & (i == F.size("trail") - 1)).alias("hangs")))
    end = F.struct(F.col("seq").alias("owner"), F.col("n").alias("depth"), F.lit(True).alias("own"), F.lit(False).alias("hangs"))
    counted = placed.select("seq", "copies", "extends", inserted.alias("inserted"), _upto("n").alias("total"), (_upto("n") - _upto("start")).alias("added"),
                            F.explode(F.when(inserted, F.concat(steps, F.array(end))).otherwise(steps)).alias("at"))
    # A path adds a leaf above, unless it is the one that goes on where another path ended.
    path = F.col("inserted") & ~F.col("at.own")
    points = counted.groupBy(F.col("at.owner").alias("owner"), F.col("at.depth").alias("depth")).agg(
        F.sum("copies").alias("n_convs"), F.min("seq").alias("conv_id"), F.count_if("at.hangs").alias("hangs"),
        F.count_if(F.col("at.own") | (path & ~F.col("extends"))).alias("n_leaves"),
        F.sum(F.col("copies") * F.col("total")).alias("read"), F.sum(F.when(path, F.col("added")).otherwise(0)).alias("added"))
    order = Window.partitionBy("owner").orderBy(F.desc("depth"))
    deeper = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.sum(c).over(deeper) for c in ("n_convs", "n_leaves", "read", "added")}
    nodes = points.withColumns(sums | {"conv_id": F.min("conv_id").over(deeper), "goes_on": F.lag("depth").over(order).isNotNull()})
    return nodes.withColumns({"above": F.lead("depth").over(order), "above_id": F.lead("conv_id").over(order)})


def _upto(depth: str) -> Column:
    """Characters in the first turns up to a depth in column ``depth``."""
    return F.when(F.col(depth) > 0, F.element_at("chars", F.greatest(F.col(depth), F.lit(1)))).otherwise(0)


def _locate(batch: DataFrame, placed: DataFrame, longest: int) -> DataFrame:
    """Give each conversation of ``batch`` its ``trail`` in the trie of those already ``placed``, by fat binary search."""
    paths = placed.where("start IS NOT NULL").select(F.col("seq").alias("owner"), "path", "start", F.col("trail").alias("route"))
    edges = _nodes(placed.withColumn("extends", F.lit(False))).where("owner IS NOT NULL").select("owner", "depth", "above", "n_convs").join(paths, "owner").withColumn("above", F.coalesce("above", "start"))
    path, above, depth = F.col("path"), F.col("above"), F.col("depth")
    edges = stored(edges.select("owner", "above", "depth", "n_convs", "route", _prefix(path, _fattest(above, depth)).alias("handle"), _prefix(path, above + 1).alias("first"),
                                _prefix(path, depth).alias("last"), F.substring(path, F.lit(1), depth * WIDTH).alias("along")), "trie-edges")
    # The conversation agrees with a node at depth low, and with none beyond high.
    rows = batch.withColumns({"low": F.lit(0), "high": F.col("n"), "trail": _root()})
    for _ in range(longest.bit_length()):
        asked = rows.withColumn("middle", _fattest(F.col("low"), F.col("high"))).withColumn("handle", F.when(F.col("low") < F.col("high"), _prefix(F.col("path"), F.col("middle"))))
        met = join_heavy(asked, edges.select("handle", "owner", "above", "depth", "n_convs", "route", "last"), "handle", "n_convs", F.col("seq"))
        hit, whole = F.col("owner").isNotNull(), F.coalesce((F.col("depth") <= F.col("n")) & (_prefix(F.col("path"), F.col("depth")) == F.col("last")), F.lit(False))
        step = F.array(F.struct("owner", "depth")).cast(_TRAIL)
        rows = met.select(*batch.columns, F.when(whole, F.col("depth")).when(hit, F.col("above")).otherwise(F.col("low")).alias("low"),
                          F.when(whole, F.col("high")).when(hit, F.col("above")).when(F.col("low") < F.col("high"), F.col("middle") - 1).otherwise(F.col("high")).alias("high"),
                          F.when(whole, F.concat("route", step)).otherwise(F.col("trail")).alias("trail"))
    # The edge below that node, if the next turn is on one, is where the conversation leaves the trie.
    asked = stored(rows, "trie-located").withColumn("first", F.when(F.col("low") < F.col("n"), _prefix(F.col("path"), F.col("low") + 1)))
    met = join_heavy(asked, edges.select("first", "owner", "depth", "n_convs", "route", "along"), "first", "n_convs", F.col("seq"))
    reached = _shared(F.col("path"), F.col("along"), F.col("low") + 1, F.least("n", "depth"))
    step = F.array(F.struct(F.col("owner"), reached.alias("depth"))).cast(_TRAIL)
    return stored(met.select(*batch.columns, F.when(F.col("owner").isNotNull(), F.concat("route", step)).otherwise(F.col("trail")).alias("trail")), "trie-left")


# Result ----------------------------------------------------------------------------------

def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of a partition, joined by commas in rows of bounded size: ``path, part, chunk, ids``."""
    def rows(found):
        return pa.RecordBatch.from_pylist(found, pa.schema([("tail", pa.binary()), ("part", pa.int32()), ("chunk", pa.int64()), ("ids", pa.string())]))

    found, size, chunk, tail, ids, part = [], 0, 0, None, [], 0
    for batch in batches:
        for next_tail, conv_id, part in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (next_tail != tail or size > CHUNK):
                found.append({"tail": tail, "part": part, "chunk": chunk, "ids": ",".join(ids)})
                ids, size, chunk = [], 0, chunk + 1
                if len(found) == 1000:
                    yield rows(found)
                    found = []
            tail = next_tail
            ids.append(str(conv_id))
            size += len(ids[-1]) + 1
    if ids:
        found.append({"tail": tail, "part": part, "chunk": chunk, "ids": ",".join(ids)})
    yield rows(found)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``tail, ends_sha256`` from chunks that come sorted."""
    tail, digest = None, None
    for batch in batches:
        tails, sums = [], []
        for next_tail, ids in zip(batch.column("tail").to_pylist(), batch.column("ids").to_pylist()):
            if digest and next_tail == tail:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                tails.append(tail)
                sums.append(digest.hexdigest())
            tail, digest = next_tail, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(tails, pa.binary()), pa.array(sums, pa.string())], ["tail", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([tail], pa.binary()), pa.array([digest.hexdigest()])], ["tail", "ends_sha256"])


def _ends(conversations: DataFrame) -> DataFrame:
    """``tail, ends_sha256``: for each whole sequence, the hash of the sorted ids of all conversations that are equal to it.

    Ids are sorted over all tasks and joined in chunks first, so a sequence
    that very many conversations share is a few rows for the task that hashes
    them, which goes through these one by one.
    """
    tails = conversations.select(_tail(F.col("path")).alias("tail"), "conv_id")
    ranged = tails.repartitionByRange("tail", "conv_id").sortWithinPartitions("tail", "conv_id").withColumn("part", F.spark_partition_id())
    chunks = ranged.mapInArrow(_chunks, "tail binary, part int, chunk long, ids string")
    return chunks.repartition("tail").sortWithinPartitions("tail", "part", "chunk").mapInArrow(_hash_ids, "tail binary, ends_sha256 string")


def _tail(path: Column) -> Column:
    """The hash of a whole path; empty without turns."""
    return F.substring(path, F.greatest(F.length(path) - WIDTH + 1, F.lit(1)), F.lit(WIDTH))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns, as a node of a trie from the root (no turn) on.

    Takes ``conv_id, turn, role, text`` and, optionally, a table of
    ``conversations`` whose ``conv_id`` adds those without turns; other
    columns are ignored.  Turns are equal if role and text are.  Returns

    * ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    * ``n_convs`` (members: conversations that start like this), ``n_children``,
    * ``n_leaves`` (nodes without children in the subtree, itself included),
    * ``saved_tokens``: characters that needn't be read again if the subtree's turns are shared,
    * ``ends_sha256``: the hash of the sorted, comma-joined ids of members without a further turn.

    Turns go by number, with a missing number first and equal numbers in a
    fixed order of their content.  A null role or text is an empty one.
    Turns without ``conv_id`` belong to no conversation and are left out.
    Without any conversation the result is empty.

    Only hashes and lengths of the turns travel, and those of one conversation
    are one row: 40 bytes for each turn.
    """
    ship_package(turns.sparkSession)
    known = _conversations(turns, conversations)
    groups = known.groupBy(_tail(F.col("path")).alias("tail")).agg(F.min("conv_id").alias("seq"), F.count(F.lit(1)).alias("copies"), F.first("path").alias("path"), F.first("chars").alias("chars"))
    sequences = stored(groups.withColumn("n", F.size("chars")), "sequences")
    longest = sequences.agg(F.max("n")).first()[0] or 0
    early = F.pmod(F.xxhash64("tail"), F.lit(FIRST_BATCH)) == 0
    first = _insert(sequences.where(early).withColumn("trail", _root()))
    placed = first.unionByName(_insert(_locate(sequences.where(~early), first, longest)))

    # Of the paths that hang where another one ends, one makes that end no leaf.
    hung = placed.where("start > 0").groupBy(_place(F.element_at("trail", -1)).alias("place")).agg(F.min("seq").alias("seq"))
    ends = placed.select(_place(F.when(F.col("start").isNull(), F.element_at("trail", -1)).otherwise(F.struct(F.col("seq").alias("owner"), F.col("n").alias("depth")))).alias("place"), "tail", "start")
    extending = hung.join(ends.where("start IS NOT NULL"), "place").select("seq", F.lit(True).alias("extends"))
    nodes = _nodes(placed.join(extending, "seq", "left").withColumn("extends", F.coalesce("extends", F.lit(False))))
    nodes = stored(nodes.withColumn("place", _place(F.struct("owner", "depth"))), "trie-nodes")

    # The first node of a path lies below the node at which the path hangs.
    hooks = nodes.where("hangs > 0").select(F.col("place").alias("hook"), F.col("conv_id").alias("hook_id"), "hangs")
    paths = placed.where("start IS NOT NULL").select(F.col("seq").alias("owner"), "start", "chars", _place(F.element_at("trail", -1)).alias("hook"))
    paths = join_heavy(paths, hooks, "hook", "hangs", F.col("owner")).drop("hangs")
    hashes = ends.join(_ends(known), "tail").select("place", "ends_sha256")
    edges = nodes.join(hashes, "place", "left").join(paths, "owner", "left")

    bottom, low = F.col("depth"), F.coalesce("above", "start", F.lit(-1))
    rows = edges.withColumns({"low": low, "at": F.explode(F.sequence(low + 1, bottom))})
    at, top = F.col("at"), F.col("at") == F.col("low") + 1
    before, whole = F.when(at > 1, F.element_at("chars", F.greatest(at - 1, F.lit(1)))).otherwise(0), F.coalesce(F.element_at("chars", -1), F.lit(0))
    return rows.select(
        "conv_id", at.cast("long").alias("depth"),
        F.when(~top, F.col("conv_id")).when(F.col("above").isNotNull(), F.col("above_id")).otherwise(F.col("hook_id")).alias("parent_conv_id"),
        "n_convs", F.when(at < bottom, F.lit(1)).otherwise(F.col("hangs") + F.col("goes_on").cast("int")).cast("long").alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        (F.col("read") - F.col("n_convs") * before - F.col("added") - (whole - before)).alias("saved_tokens"),
        F.when(at == bottom, F.col("ends_sha256")).otherwise(F.lit(None)).alias("ends_sha256"),
    ).fillna(hashlib.sha256(b"").hexdigest(), "ends_sha256")
