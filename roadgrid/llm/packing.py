"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.common import stored
from roadgrid.llm.tokens import default_ranks_file, encoding, token_ids
from roadgrid.session import ship_package

#: Tokens in a sequence.
CAPACITY = 1024
#: The id that ends every document.
END_ID = 2
#: Pieces that one task packs.
TASK_PIECES = 50_000
#: Tasks grow by this factor at most, as fewer pieces are left.
GROWTH = 16
#: How the ids of a piece are stored, one after the other.
ID_TYPE = np.dtype("<u2")

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cutter(ranks, capacity: int, with_ids: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks.value)
        if tokenizer.max_token_value > np.iinfo(ID_TYPE).max:
            raise ValueError("the vocabulary has more ids than two bytes can tell apart")
        for batch in batches:
            out: list[list] = [[] for _ in range(5 + with_ids)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(token_ids(tokenizer, text or ""), np.uint32(END_ID)).astype("<u4")
                first = len(ids) % capacity or capacity
                start = 0
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    part = ids[start:stop]
                    values = [doc_id, piece, start, stop - start, zlib.crc32(part.tobytes())] + [part.astype(ID_TYPE).tobytes()] * with_ids
                    for column, value in zip(out, values):
                        column.append(value)
                    start = stop
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    return cut


def token_pieces(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenise whole texts, end each with ``END_ID`` and cut what is longer than ``capacity``.

    The first piece of a cut document holds the remainder, so all later ones
    are full.  Returns ``doc_id, piece, start, length, ids_crc32`` (of the ids
    as 32-bit numbers) and, unless ``with_ids`` is off, the ``ids`` themselves,
    two bytes each (``ID_TYPE``).
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_file or default_ranks_file(), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())  # The vocabulary file: under a megabyte.
    return docs.select("doc_id", "text").mapInArrow(_cutter(ranks, capacity, with_ids), _PIECES + (", ids binary" if with_ids else ""))


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that pieces of these lengths need.

    Each of the dual feasible functions used here counts a piece longer than
    ``capacity - t`` as a whole bin, one shorter than ``t`` as nothing and any
    other by its length, for a threshold ``t`` up to half the capacity.  No
    packing has fewer bins than the rounded-up total of any of them.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    upto = np.cumsum(counts)
    words = np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    whole = upto[-1] - upto[capacity - t]
    between = words[capacity - t] - np.where(t > 0, words[np.maximum(t - 1, 0)], 0)
    return int((whole + -(-between // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each piece, and what each bin has left.

    Open bins are kept by the room they have left; a bit set tells which rooms exist.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, room_of = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(room_of)
            room_of.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        room_of[b] = left = room - length
        if left:
            by_room[left].append(b)
            rooms |= 1 << left
    return bins, offsets, np.array(room_of, np.int64)


def _packer(round_: int, last: bool, capacity: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [batch for batch in batches if batch.num_rows]
        if not own:
            return
        table = pa.Table.from_batches(own)
        lengths = table.column("length").to_numpy()
        bins, offsets, room = best_fit(lengths, capacity)
        certified = len(room) <= fewest_bins(lengths, capacity)
        done = np.full(len(room), True) if certified or last else room == 0
        if not last:
            done[room.argmax()] = room.max() == 0
        base = (round_ << 56) + (TaskContext.get().partitionId() << 32)
        out = table.append_column("sequence_id", pa.array(base + bins)).append_column("offset", pa.array(offsets)).append_column("done", pa.array(done[bins]))
        yield from out.to_batches()

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Assign pieces to sequences: adds ``sequence_id`` and ``offset``.

    Takes any table with a ``length`` of 1 to ``capacity``; its other columns
    stay.  Every partition packs its pieces by best-fit decreasing and
    compares its number of bins with a lower bound.  At the bound the packing
    is final but for the emptiest bin.  Otherwise only full bins are; the other pieces
    are exchanged with other partitions and packed again, in fewer and up to
    ``GROWTH`` times larger tasks, until every partition meets its bound, one task
    packs all that is left, or an exchange has saved no sequence.
    """
    left = stored(pieces, "pieces")
    columns = left.columns
    final, round_, open_before = [], 0, None
    while True:
        round_ += 1
        tasks = max(1, -(-left.count() // (task_pieces * min(GROWTH, 1 << (round_ - 1)))))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema) + ", sequence_id long, offset long, done boolean"
        packed = stored(left.repartition(tasks).mapInArrow(_packer(round_, tasks == 1, capacity), schema), "packed")
        open_now = packed.where("NOT done").agg(F.count_distinct("sequence_id")).first()[0]
        if not open_now or open_now == open_before:
            final.append(packed.drop("done"))
            break
        final.append(packed.where("done").drop("done"))
        left, open_before = packed.where("NOT done").select(*columns), open_now
    result = final[0]
    for more in final[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row per
    piece: ``doc_id, piece, start, length, ids_crc32, ids, sequence_id,
    offset``.  The ``ids`` of a sequence's pieces, by ``offset``, are the
    sequence.  Without ``with_ids`` only the places are returned.  See
    ``token_pieces`` and ``pack_pieces``.

    Packing moves the lengths only, so a task's memory does not depend on the
    ids; these meet their places afterwards.

    A null or empty text is a document of one token, the end id.  Repeated
    rows are packed once for each row.  An empty table gives an empty result.
    """
    pieces = token_pieces(docs, ranks_file, capacity, with_ids)
    if not with_ids:
        return pack_pieces(pieces, capacity)
    pieces = stored(pieces.withColumn("key", F.monotonically_increasing_id()), "token-pieces")
    places = pack_pieces(pieces.select("key", "length"), capacity).drop("length")
    return pieces.join(places, "key").drop("key")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.frombuffer(x, ID_TYPE) for x in batch.column("ids").to_pylist()]
        sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
        columns = {"doc_id": batch.column("doc_id"), "piece": batch.column("piece"), "start": batch.column("start"), "length": pa.array(map(len, ids), pa.int64()),
                   "ids_crc32": pa.array(sums, pa.int64()), "sequence_id": batch.column("sequence_id"), "offset": batch.column("offset")}
        yield pa.RecordBatch.from_pydict(columns)


def digest_pieces(packed: DataFrame) -> DataFrame:
    """The packed pieces with the length and checksum of their ``ids`` in place of the ids."""
    ship_package(packed.sparkSession)
    return packed.mapInArrow(_digest, _PIECES + ", sequence_id long, offset long")
