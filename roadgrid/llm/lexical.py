"""Ranked word search: MaxScore over document shards, tightened by bounds for pairs of frequent terms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgrid.llm.common import stored
from roadgrid.session import ship_package

#: A shard is closed at this many documents or bytes of text, whichever comes first.
SHARD_DOCS, SHARD_BYTES = 4096, 2 << 20
#: Shards in one file, which is decoded as a whole.
FILE_SHARDS = 16
#: Pairs are kept for this many terms, those in most documents of the corpus.
HUBS = 96
#: Query terms that one pass over the shards answers; more queries take further passes.
PASS_TERMS = 200_000

#: ASCII characters that end a term; everything else, and every character beyond ASCII, belongs to one.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Stands for a missing doc_id inside shards, so that it comes last among equals.
NO_ID = np.iinfo(np.int64).max

_SHARD = "shard long, doc_ids array<long>, lengths array<long>, terms array<string>, holders array<int>, docs array<int>, counts array<int>"


def _folded() -> np.ndarray:
    """For each byte, its lower-case form, or a space if it ends a term."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    ascii_ = np.arange(128)
    inside = (ascii_ >= 48) & (ascii_ <= 57) | (ascii_ >= 65) & (ascii_ <= 90) | (ascii_ >= 97) & (ascii_ <= 122)
    table[:128][~inside] = 32
    return table


_FOLDED = _folded()


def _postings(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, the distinct terms, how many texts hold each, and the texts and counts of all, term by term."""
    blob = _FOLDED[np.frombuffer(b" ".join(texts), np.uint8)]
    inside = blob != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.append(np.flatnonzero(begins[inside]), inside.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(blob[inside])])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    lengths = np.diff(np.searchsorted(np.flatnonzero(begins), text_ends), prepend=0)
    coded = words.dictionary_encode()
    places = coded.indices.to_numpy().astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), lengths)
    places, counts = np.unique(places, return_counts=True)
    holders = np.bincount(places // len(texts), minlength=len(coded.dictionary))
    return lengths, coded.dictionary.cast(pa.string()), holders, places % len(texts), counts


def _row(shard: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    lengths, terms, holders, docs, counts = _postings(texts)
    values = [pa.array(doc_ids, pa.int64()), pa.array(lengths, pa.int64()), terms, *(pa.array(x.astype(np.int32)) for x in (holders, docs, counts))]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), *lists], ["shard", "doc_ids", "lengths", "terms", "holders", "docs", "counts"])


def _indexer(shard_docs: int) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = TaskContext.get().partitionId() << 32, 0
        doc_ids, texts = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                doc_ids.append(doc_id)
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if len(texts) == shard_docs or size >= SHARD_BYTES:
                    yield _row(shard, doc_ids, texts)
                    shard, size, doc_ids, texts = shard + 1, 0, [], []
        if texts:
            yield _row(shard, doc_ids, texts)

    return index


@dataclass
class LexicalIndex:
    """An index to search: ``shards`` hold the postings of bounded runs of documents and the joint maxima of
    pairs of ``hubs``; ``terms`` holds every term with its weight and ``df``, the documents that hold it."""

    shards: DataFrame
    terms: DataFrame
    hubs: list[str]
    documents: int
    words: int


class _Shard:
    """The postings of one shard, with the impact of a term in each of its documents."""

    def __init__(self, batch: pa.RecordBatch, i: int, documents: int, words: int):
        column = lambda name: batch.column(name)[i].values
        self.doc_ids = column("doc_ids").fill_null(NO_ID).to_numpy()
        lengths = column("lengths").to_numpy()
        self.norm = 20 * (50 + 50 * lengths * documents // max(words, 1))
        self.terms, self.docs, self.counts = column("terms"), column("docs").to_numpy(), column("counts").to_numpy().astype(np.int64)
        self.ends = np.cumsum(column("holders").to_numpy())

    def lists(self, terms: pa.Array, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """For each term, its documents and impacts here; None if it has none."""
        found = []
        for place, weight in zip(pc.index_in(terms, self.terms).to_pylist(), weights):
            if place is None or not weight:
                found.append(None)
                continue
            part = slice(self.ends[place - 1] if place else 0, self.ends[place])
            docs, counts = self.docs[part], self.counts[part]
            found.append((docs, weight * (1_000_000_000 * counts // (1000 * counts + self.norm[docs]))))
        return found


def _pairer(hubs: list[str], weights: np.ndarray, documents: int, words: int) -> Callable:
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = _Shard(batch, i, documents, words)
                impacts = np.zeros((len(hubs), len(shard.doc_ids)), np.int64)
                for row, held in zip(impacts, shard.lists(pa.array(hubs, pa.string()), weights)):
                    if held:
                        row[held[0]] = held[1]
                joint = np.zeros((len(hubs), len(hubs)), np.int64)
                for a in range(len(hubs) - 1):
                    with_a = np.flatnonzero(impacts[a])
                    others = impacts[a + 1 :, with_a]
                    joint[a, a + 1 :] = np.where(others > 0, others + impacts[a, with_a], 0).max(axis=1, initial=0)
                yield batch.slice(i, 1).append_column("joint", pa.array([(joint + joint.T).ravel()], pa.list_(pa.int64())))

    return pair


def build_index(docs: DataFrame, shard_docs: int = SHARD_DOCS) -> LexicalIndex:
    """Index whole texts for ``search``; takes ``doc_id, text`` and ignores other columns.

    Every task turns its documents into shards of bounded size, each one row
    with the postings of all its terms.  For every pair of the ``HUBS`` most
    frequent terms that meet in a document, a shard's pair list holds the
    highest joint impact.  A null text has no terms and counts nowhere.
    """
    ship_package(docs.sparkSession)
    shards = stored(docs.select("doc_id", "text").mapInArrow(_indexer(shard_docs), _SHARD), "word-shards", FILE_SHARDS)
    held = F.size(F.filter("lengths", lambda n: n > 0))
    totals = shards.agg(F.sum(held), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    documents, words = totals[0] or 0, totals[1] or 0
    entries = shards.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1))).cast("long")
    terms = stored(entries.groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.holders").alias("df")).withColumn("weight", weight), "terms")
    hubs = terms.orderBy(F.desc("df"), "term").limit(HUBS).collect()
    pairer = _pairer([h["term"] for h in hubs], np.array([h["weight"] for h in hubs], np.int64), documents, words)
    paired = stored(shards.mapInArrow(pairer, _SHARD + ", joint array<long>"), "paired-shards", FILE_SHARDS)
    return LexicalIndex(paired, terms, [h["term"] for h in hubs], documents, words)


def _bounds(order: list[int], tops: np.ndarray, hubs: np.ndarray, joint: np.ndarray) -> list[int]:
    """The highest score that a document can get from the first 0, 1, 2... terms of ``order``.

    A term adds its own maximum, or makes a pair with the term before it: a
    document with both gets their joint maximum at most, one with either the
    larger of the two.
    """
    bounds = [0]
    for i, term in enumerate(order):
        bound = bounds[i] + int(tops[term])
        if i and hubs[term] >= 0 and hubs[order[i - 1]] >= 0:
            both = max(int(joint[hubs[term], hubs[order[i - 1]]]), int(tops[term]), int(tops[order[i - 1]]))
            bound = min(bound, bounds[i - 1] + both)
        bounds.append(bound)
    return bounds


def _best(terms: list[int], lists: list, tops: np.ndarray, hubs: np.ndarray, joint: np.ndarray, least: int, k: int, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard, with their scores, that may be among the ``k`` best; ``least`` is the score to reach.

    ``total`` is a zeroed number for each document of the shard and is zeroed again.
    """
    order = sorted((t for t in terms if lists[t] is not None), key=lambda t: tops[t])
    bounds = _bounds(order, tops, hubs, joint)
    optional = sum(b < least for b in bounds) - 1 if least else 0
    if optional == len(order):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    for t in order[optional:]:
        total[lists[t][0]] += lists[t][1]
    docs = np.flatnonzero(total)
    scores = total[docs]
    total[docs] = 0
    for i in range(optional, -1, -1):
        if len(scores) >= k:
            least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        near = scores + bounds[i] >= least
        docs, scores = docs[near], scores[near]
        if i and len(docs):
            held, impacts = lists[order[i - 1]]
            places = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            scores = scores + np.where(held[places] == docs, impacts[places], 0)
    return docs, scores


def _searcher(queries, hub_terms: list[str], documents: int, words: int, k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vocabulary, weights = queries.value
        terms = pa.array(vocabulary, pa.string())
        hubs = np.array([hub_terms.index(t) if t in hub_terms else -1 for t in vocabulary])
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item, _ in items}
        for batch in batches:
            for i in range(batch.num_rows):
                shard = _Shard(batch, i, documents, words)
                joint = batch.column("joint")[i].values.to_numpy().reshape(len(hub_terms), -1)
                lists = shard.lists(terms, weights)
                tops = np.array([x[1].max() if x else 0 for x in lists])
                total = np.zeros(len(shard.doc_ids), np.int64)
                for item, own in items:
                    ids, scores = best[item]
                    found, found_scores = _best(own, lists, tops, hubs, joint, int(scores[-1]) if len(scores) == k else 0, k, total)
                    if len(found):
                        ids, scores = np.append(ids, shard.doc_ids[found]), np.append(scores, found_scores)
                        first = np.lexsort((ids, -scores))[:k]
                        best[item] = ids[first], scores[first]
        counts = [len(ids) for ids, _ in best.values()]
        if sum(counts):
            ids, scores = (np.concatenate([b[i] for b in best.values()]) for i in (0, 1))
            yield pa.RecordBatch.from_pydict({"item": pa.array(np.repeat(list(best), counts)), "doc_id": pa.array(ids, mask=ids == NO_ID), "score": pa.array(scores)})

    return search


def search(index: LexicalIndex, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank`` (from 1), ``doc_id, score``.

    Takes ``item_id, text`` and ignores other columns.  Terms are runs of
    letters and digits, with everything beyond ASCII as letters; only A to Z
    are lower-cased.  An item's terms count once each.  A term found ``tf``
    times in a document of ``n`` terms adds its weight times ``tf / (tf +
    norm(n))``, in whole numbers, so that scores are exact.

    A task goes through its shards with the best hits so far.  Terms that
    together can't lift a document to the last of these are optional: they
    find no documents, and are looked up only where they still matter.

    Only scores above 0 are hits, so an item without terms has none.  Equal
    scores go by ``doc_id``, with a missing one last; every row is a document
    or item of its own, also where ids repeat.  Empty tables give an empty
    result.
    """
    spark = items.sparkSession
    words = F.array_remove(F.array_distinct(F.split(F.translate("text", UPPER, LOWER), BREAKS)), "")
    asked = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", words.alias("words")), "items")
    weighted = asked.select("item", F.explode("words").alias("term")).join(index.terms, "term")
    queries = weighted.groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    passes = max(1, -(-(asked.agg(F.sum(F.size("words"))).first()[0] or 0) // PASS_TERMS))
    queries = stored(queries.withColumn("turn", F.pmod(F.xxhash64("item"), F.lit(passes))), "queries")
    hits = []
    for turn in range(passes):
        own = queries.where(F.col("turn") == turn).collect()  # About PASS_TERMS terms.
        weights = {t["term"]: t["weight"] for q in own for t in q["terms"]}
        places = {term: i for i, term in enumerate(weights)}
        sent = spark.sparkContext.broadcast(([(q["item"], [places[t["term"]] for t in q["terms"]]) for q in own], list(weights), np.array(list(weights.values()), np.int64)))
        hits.append(index.shards.mapInArrow(_searcher(sent, index.hubs, index.documents, index.words, k), "item long, doc_id long, score long"))
    found = hits[0]
    for more in hits[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
