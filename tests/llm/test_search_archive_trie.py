"""Word search, web archives and the conversation trie against plain Python.  All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadgrid.llm import lexical, prefix_trie, warc
from roadgrid.session import scratch_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CASE = str.maketrans(lexical.UPPER, lexical.LOWER)


# Word search -----------------------------------------------------------------------------

def _terms(text):
    return TERM.findall((text or "").translate(CASE))


def _ranked(docs, items, k):
    counted = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n_docs, n_words = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(_terms(text)) if t in df}
        scores = []
        for i, c in counted:
            norm = 20 * (50 + 50 * sum(c.values()) * n_docs // n_words)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + norm)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        yield from ((item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k]))


def test_search_ranks_as_a_full_scan_does(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "ärger", "x-y", "7"]
    draw = lambda n: " ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    docs = [(i, draw(rng.randint(1, 60))) for i in range(400)]
    docs += [(None, "w50 w51"), (400, None), (401, ""), (402, "..."), (403, draw(5000)), (404, "W50 w51"), (405, "w50 w51"), (405, "w50 w51")]
    items = [(i, draw(rng.randint(1, 12))) for i in range(30)] + [(30, None), (31, ""), (32, "unseen"), (None, "w50 w51"), (33, "w50"), (33, "w51")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id BIGINT, text STRING, term STRING, score INT").repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id BIGINT, text STRING, doc_id STRING")
    found = lexical.search(lexical.build_index(table, shard_docs=40), asked, k=7)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, _ranked(docs, items, 7)))


def test_search_of_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id BIGINT, item_id BIGINT, text STRING")
    one = spark.createDataFrame([(1, 1, "a word")], "doc_id BIGINT, item_id BIGINT, text STRING")
    for docs, items in ((nothing, one), (one, nothing), (nothing, nothing)):
        assert lexical.search(lexical.build_index(docs), items).collect() == []


def test_pairs_lower_the_bound_of_terms_that_rarely_meet():
    import numpy as np

    tops, hubs, apart = np.array([10, 20, 5]), np.array([0, 1, -1]), np.array([[0, 12], [12, 0]])
    assert lexical._bounds([0, 1, 2], tops, hubs, apart) == [0, 10, 20, 25]
    assert lexical._bounds([0, 1, 2], tops, hubs, apart + 16) == [0, 10, 28, 33]


# Web archives ----------------------------------------------------------------------------

LONG = "<p>" + "The same page. " * 20
PAGES = [(i, f"http://a/{i}", f"<p>Page {i} é</p>" * (1 + i % 40)) for i in range(150)]
PAGES += [(200 + i, "http://b/", LONG) for i in range(50)] + [(199, None, LONG), (None, "http://c/\r\nX: y", LONG), (300, "u", None), (301, "u", ""), (302, "u", "short"), (303, "u", "short"),
          (304, "u", "\r\n\r\nWARC/1.1\r\n" * 20), (305, "u", "x" * 3_000_000), (199, "u", LONG)]


@pytest.fixture(scope="module")
def archive(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id BIGINT, url STRING, html STRING, payload STRING").repartition(3)
    return warc.write_archives(pages, scratch_path(spark, "archive"))


def test_archives_hold_every_page_once(spark, archive):
    rows = warc.read_archives(spark, archive).collect()
    assert len(rows) == len(PAGES)
    first = "<urn:page:199>"
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        revisit = html == LONG and page_id != 199
        expected.append(("revisit" if revisit else "response", f"<urn:page:{'' if page_id is None else page_id}>", url and url.replace("\r\n", "%0D%0A"), first if revisit else None,
                         len(payload), hashlib.sha256(payload).hexdigest(), None if revisit else payload))
    assert sorted((r[:6] for r in rows), key=repr) == sorted((e[:6] for e in expected), key=repr)
    assert Counter(bytes(r["payload"]) for r in rows if r["payload"] is not None) == Counter(e[6] for e in expected if e[6] is not None)


@pytest.mark.parametrize("split", [701, 20_011])
def test_tasks_can_start_at_any_byte(spark, archive, split):
    columns = ["record_type", "record_id", "payload_digest"]
    whole, parts = (warc.read_archives(spark, archive, payloads=False, split_bytes=n).select(columns).collect() for n in (warc.SPLIT_BYTES, split))
    assert sorted(whole) == sorted(parts)


def test_damaged_records_are_told_and_the_next_ones_read(spark):
    import glob

    pages = spark.createDataFrame([(i, "u", f"{i} " + "text " * 50) for i in range(20)], "page_id BIGINT, url STRING, html STRING").coalesce(1)
    folder = warc.write_archives(pages, scratch_path(spark, "damaged"))
    (path,) = glob.glob(f"{folder}/*.warc.gz")
    content = bytearray(open(path, "rb").read())
    second = content.index(warc.MAGIC, 10)
    content[second + 30 : second + 40] = b"\xff" * 10  # A record that was damaged on disk, made up for this test.
    with open(path, "wb") as f:
        f.write(content[:-20])
    kinds = Counter(r["record_type"] for r in warc.read_archives(spark, folder).collect())
    assert kinds == {"response": 18, "damaged": 2}


def test_archive_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING")
    assert warc.archived_pages(nothing, scratch_path(spark, "empty")).collect() == []


# Conversation trie -----------------------------------------------------------------------

def _trie(talks):
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        yield (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())


def _table(spark, talks):
    rows = [(c, i, role, text, "x", 0) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, path STRING, depth INT").repartition(3)


def test_trie_of_made_up_conversations(spark):
    rng = random.Random(9)
    talks = {c: [(rng.choice("ua"), "é" * rng.randint(0, 2)) for _ in range(rng.randint(0, 6))] for c in range(-20, 300)}
    long = [("u", str(i)) for i in range(70)]
    talks |= {1000 + i: long[: rng.randint(30, 70)] + [("a", str(rng.randint(0, 3)))] * rng.randint(0, 3) for i in range(60)}
    talks |= {2000 + i: [("u", "the same")] for i in range(80)}
    everyone = spark.createDataFrame([(c, "x") for c in talks] + [(None, "x")], "conv_id BIGINT, turn STRING")
    found = prefix_trie.prefix_nodes(_table(spark, talks), everyone).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, _trie(talks)))


def test_trie_of_odd_tables(spark):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], schema)).collect() == []
    alone = prefix_trie.prefix_nodes(spark.createDataFrame([], schema), spark.createDataFrame([(4,), (3,)], "conv_id BIGINT")).collect()
    assert [tuple(r) for r in alone] == list(_trie({4: [], 3: []}))
    odd = spark.createDataFrame([(1, None, None, "first"), (1, 5, "u", None), (2, 0, "", "first"), (2, 1, "u", ""), (None, 1, "u", "lost")], schema)
    talk = [("", "first"), ("u", "")]
    assert sorted(map(repr, map(tuple, prefix_trie.prefix_nodes(odd).collect()))) == sorted(map(repr, _trie({1: talk, 2: talk})))


def test_fattest_number(spark):
    pairs = [(a, b) for b in range(0, 70) for a in range(0, b + 1)]
    rows = spark.createDataFrame(pairs, "a INT, b INT").select("a", "b", prefix_trie._fattest(F.col("a"), F.col("b")).alias("f")).collect()
    for a, b, f in rows:
        assert f == (max(range(a + 1, b + 1), key=lambda x: x & -x) if a < b else b)
