"""Document operators against plain Python on small, odd tables.  All texts are made up."""

import glob
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadgrid.llm import exact_dedup, mixing, near_dedup, packing, sharding, token_counts, tokens, toxicity
from roadgrid.session import scratch_path

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, size STRING, kept STRING"
VOCABULARY = [a + b for a in "ka lo mi ru te su na".split() for b in "ba do fi gu he".split()]


def _words(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def _table():
    """Copies, copies up to white space, near copies, nulls, empties, a long text, repeated rows and clashing columns."""
    rng = random.Random(3)
    base = [_words(rng, rng.randint(1, 120)) for _ in range(60)]
    texts = base + [base[0]] * 40 + [base[1].replace(" ", "\t\n ")] * 3 + [None, "", " \n", "Ärger ü", "a b", "A B"] + [_words(rng, 6000)]
    for _ in range(60):
        words = (base[2] + " " + base[3] + " " + base[4]).split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
        texts.append(" ".join(words))
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", "é", None]), "x", "y") for i, t in enumerate(texts)]
    return rows + [(5000, "twice the same", "en", "b", "x", "y")] * 2


ROWS = _table()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, nothing):
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = sorted((i, min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert Counter(r["keep_id"] for r in found if r["kept"]) == {min(g)[1]: 1 for g in groups.values()}
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])
    assert exact_dedup.exact_duplicates(nothing).count() == 0


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, nothing, width, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in ROWS}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    found = near_dedup.near_duplicates(docs, width, percent).collect()
    assert len(found) == len(ROWS)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    found = dict(near_dedup.components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {199: 199, 200: 199}


def test_source_mix(docs, nothing, spark):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(ROWS)
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((i, len((t or "").encode().split())) for i, t, *_ in ROWS)
    totals, source = Counter(), {r[0]: r[3] for r in ROWS}
    for r in found:
        totals[source[r["doc_id"]]] += r["size"]
    weights = dict(zip(["a", "b", "c", "é", None], (5, 2, 1, 5, 2)))
    left, open_, target = 1.5 * sum(totals.values()), set(weights), {}
    while over := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 2 * totals[s]}:
        target |= {s: 2 * totals[s] for s in over}
        left, open_ = left - sum(2 * totals[s] for s in over), open_ - over
    target |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    taken = Counter()
    for r in found:
        s = source[r["doc_id"]]
        assert (r["source_size"], r["target"]) == (totals[s], pytest.approx(target[s]))
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] in (0, 1, 2)
        taken[s] += r["taken"]
    assert all(taken[s] == pytest.approx(target[s], rel=0.05) for s in target)
    assert sorted(mixing.mix_sources(docs.repartition(3)).collect()) == sorted(found)
    assert mixing.mix_sources(nothing).count() == 0
    assert [r["taken"] for r in mixing.mix_sources(spark.createDataFrame([(1, None, None, None, "", "")], SCHEMA)).collect()] == [0]


def test_source_mix_fills_targets_with_unequal_chances(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * 2 ** rng.randint(0, 7)), rng.choice("aab")) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    found = [r for r in mixing.mix_sources(docs, weights=(1, 3)).collect() if r["target"] % r["source_size"]]
    more = defaultdict(list)
    for r in found:
        more[r["size"]].append(r["copies"] - int(r["target"] // r["source_size"]))
    shares = [sum(x) / len(x) for _, x in sorted(more.items())]
    assert shares[0] < 0.5 * shares[4] < 0.5 * shares[7] + 0.1 and shares[2] < shares[5]
    # No document that was left out would still fit.
    gap = found[0]["target"] - sum(r["taken"] for r in found)
    assert 0 <= gap < min(size for size, x in more.items() if 0 in x)


def test_shards_follow_a_connected_curve(spark):
    cells = spark.range(8**3).select((F.col("id") % 8).alias("x"), (F.floor(F.col("id") / 8) % 8).alias("y"), F.floor(F.col("id") / 64).alias("z"))
    path = [tuple(r)[:3] for r in sharding.hilbert_index(cells, ["x", "y", "z"], bits=3).orderBy("curve").collect()]
    assert len(set(path)) == 512 and all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards(docs, nothing):
    found = sharding.shard_by_curve(docs, 7).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in ROWS)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_by_curve(nothing).count() == 0


def test_written_shards_hold_whole_documents_and_skip_files(spark):
    rng = random.Random(8)
    rows = [(i, _words(rng, 2 ** rng.randint(0, 9)), rng.choice(["de", "en", "es", "fr"]), rng.choice("abcd")) for i in range(2000)]
    folder = scratch_path(spark, "shards")
    written = sharding.write_shards(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING"), folder, 16)
    assert sorted(map(tuple, written.select("doc_id", "text", "lang", "source").collect())) == rows
    files = [pq.ParquetFile(f) for f in glob.glob(f"{folder}/shard=*/*.parquet")]
    assert len(files) >= 16
    for f in files:
        slots = f.read(["slot"]).column(0).to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))
    for column, value in (("lang", "de"), ("source", "c"), ("size", 3000)):
        ranges = [f.metadata.row_group(0).column(f.schema_arrow.names.index(column)).statistics for f in files]
        assert sum(x.min <= value <= x.max for x in ranges) <= 0.7 * len(files), column


def test_packed_sequences(docs, nothing):
    tokenizer = Tokenizer.from_file(tokens.default_ranks_file().replace(".tiktoken", ".json"))
    expected = Counter(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for _, t, *_ in ROWS)
    found = [r.asDict() | {"ids": np.frombuffer(r["ids"], packing.ID_TYPE).tolist()} for r in packing.pack_documents(docs, capacity=128, with_ids=True).collect()]
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r["ids"]) == r["length"] <= 128 and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        assert r["length"] == 128 or r["piece"] == 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        if r["doc_id"] != 5000:
            texts[r["doc_id"]].append((r["start"], r["ids"]))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 128
    whole = Counter(tuple(x for _, ids in sorted(pieces) for x in ids) for pieces in texts.values())
    assert whole == expected - Counter({tuple(tokenizer.encode("twice the same").ids + [2]): 2})
    bound = packing.fewest_bins(np.array([r["length"] for r in found]), 128)
    assert bound <= len(sequences) <= 1.01 * bound
    assert packing.pack_documents(nothing).count() == 0


def test_packing_returns_token_ids_by_default(docs):
    packed = packing.pack_documents(docs, capacity=128)
    assert dict(packed.dtypes)["ids"] == "binary"
    rows = packed.collect()
    assert Counter(map(tuple, packing.digest_pieces(packed).collect())) == Counter(
        (r["doc_id"], r["piece"], r["start"], len(r["ids"]) // 2, r["ids_crc32"], r["sequence_id"], r["offset"]) for r in rows)


def test_very_long_white_space_has_the_same_ids():
    tokenizer, ours = Tokenizer.from_file(tokens.default_ranks_file().replace(".tiktoken", ".json")), tokens.encoding(open(tokens.default_ranks_file(), "rb").read())
    for text in (" " * 1_000_000, "a word" + " \n\t" * 300_000 + "and <|endoftext|>more", "\n" * 1_000_001 + " x"):
        assert tokens.token_ids(ours, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_partitions_with_gaps_exchange_pieces(spark):
    lengths = [51, 27, 23] * 100
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id BIGINT, length BIGINT")
    packed = packing.pack_pieces(pieces, capacity=101, task_pieces=16).collect()
    assert sorted(r["id"] for r in packed) == list(range(300))
    assert len({r["sequence_id"] for r in packed}) <= 104


def test_bound_is_never_above_the_best_packing():
    assert packing.fewest_bins(np.array([60, 60, 60]), 100) == 3
    assert packing.fewest_bins(np.array([50, 50, 50, 50]), 100) == 2
    assert packing.fewest_bins(np.array([51, 49, 1]), 100) == 2
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        assert -(-lengths.sum() // 100) <= packing.fewest_bins(lengths, 100) <= len(packing.best_fit(lengths, 100)[2])


def test_token_totals_follow_changes(spark, docs, nothing, scratch_dir):
    totals = token_counts.TokenTotals(spark, f"{scratch_dir}/totals-{random.random()}")
    assert totals.totals().count() == 0
    rows = token_counts.count_tokens(docs)
    counts = rows.collect()
    tokenizer = tokens.encoding(open(tokens.default_ranks_file(), "rb").read())
    assert Counter(r["tokens"] for r in counts) == Counter(len(tokenizer.encode(t or "")) for _, t, *_ in ROWS)
    for _ in range(2):  # The second time changes nothing.
        totals.apply("first", inserted=rows)
    old = rows.where("doc_id < 10")
    totals.apply("second", deleted=rows.where("source = 'b'"), revised=(old.where("source != 'b'"), old.where("source != 'b'").withColumn("tokens", F.col("tokens") + 1)))
    expected = defaultdict(lambda: [0, 0])
    for r in counts:
        if r["source"] != "b":
            key = expected[r["source"], r["lang"]]
            key[0] += 1
            key[1] += r["tokens"] + (r["source"] is not None and r["doc_id"] < 10)
    assert {(r["source"], r["lang"]): [r["documents"], r["tokens"]] for r in totals.totals().collect()} == expected
    assert token_counts.token_totals(nothing).count() == 0


def test_toxicity(spark, nothing):
    rng = random.Random(5)
    rows = [(i, _words(rng, 60) + (f". {rng.choice(VOCABULARY)} zork{rng.choice('abcdefg')} lo" if i % 7 == 0 else "") + ".") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    labels = docs.select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("toxic"))
    grammar = toxicity.fit_grammar(docs, labels)
    assert any(s.startswith("zork") for s in grammar.stems)
    found = toxicity.score_toxicity(docs, grammar).where("held_out").collect()
    assert all(r["predicted"] == (r["doc_id"] % 7 == 0) and 0 <= r["score"] <= 1 for r in found)
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "you idiot")], "doc_id BIGINT, text STRING")
    assert [r["score"] < 0.5 for r in toxicity.score_toxicity(odd, grammar).orderBy("doc_id").collect()] == [False, True, True]
    bare = toxicity.fit_grammar(nothing, labels)
    assert toxicity.score_toxicity(nothing, bare).count() == 0


def test_clauses_weigh_denial_reports_and_targets():
    grammar = toxicity.ToxicityGrammar({"idiot": 1.0})
    plain, denied, reported = (grammar.strength(t) for t in ("You idiot.", "He is not an idiot.", "She said he is an idiot."))
    assert plain == 1 and denied == toxicity.DENIED and reported == toxicity.REPORTED
    assert grammar.strength("I will kill you") == toxicity.THREAT and grammar.strength("kill the lights") == 0
    assert grammar.strength("not bad. idiot! idiot") == 2


def test_threats_keep_denial_and_reports_until_their_target():
    grammar = toxicity.ToxicityGrammar({"idiot": 1.0})
    assert grammar.strength("I would never kill you") == pytest.approx(toxicity.THREAT * toxicity.DENIED)
    assert grammar.strength("He said he will kill you") == pytest.approx(toxicity.THREAT * toxicity.REPORTED)
    assert grammar.strength("She wrote that he would not kill them") == pytest.approx(toxicity.THREAT * toxicity.REPORTED * toxicity.DENIED)
    assert grammar.strength("Ich werde dich umbringen") == toxicity.THREAT
    assert grammar.strength("Can you kill the lights before you go?") == 0


def test_words_that_only_begin_like_threats_or_insults_are_harmless():
    grammar = toxicity.ToxicityGrammar(dict.fromkeys(toxicity.INSULTS, 1.0))
    harmless = ["This stable release lets you update", "Killer whales follow you", "You are the putative author", "You need a flame retardant", "He is a clownfish"]
    assert [grammar.strength(t) for t in harmless] == [0] * 5
    assert grammar.strength("They killed him") == toxicity.THREAT and grammar.strength("You are idiots") == 1


def test_insults_without_a_target_count_less(spark):
    rng = random.Random(6)
    insults = "trash clown idiot scum loser".split()
    rows = [(i, " ".join(_words(rng, 9) + f" {rng.choice(insults)} " * (i % 7 == 0) for _ in range(4))) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    grammar = toxicity.fit_grammar(docs, docs.select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("toxic")))
    neutral = ["Could you take out the trash?", "The clown made the children laugh.", "Your trash is full."]
    aimed = ["You are such a pathetic clown.", "He is trash.", "Du bist ein Abschaum."]
    assert [grammar.strength(t) for t in neutral] == [toxicity.BARE] * 3 and all(grammar.strength(t) >= 1 for t in aimed)
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(neutral)) + rows[:1], "doc_id BIGINT, text STRING").coalesce(1), grammar)
    assert [r["predicted"] for r in found.collect()] == [0, 0, 0, 1]
