"""Stages of the corpus pipeline on rows that share an id or have none.  All texts are made up."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadgrid.llm.common import stored
from roadgrid.llm.packing import ID_TYPE
from roadgrid.llm.tokens import default_ranks_file, encoding
from roadgrid.session import scratch_path

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


@pytest.fixture(scope="module")
def folder(spark):
    """A folder of tables whose labels name no document, so only the known insults count."""
    root = scratch_path(spark, "tables")
    spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{root}/labels.parquet")
    return root


def _after(spark, stage, folder, rows):
    return Counter(map(tuple, stage(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), folder).collect()))


def test_toxic_rows_go_whatever_id_they_share(spark, folder):
    clean = [(i, "a quiet day by the lake", "en", "a") for i in (1, None, None)]
    toxic = [(i, "you idiot, you moron, you pathetic worthless scum. you are an idiot", "en", "a") for i in (1, None, 2)]
    assert _after(spark, corpus_pipeline.drop_toxic, folder, clean + toxic) == Counter(clean)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_of_each_group_stays(spark, folder, stage):
    same, other = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    rows = [(7, same, "en", "a")] * 3 + [(None, same, "en", "b")] * 2 + [(4, same, "de", "b")] + [(None, other, "en", "a")] * 4
    assert _after(spark, stage, folder, rows) == Counter([(4, same, "de", "b"), (None, other, "en", "a")])


def test_rows_of_a_stored_table_are_numbered_without_a_copy(spark, folder, monkeypatch):
    path = f"{folder}/some docs.parquet"
    spark.createDataFrame([(i % 3, f"text {i}", "en", "a") for i in range(100)], SCHEMA).repartition(4).write.parquet(path)
    table = spark.read.parquet(path)
    copies = []
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, label: copies.append(label) or stored(df, label))
    rows = corpus_pipeline._keyed(table)
    first = {r["key"]: r["doc"]["text"] for r in rows.collect()}
    assert not copies and sorted(first.values()) == sorted(f"text {i}" for i in range(100))
    assert first == {r["key"]: r["doc"]["text"] for r in rows.repartition(7).collect()}
    # Here a row of the file is two rows of the table.
    twice = corpus_pipeline._keyed(table.withColumn("n", F.explode(F.array(F.lit(1), F.lit(2)))))
    assert copies == ["keyed"] and twice.select("key").distinct().count() == 200
    corpus_pipeline._keyed(table.limit(50))
    assert copies == ["keyed"] * 2


def test_mix_repeats_rows_not_ids(spark, folder):
    rows = [(None, f"word{i} and more", "en", "a") for i in range(40)] + [(5, "twice the same", "en", "b")] * 40
    mixed = _after(spark, corpus_pipeline.mix, folder, rows)
    words = Counter()
    for (_, text, _, source), n in mixed.items():
        words[source] += n * len(text.split())
    # Weights 5 and 2 divide 360 words; the first source is full at twice its 120.
    assert words["a"] == 240 and 114 <= words["b"] <= 120
    assert all(n == 2 for (_, _, _, source), n in mixed.items() if source == "a")


def test_packing_stores_the_tokens_of_every_document(spark, folder):
    texts = ["one quiet day", "one quiet day", "", "by the lake " * 900]
    packed = corpus_pipeline.pack(spark, spark.createDataFrame([(None, t, "en", "a") for t in texts], SCHEMA), folder).collect()
    packed = [r.asDict() | {"ids": np.frombuffer(r["ids"], ID_TYPE).tolist()} for r in packed]
    tokenizer = encoding(open(default_ranks_file(), "rb").read())
    assert sum(len(r["ids"]) for r in packed) == sum(len(tokenizer.encode(t)) + 1 for t in texts)
    assert sorted(tokenizer.decode(r["ids"][:-1]) for r in packed if r["piece"] == 0 and r["length"] < 10) == sorted(texts[:3])
