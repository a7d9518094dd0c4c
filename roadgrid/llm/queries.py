"""Corpus jobs over a folder of tables, one function for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrid.llm import exact_dedup, html_text, lexical, mixing, near_dedup, packing, sharding, token_counts, top_k, toxicity, url_filter, warc
from roadgrid.session import scratch_path
from roadgrid.sources.tables import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(read_table(spark, root, "pages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a grammar fitted on labels."""
    docs = read_table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_grammar(docs, read_table(spark, root, "labels")))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version."""
    return token_counts.token_totals(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url of every web page is allowed."""
    return url_filter.judge_urls(read_table(spark, root, "pages"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), width=3, percent=85)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches for one vector in a hundred."""
    return top_k.top_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.shard_by_curve(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence of every piece of every document, with a checksum of its token ids."""
    return packing.digest_pieces(packing.pack_documents(read_table(spark, root, "documents")))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match the words of each benchmark item best."""
    return lexical.search(lexical.build_index(read_table(spark, root, "documents")), read_table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page, written to web archives and read back from them."""
    return warc.archived_pages(read_table(spark, root, "pages"), scratch_path(spark, "archives"))
