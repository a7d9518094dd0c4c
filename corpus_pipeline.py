"""Turn a table of documents into training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, with the folder of tables for what
else it needs, and returns the documents it keeps, in all their columns; the
last returns the packed pieces with their token ids.  ``run`` writes the result of every stage
below the shared checkpoint folder and reads it back for the next.

Every row is a document of its own, also where rows share a ``doc_id`` or have
none.  Null and empty texts are one group of copies.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgrid.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from roadgrid.llm.common import stored
from roadgrid.sources.tables import read_table

#: Bits of a row's number that tell its place in its file; the others number the files.
FILE_ROW_BITS = 40


def _placed(docs: DataFrame) -> DataFrame | None:
    """``key, doc`` with keys that tell the file of each row and its place there.

    None if ``docs`` isn't every row of some files, each once: only then do
    the same rows come with the same keys whenever they are read.
    """
    try:
        placed = docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), F.struct("*").alias("doc"))
        held = docs.sparkSession.read.parquet(*map(unquote, docs.inputFiles())).count()
    except AnalysisException:
        return None
    # One row for each file.
    numbers = placed.select("file").distinct().select("file", (F.row_number().over(Window.orderBy("file")) - 1).cast("long").alias("number"))
    rows = placed.join(F.broadcast(numbers), "file").select((F.shiftleft("number", FILE_ROW_BITS) + F.col("row")).alias("key"), "doc")
    found = rows.agg(F.count(F.lit(1)), F.count_distinct("key")).first()
    return rows if tuple(found) == (held, held) else None


def _keyed(docs: DataFrame) -> DataFrame:
    """``key, doc``: every row with a number of its own, which stays when the rows are read again.

    The texts of a stored table aren't copied for this; other rows are stored with their numbers.
    """
    rows = _placed(docs)
    if rows is not None:
        return rows
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc")), "keyed")


def _by_key(rows: DataFrame) -> DataFrame:
    """Documents for an operator, which gets the key of each row as its ``doc_id``."""
    return rows.select(F.col("key").alias("doc_id"), "doc.text", "doc.source")


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is in ``keys``."""
    return rows.join(keys, "key", "left_semi").select("doc.*")


def _first_of_each(rows: DataFrame, groups: DataFrame, *preferred: Column) -> DataFrame:
    """One document of each group in ``key, group``: the first by ``preferred``, then by ``doc_id`` with null last."""
    place = F.struct(*preferred, F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("key").alias("key"))
    firsts = rows.select("key", place.alias("place")).join(groups, "key").groupBy("group").agg(F.min("place").alias("first"))
    return _only(rows, firsts.select("first.key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a grammar fitted on the labels predicts to be toxic."""
    return toxicity.without_toxic(docs, toxicity.fit_grammar(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts: the longest, then the one with the smallest id."""
    rows = _keyed(docs)
    groups = exact_dedup.exact_duplicates(_by_key(rows)).select(F.col("doc_id").alias("key"), F.col("keep_id").alias("group"))
    return _first_of_each(rows, groups, -F.coalesce(F.length("doc.text"), F.lit(0)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share most of their five-word shingles: the one with the smallest id."""
    rows = _keyed(docs)
    groups = near_dedup.near_duplicates(_by_key(rows)).select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    return _first_of_each(rows, groups)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source reaches its share of the mix."""
    rows = _keyed(docs)
    copies = mixing.mix_sources(_by_key(rows)).where("copies > 0").select(F.col("doc_id").alias("key"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return rows.join(copies, "key").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences: the token ids of every piece, with its sequence and offset."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
