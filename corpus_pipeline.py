"""Turn raw documents into tokens for training.

Each stage takes the documents that the one before kept.  All but the last return the
columns of the documents; the last returns token ids and the text that they stand for.
Null texts count as empty.  Rows that repeat an id stay or go together, and rows without an
id stay unless their own text is rejected.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import bpe, decontaminate, exact_dedup, near_dedup, toxicity
from logtally.llm.common import rows_without_ids, stored
from logtally.llm.queries import TOXIC_FROM, rank_file
from logtally.sources.tables import read_table


def _small_batches(spark: SparkSession) -> None:
    """Let Python workers take a thousand documents at a time: ten thousand, Spark's
    default, hold tens of megabytes in every buffer on the way."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = stored(dropped.select(F.col("doc_id").alias("id")).distinct(), "dropped")
    return rows_without_ids(docs, ids, "doc_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    _small_batches(spark)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those that are equal but for white space."""
    _small_batches(spark)
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every class of near duplicates."""
    _small_batches(spark)
    return _without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark text or a passage of a long one."""
    _small_batches(spark)
    return _without(docs, decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    _small_batches(spark)
    tokens = bpe.encode(docs, rank_file(), with_decoded=True)
    return tokens.select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
