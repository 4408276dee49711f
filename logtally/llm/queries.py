"""The corpus operators as queries over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    html_text,
    merkle,
    near_dedup,
    periodic_runs as runs,
    pii,
    secret_scan,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from logtally.llm.common import text_or_empty
from logtally.sources.tables import read_table

TOXIC_FROM = 0.7
CONTEXT_TOKENS = 2048
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are equal but for white space, and which one of each group stays."""
    bare = F.regexp_replace(text_or_empty("text"), r"[\x20\x09-\x0D]+", "")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.sha2(bare, 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs, carry=["text_sha256"]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats other places of the corpus, and what is left."""
    left = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and the benchmark texts, or passages of them, that they contain."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and which one stands for it."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    return pii.personal_data_report(pii.find_personal_data(read_table(spark, tables_dir, "documents")))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    path = rank_file()
    both = bpe.decode(bpe.encode(read_table(spark, tables_dir, "documents"), path), path)
    return both.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = html_text.extract_text(pages, html_text.fit(pages), carry=("url",))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.  A third of the ids is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    scores = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, keys and other secrets in every document."""
    docs = read_table(spark, tables_dir, "documents")
    ratios = secret_scan.fit(secret_scan.labelled_strings(docs))
    return secret_scan.secrets_report(secret_scan.find_secrets(docs, ratios))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their URL: fixed rules first, then the reputation of their host."""
    pages = read_table(spark, tables_dir, "pages")
    reputation = url_filter.host_reputation(url_filter.page_outcomes(pages))
    return url_filter.judge_urls(pages, reputation, HOST_RULES)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: how many there are, the one with most periods,
    and digests of all of them and of the text without the repeats."""
    found = runs.find_runs(docs)
    stronger = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.aggregate("runs", none, stronger)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def checked_manifest(docs: DataFrame) -> DataFrame:
    """The Merkle manifest of documents, and whether the digests in ``found``, those of a copy
    of the documents, lead to the same root as those in ``leaf``."""
    rows = merkle.manifest(docs, "leaf", "lang", "doc_id", carry=("doc_id", "found"))
    rows = rows.withColumn("folded", merkle.root_of(F.col("found"), F.col("proof")))
    text = lambda c: F.lower(F.hex(c))
    return rows.select(
        "doc_id",
        *[text(c).alias(c) for c in ("leaf", "subroot", "root")],
        text(merkle.digest(merkle.siblings(F.col("proof")))).alias("proof_sha256"),
        text("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def token_totals(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether they exceed a model's context.

    ``tokenizer`` is a file of the tokenizers library, by default the one for lower-case
    words in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
