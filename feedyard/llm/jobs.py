"""Runnable jobs on training text: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``{base_dir}/{name}.parquet``. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.decontaminate import leak_report
from feedyard.llm.embedding_links import embedding_links
from feedyard.llm.licenses import license_report
from feedyard.llm.line_dedup import drop_repeated_lines
from feedyard.llm.main_text import main_texts
from feedyard.llm.near_duplicates import near_duplicate_classes
from feedyard.llm.sentencepiece_codec import encode_texts
from feedyard.llm.sharding import assign_shards
from feedyard.llm.token_counts import token_counts
from feedyard.llm.toxicity import THRESHOLD, Model, fit, with_scores
from feedyard.session import job_dir

SHARDS = 8
TOKEN_LIMIT = 4096
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer(name: str = PIECES) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by the CRC-32 of their id: their labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> Model:
    return fit(docs, table(spark, base_dir, "labels").where(~held_out()), "toxic")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = table(spark, base_dir, "documents")
    scored = with_scores(docs.select("doc_id", "text"), toxicity_model(spark, docs, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as token ids."""
    return encode_texts(table(spark, base_dir, "documents"), tokenizer())


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier one."""
    return drop_repeated_lines(table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt to shards whose bytes are nearly equal."""
    placed = assign_shards(table(spark, base_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``TOKEN_LIMIT``.

    With a state folder, counts are kept for the next call.
    """
    counts = token_counts(table(spark, base_dir, "documents"), tokenizer(), f"{job_dir(spark, 'token-counts', base_dir)}/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items."""
    return leak_report(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def embedding_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links of every embedding; one of each connected class is kept."""
    linked = embedding_links(table(spark, base_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_report(table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page, without menus, notices and other boilerplate."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", main_texts("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
