"""From raw documents to clean token sequences, one stored stage after the other.

Each stage takes ``(spark, docs, base_dir)``, works on all documents that the stage
before kept, and returns a DataFrame. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.decontaminate import remove_leaks
from feedyard.llm.jobs import table, tokenizer, toxicity_model
from feedyard.llm.line_dedup import drop_repeated_lines
from feedyard.llm.near_duplicates import drop_near_duplicates
from feedyard.llm.sentencepiece_codec import encode_texts
from feedyard.llm.storage import stored
from feedyard.llm.toxicity import THRESHOLD, with_scores


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the texts as they are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    return with_scores(docs, toxicity_model(spark, docs, base_dir), "_score").where(F.col("_score") < THRESHOLD).drop("_score")


def dedup_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return _measured(drop_repeated_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with benchmark passages cut out."""
    return _measured(remove_leaks(docs, table(spark, base_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", dedup_lines),
    ("near duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read again."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
