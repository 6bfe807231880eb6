"""Token counts of whole texts, kept in a cache of content digests.

A text is known by the SHA-256 digest of its bytes (NULL is the empty text) and a
tokenizer by that of its model file. Counts found in the cache are reused; of all
texts that miss, each different one is encoded once and its count appended. The
counts are those of the SentencePiece library without begin, end or added tokens.

Equal documents meet only as digests, never as texts, so a text that fills a third
of the table costs no more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedyard.llm.segments import check_pieces, segments
from feedyard.llm.storage import stored
from feedyard.llm.words import slices
from feedyard.sources.tables import ensure_table

CACHE = "tokenizer string, digest binary, n_tokens long"
REMEMBERED = 2_000_000


class SegmentCounts:
    """Token counts of segments, of which up to about ``REMEMBERED`` are remembered."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        check_pieces(self.processor.id_to_piece(list(range(self.processor.get_piece_size()))))
        self.key, self.count = np.empty(0, np.uint64), np.empty(0, np.int64)

    def of(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        found = segments(column)
        key, first, which = np.unique(found.key, return_index=True, return_inverse=True)
        if len(self.key) > REMEMBERED:
            self.key, self.count = self.key[:0], self.count[:0]
        at = np.searchsorted(self.key, key)
        new = np.append(self.key, 0)[at] != key if len(self.key) else np.ones(len(key), bool)
        # The library adds the leading space itself; a lone space is one piece.
        texts = [t[1:] for t in found.texts(first[new])]
        counts = [len(ids) if t else 1 for t, ids in zip(texts, self.processor.encode(texts, num_threads=1))]
        self.key, self.count = np.insert(self.key, at[new], key[new]), np.insert(self.count, at[new], counts)
        count = self.count[np.searchsorted(self.key, key)]
        return np.bincount(found.row, count[which], minlength=len(column)).astype(np.int64)


@lru_cache(maxsize=1)
def segment_counts(model: bytes) -> SegmentCounts:
    """The counts of a Python worker, which the tasks that it runs in turn share."""
    return SegmentCounts(model)


def token_counts(docs: DataFrame, model_path: str, cache_path: str, doc_id: str = "doc_id") -> DataFrame:
    """Per document ``n_bytes`` and ``n_tokens``; new counts are appended to the cache table at ``cache_path``."""
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    shared = spark.sparkContext.broadcast(model)
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    keyed = stored(docs.select(F.col(doc_id), F.octet_length(text).cast("long").alias("n_bytes"), digest), "digests")
    ensure_table(spark, cache_path, CACHE)

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    misses = keyed.groupBy("digest").agg(F.min(doc_id).alias("holder")).join(cached(), "digest", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = segment_counts(shared.value)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(counts.of(part.column("text")))], ["digest", "n_tokens"])

    # One document hands over each missing text. Its id may be NULL or have other texts too, so both must agree.
    held = docs.select(F.col(doc_id).alias("id"), "text", digest.alias("held"))
    texts = held.join(misses.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("holder")) & (F.col("held") == F.col("digest")))
    encoded = texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")
    encoded.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)
    return keyed.join(cached(), "digest").select(doc_id, "n_bytes", "n_tokens")
