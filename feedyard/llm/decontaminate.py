"""Benchmark decontamination: find and cut benchmark passages in training documents.

Every batch of documents (a shard) gets an FM-index over its words. All windows
of ``WINDOW`` consecutive benchmark words are searched in it backwards, their
occurrences located by sampled suffix positions, and overlapping ones merged into
spans. An item of fewer words is one window; an item without words has none.

Words that no benchmark item holds can be in no occurrence, nor can stretches
between them that are shorter than the shortest window, so a shard's index leaves
them out. The benchmark is sent to the tasks in blocks of bounded size and each
block is searched on its own, so a benchmark of any size works.

Documents need an ``id`` and a ``text`` column; NULL and empty texts have no
words. Documents are only scanned: nothing is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.fm_index import FMIndex
from feedyard.llm.words import row_counts, slices, text_bytes, text_column, words

WINDOW = 10
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

REPORT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


class Phrases(NamedTuple):
    """The windows of a block of benchmark items."""

    vocabulary: np.ndarray  # sorted word hashes; a word's symbol is its index plus 2
    windows: dict[int, np.ndarray]  # by length: one row of symbols per different window
    owners: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: window index and item, sorted by window
    items: np.ndarray


def phrases(items: list[str | None], texts: list[str]) -> Phrases:
    found = words(pa.array(texts, pa.string()))
    vocabulary, symbol = np.unique(found.key, return_inverse=True)
    named = np.array([i is not None for i in items], bool)
    names, item = np.unique(np.array([i or "" for i in items], str), return_inverse=True)
    count = row_counts(found.row, len(texts))
    first = np.cumsum(count) - count
    windows, owners = {}, {}
    for length in sorted(set(np.minimum(count, WINDOW).tolist()) - {0}):
        rows = np.flatnonzero(np.minimum(count, WINDOW) == length)
        each = count[rows] - length + 1
        at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - first[rows], each)
        table, which = np.unique(symbol[at[:, None] + np.arange(length)] + 2, axis=0, return_inverse=True)
        pairs = np.unique(np.stack((which.reshape(-1), np.repeat(item[rows], each)), 1)[np.repeat(named[rows], each)], axis=0)
        windows[length], owners[length] = table, (pairs[:, 0], pairs[:, 1])
    return Phrases(vocabulary, windows, owners, names)


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> list[Broadcast]:
    """The benchmark's windows as broadcasts of at most ``BLOCK_BYTES`` of text each (one item at least)."""
    sc = benchmark.sparkSession.sparkContext
    blocks, items, texts, size = [], [], [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("string")).where(F.col(text).isNotNull())
    for item, body in rows.toLocalIterator():
        if texts and size + len(body) > BLOCK_BYTES:
            blocks.append(sc.broadcast(phrases(items, texts)))
            items, texts, size = [], [], 0
        items.append(item)
        texts.append(body)
        size += len(body)
    return [*blocks, sc.broadcast(phrases(items, texts))] if texts else blocks


class Leaks(NamedTuple):
    """What one slice of documents shares with the benchmark."""

    found: object  # the slice's words
    hit: np.ndarray  # for each word, whether an occurrence covers it
    row: np.ndarray  # pairs of a document's row and an item's name
    item: np.ndarray


def leaks(column: pa.Array, blocks: list[Broadcast]) -> Leaks:
    found = words(column)
    n = len(found.key)
    cover, rows, names = np.zeros(n + 1, np.int64), [], []
    for block in (b.value for b in blocks):
        if not block.windows or not n:
            continue
        at = np.minimum(np.searchsorted(block.vocabulary, found.key), len(block.vocabulary) - 1)
        known = np.flatnonzero(block.vocabulary[at] == found.key)
        if not known.size:
            continue
        # Stretches of known words within one document; 1 separates those that are kept.
        breaks = np.flatnonzero((np.diff(known) != 1) | (np.diff(found.row[known]) != 0)) + 1
        length = np.diff(np.concatenate(([0], breaks, [len(known)])))
        stretch = np.repeat(np.arange(len(length)), length)
        kept = np.flatnonzero(np.repeat(length >= min(block.windows), length))
        if not kept.size:
            continue
        place = np.arange(len(kept)) + np.cumsum(np.concatenate(([False], np.diff(stretch[kept]) != 0)))
        symbols = np.ones(place[-1] + 1, np.int64)
        symbols[place] = at[known[kept]] + 2
        word = np.zeros(len(symbols), np.int64)
        word[place] = known[kept]
        index = FMIndex(symbols, len(block.vocabulary) + 1)
        for size, table in block.windows.items():
            window, position = index.find(table)
            first = word[position]
            np.add.at(cover, first, 1)
            np.add.at(cover, first + size, -1)
            pair = np.unique(np.stack((found.row[first], window), 1), axis=0)
            owned, item = block.owners[size]
            low, high = np.searchsorted(owned, pair[:, 1]), np.searchsorted(owned, pair[:, 1], "right")
            each = high - low
            rows.append(np.repeat(pair[:, 0], each))
            names.append(block.items[item[np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - low, each)]])
    empty = np.empty(0, np.int64)
    return Leaks(found, np.cumsum(cover[:n]) > 0, np.concatenate([empty, *rows]), np.concatenate([empty.astype(str), *names]))


def leak_report(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and the items they come from.

    ``items_sha256`` is the digest of the items' ids, sorted as text and joined by commas.
    Passages of items without an id count as hit, but not in ``n_items`` and ``items_sha256``.
    """
    blocks = benchmark_blocks(benchmark)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SHARD_BYTES):
            got = leaks(part.column("text"), blocks)
            items = [set() for _ in range(part.num_rows)]
            for row, item in zip(got.row.tolist(), got.item.tolist()):
                items[row].add(item)
            n_hit = row_counts(got.found.row[got.hit], part.num_rows)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(row_counts(got.found.row, part.num_rows)), pa.array(n_hit),
                pa.array([len(x) for x in items], pa.int64()),
                pa.array([hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in items], pa.string()),
                pa.array(n_hit > 0),
            ], [doc_id, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col("text")).mapInArrow(report, f"`{doc_id}` {kind}, {REPORT}")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with every benchmark passage cut out of ``text``; all else stays as it is."""
    blocks = benchmark_blocks(benchmark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SHARD_BYTES):
            column = part.column("text")
            found, hit, _, _ = leaks(column, blocks)
            if hit.any():
                data, offsets = text_bytes(column)
                # A span reaches from its first word to its last; neighbours of one text are one span.
                joined = np.append(hit[:-1] & hit[1:] & (found.row[:-1] == found.row[1:]), False)
                end = np.where(joined, np.append(found.start[1:], 0), found.end)
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, found.start[hit], 1)
                np.add.at(edges, end[hit], -1)
                keep = np.cumsum(edges[:-1]) == 0
                column = text_column(data[keep], np.concatenate(([0], np.cumsum(keep)))[offsets], column)
            yield part.set_column(part.schema.get_field_index("text"), part.schema.field("text"), column)

    return docs.mapInArrow(cut, docs.schema)
