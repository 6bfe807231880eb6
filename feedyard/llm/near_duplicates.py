"""Near-duplicate documents by DartMinHash signatures.

A document is the weighted set of its runs of ``SHINGLE`` words, weighted by how
often each occurs. Darts rain on the region that every element spans (its weight
times a rank axis) at places fixed by a hash, so equal regions get equal darts.
The earliest dart of each of ``BANDS * DEPTH`` coordinates is kept: two documents
agree on a coordinate with the probability of their weighted Jaccard similarity.
The darts' horizon shrinks with the total weight, so long texts cost little more
than their scan.

Documents that agree on all coordinates of a band are candidates for each other.
Their pairs are not listed: chains of candidates form groups, and within a group the
whole texts are compared exactly, as products of matrices that mark which text holds
which element. Groups of more than ``TILE`` texts are cut into tiles that are compared
two at a time in tasks of their own. A task returns only the links that hold its
classes together.

Texts with equal words are one class from the start. Texts with fewer than
``SHINGLE`` words have one element, all their words; NULL, empty and wordless texts
are like nothing else. Ids must be integers and unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.components import components
from feedyard.llm.storage import stored
from feedyard.llm.words import grams, mix, row_counts, slices, words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, DEPTH = 16, 4
TILE = 512
COLUMNS = 4096


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every run of ``SHINGLE`` words, and the hash of each row's whole word sequence (0: none)."""
    found = words(column)
    count = row_counts(found.row, len(column))
    key, at = grams(found, SHINGLE)
    rows, keys = [found.row[at]], [key]
    for size in range(1, SHINGLE):
        key, at = grams(found, size)
        short = count[found.row[at]] == size
        rows.append(found.row[at][short])
        keys.append(key[short])
    place = np.arange(len(found.key)) - (np.cumsum(count) - count)[found.row]
    whole = np.zeros(len(column), np.uint64)
    np.add.at(whole, found.row, mix(found.key + mix(place.astype(np.uint64))))
    return np.concatenate(rows), np.concatenate(keys), whole


def counted(row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How many equal elements of the same row come before each element, in some order."""
    both = key ^ mix(row.astype(np.uint64))
    order = np.argsort(both)
    new = np.concatenate(([True], both[order][1:] != both[order][:-1]))[:len(both)]
    place = np.arange(len(both))
    result = np.empty(len(both), np.int64)
    result[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return result


def signatures(row: np.ndarray, key: np.ndarray, rows: int) -> np.ndarray:
    """For each row, the hash of the earliest dart on each coordinate; rows without elements get zeros.

    An element of weight w is w unit layers. On a layer the darts arrive along the
    rank axis with exponential gaps.
    """
    size = BANDS * DEPTH
    result = np.zeros((rows, size), np.uint64)
    layer = mix(key + counted(row, key).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    weight = row_counts(row, rows)
    horizon = size * (np.log(size) + 2) / np.maximum(weight, 1)
    while len(row):
        live, rank, dart = np.arange(len(row)), np.zeros(len(row)), layer
        ranks, places, darts = [], [], []
        while live.size:
            dart = mix(dart + np.uint64(0x632BE59BD9B4E019))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
            early = rank < horizon[row[live]]
            live, rank, dart = live[early], rank[early], dart[early]
            ranks.append(rank)
            places.append(row[live] * size + (mix(dart) % np.uint64(size)).astype(np.int64))
            darts.append(dart)
        latest_first = np.argsort(-np.concatenate(ranks))
        result.reshape(-1)[np.concatenate(places)[latest_first]] = np.concatenate(darts)[latest_first]
        # A row with a coordinate that no dart hit is dealt again with a farther horizon.
        again = (result == 0).any(axis=1)[row]
        row, layer, horizon = row[again], layer[again], horizon * 2
    return result


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each row and band."""
    parts = signature.reshape(len(signature), BANDS, DEPTH)
    key = np.zeros(parts.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(DEPTH):
        key = mix(key + parts[:, :, i])
    return key


def linked(column: pa.Array) -> np.ndarray:
    """For each text, the first one that it is connected with by pairs of at least ``SIMILARITY``."""
    n = len(column)
    row, key, _ = shingles(column)
    weight = row_counts(row, n)
    layer = mix(key + mix(counted(row, key).astype(np.uint64)))
    _, key, size = np.unique(layer, return_inverse=True, return_counts=True)
    both = size[key] > 1
    row, element = row[both], np.unique(key[both], return_inverse=True)[1]
    order = np.argsort(element)
    row, element = row[order], element[order]
    common = np.zeros((n, n), np.float32)
    for begin in range(0, int(element.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(element, (begin, begin + COLUMNS)))
        holds = np.zeros((n, COLUMNS), np.float32)
        holds[row[part], element[part] - begin] = 1
        common += holds @ holds.T
    near = common >= SIMILARITY * (weight[:, None] + weight - common) - 1e-6
    np.fill_diagonal(near, True)
    label = np.arange(n)
    while True:
        least = np.where(near, label, n).min(axis=1)
        if np.array_equal(least, label):
            return label
        label = least


def _signed(docs: DataFrame, doc_id: str) -> DataFrame:
    """``id``, ``words`` (hash of the word sequence, NULL without words) and ``bands`` of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, key, whole = shingles(part.column("text"))
            bands = band_keys(signatures(row, key, part.num_rows))
            filled = row_counts(row, part.num_rows) > 0
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(whole.view(np.int64), mask=~filled),
                pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))),
            ], ["id", "words", "bands"])

    return docs.select(F.col(doc_id).cast("long").alias("id"), "text").mapInArrow(sign, "id long, words long, bands array<long>")


def _links(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the near duplicates within every group (``id``, ``component``)."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: (t != F.col("tile")) | (F.col("tiles") == 1))
    dealt = groups.join(sizes, "component").withColumn("tile", tile).withColumn("other", F.explode(others)).select(
        "id", "component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        label = linked(table.column("text").combine_chunks())
        joined = label != np.arange(len(ids))
        return pa.table({"a": ids[label[joined]], "b": ids[joined]})

    return dealt.join(texts, "id").groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per document the least id of its class of (chains of) near duplicates, as ``class_id``."""
    signed = stored(_signed(docs, doc_id), "signatures")
    first = stored(signed.where("words is not null").groupBy("words").agg(F.min("id").alias("id")), "texts")
    entries = signed.join(first.select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    centres = entries.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "a")
    groups = stored(components(entries.join(centres, "band").select("a", F.col("id").alias("b"))), "groups")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), "text").join(
        groups.select("id").hint("shuffle_hash"), "id", "left_semi")
    classes = components(_links(groups, texts))
    named = first.join(classes, "id", "left").select("words", F.coalesce("component", "id").alias("class_id"))
    return signed.select("id", "words").join(named, "words", "left").select(
        F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id in their class."""
    later = near_duplicate_classes(docs, doc_id).where(F.col(doc_id) != F.col("class_id")).select(doc_id)
    return docs.join(later.hint("shuffle_hash"), doc_id, "left_anti").select(docs.columns)
