"""Shards of nearly equal size that keep equal texts together.

Texts are put in the order of their hash, so equal texts are one atomic group and
a shard is a range of hashes. The cuts minimise the largest shard: the smallest
capacity that a greedy filling needs no more than the wanted number of shards for
is found by binary search.

The search runs on sizes summed over hash ranges, of which the driver holds a few
thousand. A range counts as divisible in a lower bound for the capacity and as
one group in an upper bound; ranges between the cuts of the two are summed again
in finer parts until both bounds meet, so the result is exact.

Everything is DataFrame expressions. A NULL text counts as its own group of size
1; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.storage import stored

RANGES = 4096
HIGHEST = (1 << 63) - 1


def _sums(groups: DataFrame, spans: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Sizes summed over equal parts of the spans of keys, as (least key, greatest key, size)."""
    parts = max(2, RANGES // len(spans))
    part: Column = F.lit(None)
    for i, (low, high) in enumerate(spans):
        width = (high - low) // parts + 1
        inside = F.col("key").between(low, high)
        part = F.when(inside, F.lit(i * parts) + F.floor((F.col("key") - F.lit(low)) / F.lit(width))).otherwise(part)
    found = groups.select("key", "size", part.alias("part")).where("part is not null").groupBy("part").agg(
        F.min("key"), F.max("key"), F.sum("size"))
    return sorted(tuple(r)[1:] for r in found.collect())


def _fill(ends: np.ndarray, atomic: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Index of the range in which each shard ends when filled greedily; None if the ranges don't fit."""
    filled, cuts = 0, []
    for _ in range(shards):
        limit = filled + capacity
        at = int(np.searchsorted(ends, limit, "right"))
        if at == len(ends):
            return [*cuts, at]
        before = int(ends[at - 1]) if at else 0
        limit = before if atomic[at] else limit
        if limit <= filled:
            return None
        filled = limit
        cuts.append(at)
    return None


def _least_capacity(ends: np.ndarray, atomic: np.ndarray, shards: int) -> int:
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, atomic, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The greatest key of every shard but the last, for rows of ``key`` (0 or more) and ``size``."""
    ranges = _sums(groups, [(0, HIGHEST)])
    while ranges:
        ends = np.cumsum([size for _, _, size in ranges])
        single = np.array([low == high for low, high, _ in ranges])
        whole = np.ones(len(ranges), bool)
        least, enough = _least_capacity(ends, single, shards), _least_capacity(ends, whole, shards)
        cuts = _fill(ends, whole, enough, shards)
        if least == enough:
            return [ranges[i - 1][1] for i in cuts[:-1]]
        finer = set()
        for a, b in zip(_fill(ends, single, least, shards), cuts):
            finer.update(i for i in range(min(a, b), min(max(a, b) + 1, len(ranges))) if not single[i])
        parts = _sums(groups, [ranges[i][:2] for i in sorted(finer)])
        ranges = sorted([r for i, r in enumerate(ranges) if i not in finer] + parts)
    return []


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id") -> DataFrame:
    """Per document: its size in bytes plus 1, its text's CRC-32, its shard and its place (slot) in it.

    Slots run from 0 without gaps. They are numbered within cells of a shard that
    a hash of the id deals out, after the sizes of the cells before.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        F.col(doc_id),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("key"),
    ), "shards")
    shard = F.lit(0)
    for cut in minimax_cuts(rows, shards):
        shard = shard + (F.col("key") > F.lit(cut)).cast("int")
    cells = int(rows.count() ** 0.5) + 1
    dealt = rows.withColumn("shard", shard).withColumn("cell", F.pmod(F.xxhash64(doc_id, F.lit("cell")), F.lit(cells)))
    counts = dealt.groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(doc_id, "key"))
    return dealt.withColumn("within", within).join(starts, ["shard", "cell"]).select(
        doc_id, "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
