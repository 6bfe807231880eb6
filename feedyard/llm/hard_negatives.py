"""Hard negatives: for each anchor and close row of its label, rows of other labels that score a little lower.

The score of a row is its inner product with the anchor; equal scores are ordered by id.

Rows are put in order of their length (norm) and cut into buckets of about ``BUCKET``.
A bucket can hold a row of some score only if the anchor's length times the bucket's
greatest length reaches it, so anchors are sent to no other buckets. There the
score asked for gives the least cosine between anchor and row, and this bounds the
row's value in each coordinate: a range in the bucket's sorted list of that coordinate.
The ranges of the anchor's ``FOCUS`` strongest coordinates are intersected, and only
the rows left are scored exactly. Where they are most of the bucket, all of it is scored.

The scores asked for come from a first look at about ``FIRST_LOOK`` rows: the k-th best
found there is a lower bound for the k-th best of all rows. The bound only saves work;
every row that could be in the answer is scored.

Rows with a NULL label, id or vector and those with NULL or non-finite components
take no part, nor do rows of another width than the anchor's. Rows that share an
anchor's id are never its partners. Scores of whole numbers are exact below 2^53.
Further columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.llm.storage import stored

BUCKET = 16384
ANCHORS = 4096
FIRST_LOOK = 4096
FOCUS = 3
#: Room for rounding in the bounds, as a share of the greatest score possible.
SLACK = 1e-9
AT_ONCE = 128

FOUND = "anchor long, ask int, id long, score double"


class Share(NamedTuple):
    """A negative's score is at least ``least`` and at most ``most`` hundredths of the positive's."""

    least: int = 80
    most: int = 100


def _usable(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    broken = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & ~broken).select(
        "id", "label", "v", "anchor", F.size("v").alias("width"), norm.alias("norm"))


class Bucket:
    """Rows with a sorted list of every coordinate's values in unit vectors."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray):
        unit = vectors / np.where(norms > 0, norms, 1)[:, None]
        self.size, self.longest = len(vectors), norms.max(initial=0.0)
        self.order = np.argsort(unit, axis=0).T
        self.values = np.take_along_axis(unit.T, self.order, axis=1)

    def candidates(self, anchor: np.ndarray, norm: float, score: float) -> np.ndarray | None:
        """Rows whose coordinates allow ``score``; None if they aren't worth picking out."""
        reach = norm * self.longest
        if score <= 0 or not reach:
            return None
        angle = np.arccos(min(max(score / reach - SLACK, 0.0), 1.0))
        unit, found = anchor / norm, None
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            own = np.arccos(np.clip(unit[f], -1, 1))
            low, high = np.cos(min(own + angle, np.pi)), np.cos(max(own - angle, 0.0))
            a, b = np.searchsorted(self.values[f], [low - 1e-7, high + 1e-7])
            inside = self.order[f][a:b]
            found = inside if found is None else np.intersect1d(found, inside, assume_unique=True)
        return found if len(found) * 4 < self.size else None


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores, equal ones by id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _search(rows: DataFrame, asks: DataFrame, k: int, same_label: bool, share: Share) -> DataFrame:
    """The ``k`` best rows of every ask of every anchor, as ``anchor``, ``ask``, ``id`` and ``score``.

    ``asks`` holds anchors with arrays ``below`` (the positive's score, NULL without
    one) and ``floor`` (a lower bound for the k-th best score).
    """
    buckets = rows.groupBy("width", "bucket").agg(F.max("norm").alias("longest"))
    parts = asks.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(1, -(-asks.count() // ANCHORS)))))
    reachable = F.col("norm") * F.col("longest") * (1 + SLACK) >= F.array_min("floor")
    sent = stored(parts.join(F.broadcast(buckets), "width").where(reachable).drop("longest"), "anchors")
    dealt = rows.join(sent.select("width", "bucket", F.col("part").alias("piece")).distinct(), ["width", "bucket"])

    def score(key: tuple, table: pa.Table, anchors: pa.Table) -> pa.Table:
        width = key[0].as_py()
        matrix = lambda t: np.asarray(t.column("v").combine_chunks().flatten(), np.float64).reshape(t.num_rows, width)
        vectors, ids, labels = matrix(table), table.column("id").to_numpy(), table.column("label").to_numpy()
        bucket = Bucket(vectors, table.column("norm").to_numpy())
        found = []
        for start in range(0, anchors.num_rows if len(ids) else 0, AT_ONCE):
            batch = anchors.slice(start, AT_ONCE)
            points, whole = matrix(batch), None
            details = zip(*(batch.column(c).to_pylist() for c in ("id", "label", "norm", "below", "floor")))
            for i, (own, label, norm, below, floor) in enumerate(details):
                some = bucket.candidates(points[i], norm, min(floor))
                if some is None:
                    whole = vectors @ points.T if whole is None else whole
                    scores, some = whole[:, i], slice(None)
                else:
                    scores = vectors[some] @ points[i]
                fits = ((labels[some] == label) == same_label) & (ids[some] != own) & (scores >= min(floor))
                scores, partners = scores[fits], ids[some][fits]
                for ask, top in enumerate(below):
                    at = slice(None) if top is None else np.flatnonzero((100 * scores >= share.least * top) & (100 * scores <= share.most * top))
                    best = _best(scores[at], partners[at], k)
                    found += zip([own] * len(best), [ask] * len(best), partners[at][best].tolist(), scores[at][best].tolist())
        columns = list(zip(*found)) or [[]] * 4
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("anchor", "ask", "id", "score"), columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))})

    pairs = dealt.groupBy("width", "bucket", "piece").cogroup(sent.groupBy("width", "bucket", "part"))
    best = pairs.applyInArrow(score, FOUND)
    order = Window.partitionBy("anchor", "ask").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _with_floors(asks: DataFrame, look: DataFrame, k: int, same_label: bool, share: Share) -> DataFrame:
    """``asks`` with the ``k``-th best score of the rows of ``look`` as lower bounds."""
    unknown = asks.withColumn("floor", F.transform("below", lambda top: F.lit(float("-inf"))))
    enough = _search(look, unknown, k, same_label, share).where(F.col("rank") == k)
    floors = enough.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("ask", "score"))).alias("seen"))

    def bound(top: Column, ask: Column) -> Column:
        unknown = F.lit(float("-inf"))
        least = F.greatest(F.coalesce(F.element_at("seen", ask.cast("int")), unknown), F.coalesce(top * F.lit(share.least / 100), unknown))
        return least - SLACK * (F.abs(least) + F.col("norm") * F.col("norm"))

    return asks.join(floors, "id", "left").withColumn("floor", F.transform("below", bound)).drop("seen")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: Share = Share()) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and each of its best ``positives`` rows of its own label.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` marks anchors
    among its columns. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``. Anchors without positives
    and positives without negatives have no rows.
    """
    usable = stored(_usable(vectors, is_anchor), "vectors")
    count = usable.count()
    runs = usable.repartitionByRange(max(1, -(-count // BUCKET)), "width", "norm", F.xxhash64("id"))
    rows = stored(runs.withColumn("bucket", F.spark_partition_id()), "buckets")
    sample = F.pmod(F.xxhash64("id", F.lit("look")), F.lit(max(1, count // FIRST_LOOK))) == 0
    look = rows.where(sample).withColumn("bucket", F.lit(0))

    anchors = rows.where("anchor").select("id", "label", "width", "norm", "v")
    first = anchors.withColumn("below", F.array(F.lit(None).cast("double")))
    near = stored(_search(rows, stored(_with_floors(first, look, positives, True, share), "asks"), positives, True, share), "positives")
    tops = near.groupBy(F.col("anchor").alias("id")).agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("below"))
    asks = stored(_with_floors(anchors.join(tops, "id"), look, negatives, False, share), "asks")
    far = _search(rows, asks, negatives, False, share)
    chosen = near.select("anchor", (F.col("rank") - 1).alias("ask"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(chosen, ["anchor", "ask"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
