"""Hard negatives against a brute-force search over small vectors with ties and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedyard.llm import hard_negatives as module
from feedyard.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, bucket int"


def vectors(count: int, spread: int) -> list[tuple]:
    rng = random.Random(count)
    rows = [(i, rng.randrange(3), [float(rng.randint(-spread, spread)) * (1 + i % 4) for _ in range(6)]) for i in range(count)]
    rows += [(1000 + i, i % 3, rows[3][2]) for i in range(9)]
    odd = [(2000, None, [1.0] * 6), (2001, 1, None), (2002, 1, [None] + [1.0] * 5), (2003, 1, [float("nan")] * 6),
           (2004, 2, [float("inf")] * 6), (2005, 1, []), (2006, 1, [0.0] * 6), (2010, 0, [5.0, 5.0])]
    return [(*row, "x", 1) for row in rows + odd]


def searched(rows: list[tuple], anchors: int, positives: int, negatives: int) -> set[tuple]:
    usable = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and abs(x) < float("inf") for x in r[2])]
    found = set()
    for own, label, point, *_ in usable:
        if own % anchors:
            continue
        others = [(-sum(a * b for a, b in zip(point, v)), i, of) for i, of, v, *_ in usable if i != own and len(v) == len(point)]
        others.sort()
        for top, positive, _ in [o for o in others if o[2] == label][:positives]:
            low = [o for o in others if o[2] != label and -80 * top <= -100 * o[0] <= -100 * top][:negatives]
            found |= {(own, positive, rank, i, -top, -s) for rank, (s, i, _) in enumerate(low, 1)}
    return found


def check(spark, rows, anchors=5):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % anchors == 0, 3, 4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == searched(rows, anchors, 3, 4)
    return got


def test_equals_brute_force(spark):
    assert check(spark, vectors(150, 9))


def test_many_small_buckets_and_anchor_groups(spark, monkeypatch):
    monkeypatch.setattr(module, "BUCKET", 40)
    monkeypatch.setattr(module, "ANCHORS", 10)
    monkeypatch.setattr(module, "FIRST_LOOK", 30)
    assert check(spark, vectors(200, 30))


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(spark.createDataFrame(vectors(20, 5), SCHEMA), F.lit(False)).count() == 0
