"""Connected components of a graph given as links between integer ids, wholly on Spark."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The least id reachable from every id that ``links`` (columns ``a`` and ``b``) holds: ``id``, ``component``.

    Each round moves every node to its least neighbour and keeps the links between
    the places reached, until none is left. From the second round on, ids are
    compared after an XOR with a random number, so that a chain shortens by a
    constant factor a round whatever its order.
    """
    order = random.Random(0)
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels, mask = None, 0
    while labels is None or not links.isEmpty():
        compared = lambda name: F.col(name).bitwiseXOR(F.lit(mask))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(ends.groupBy("a").agg(F.min(compared("b")).alias("least")).select(
            F.col("a").alias("id"), F.least("least", compared("a")).bitwiseXOR(F.lit(mask)).alias("to")), "moves")
        if labels is None:
            labels = moves.withColumnRenamed("to", "component")
        else:
            step = moves.withColumnRenamed("id", "component")
            labels = labels.join(step, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        labels = stored(labels, "labels")
        links = stored(
            links.join(moves.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        mask = order.getrandbits(62)
    least = labels.groupBy("component").agg(F.min("id").alias("least"))
    return labels.join(least, "component").select("id", F.col("least").alias("component"))


def local_classes(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The least of ``n`` nodes that each is connected with by the links ``i[k]`` - ``j[k]``, within one task."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[i], label[j])
        moved = label.copy()
        np.minimum.at(moved, i, least)
        np.minimum.at(moved, j, least)
        moved = moved[moved]
        if np.array_equal(moved, label):
            return label
        label = moved
