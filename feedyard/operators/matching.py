"""Nearest-first matching of places that have something to give with places that lack it.

The result is that of going through all pairs of a group from the nearest to the farthest
and moving as much as each allows. Two facts let many pairs be settled at once. A
pair that is the nearest left for both of its places comes before every other pair of
theirs, so all such pairs are independent. And pairs within a radius come before all
others, so the search starts small: once a radius is settled, no giver and taker are
left that close, and the next radius, ``GROWTH`` times as wide, finds few pairs for each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import EARTH_RADIUS_M, haversine_m
from feedyard.session import checkpoint_root

FIRST_RADIUS_M = 500.0
GROWTH = 4.0
FARTHEST_M = 3.2 * EARTH_RADIUS_M

MOVES = "group string, giver string, taker string, moved bigint, distance_m double"


def _pairs_within(places: DataFrame, radius: float) -> DataFrame:
    """Givers and takers of a group at most ``radius`` apart.

    Places are put into cubes of that width in space, where the straight distance is never
    above the one along the surface, so partners lie in the same or a touching cube.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = places.withColumns({a: F.floor(v * (EARTH_RADIUS_M / radius) * (1 - 1e-9)) for a, v in axes.items()})
    takers = cells.where("amount < 0").select(
        "group", "x", "y", "z", F.col("id").alias("taker"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), (-F.col("amount")).alias("room"))
    givers = cells.where("amount > 0").select("group", F.col("id").alias("giver"), "lat", "lon", F.col("amount").alias("spare"), *axes)
    for axis in axes:
        around = F.array(*(F.col(axis) + step for step in (-1, 0, 1)))
        givers = givers.withColumn(axis, F.explode(around))
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    pairs = givers.join(takers, ["group", "x", "y", "z"]).withColumn("distance_m", distance)
    return pairs.where(F.col("distance_m") <= radius).select("group", "giver", "taker", "spare", "room", "distance_m")


def _less(rows: DataFrame, moves: DataFrame, place: str, amount: str) -> DataFrame:
    """``rows`` with what ``moves`` took from ``amount`` of their ``place``."""
    taken = moves.groupBy("group", place).agg(F.sum("moved").alias("taken"))
    return rows.join(taken, ["group", place], "left").withColumn(amount, F.col(amount) - F.coalesce("taken", F.lit(0))).drop("taken")


def _settle(pairs: DataFrame) -> list[DataFrame]:
    """All moves that the pairs allow, in rounds over the pairs that are each other's nearest."""
    moves, order = [], F.struct("distance_m", "giver", "taker")
    while True:
        first = F.lit(True)
        for place in ("giver", "taker"):
            first = first & (F.min(order).over(Window.partitionBy("group", place)) == order)
        ranked = pairs.withColumn("first", first).checkpoint()
        if ranked.isEmpty():
            return moves
        moves.append(ranked.where("first").select("group", "giver", "taker", F.least("spare", "room").alias("moved"), "distance_m"))
        left = ranked.where("not first").drop("first")
        pairs = _less(_less(left, moves[-1], "giver", "spare"), moves[-1], "taker", "room").where("spare > 0 and room > 0")


def nearest_first(places: DataFrame) -> DataFrame:
    """Moves between places of the same ``group``: ``group, giver, taker, moved, distance_m``.

    ``places`` holds ``group``, a unique ``id`` in it, ``lat``, ``lon`` and ``amount``: what a
    place has to give, or lacks if below 0. Equal distances are ordered by giver, then taker.
    """
    spark = places.sparkSession
    checkpoint_root(spark)
    left = places.select("group", "id", "lat", "lon", F.col("amount").cast("bigint").alias("amount")).where("amount != 0").checkpoint()
    moves, radius = [], FIRST_RADIUS_M
    while radius < FARTHEST_M * GROWTH:
        open_groups = left.groupBy("group").agg(F.min("amount").alias("low"), F.max("amount").alias("high")).where("low < 0 and high > 0")
        left = left.join(open_groups.select("group"), "group", "left_semi").checkpoint()
        if left.isEmpty():
            break
        found = _settle(_pairs_within(left, radius))
        if found:
            moves += found
            settled = reduce(DataFrame.unionByName, found)
            change = settled.select("group", F.col("giver").alias("id"), (-F.col("moved")).alias("moved")).unionByName(
                settled.select("group", F.col("taker").alias("id"), "moved"))
            totals = change.groupBy("group", "id").agg(F.sum("moved").alias("moved"))
            left = left.join(totals, ["group", "id"], "left").withColumn("amount", F.col("amount") + F.coalesce("moved", F.lit(0))).drop("moved").where("amount != 0")
        radius *= GROWTH
    return reduce(DataFrame.unionByName, moves) if moves else spark.createDataFrame([], MOVES)
