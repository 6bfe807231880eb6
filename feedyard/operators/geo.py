"""Exact k-nearest neighbours on the sphere without pairing every point.

Candidate points sharing one exact position are first cut to the few that can
ever be chosen. Points are hashed into latitude/longitude cells. A query point is compared only
with the points of its own cell and the eight around it; its ``k`` nearest found
there are final when the k-th distance does not exceed the distance to the edge
of that 3 x 3 block, a bound that no point outside the block can beat. Points
that are not settled move on to the next, coarser cell size. The last level puts
all points of a group in one cell, so every query is answered exactly; only the
few points that no finer level settles (groups with fewer than ``k + 1`` points,
or isolated points) reach it.

Cell widths divide 360 degrees, so longitude cells wrap around the antimeridian.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.columns import EARTH_RADIUS_M, haversine_m
from feedyard.session import checkpoint_root

# Cell widths in degrees, finest first; each divides 360.
CELL_DEGREES = (0.005, 0.02, 0.08, 0.36, 1.44, 6.0, 24.0, 90.0)


def _cells(df: DataFrame, lat: str, lon: str, width: float) -> DataFrame:
    n_lon = round(360 / width)
    return df.withColumn("_cy", F.floor(F.col(lat) / width).cast("bigint")).withColumn(
        "_cx", F.pmod(F.floor(F.col(lon) / width).cast("bigint"), F.lit(n_lon))
    )


def _safe_radius(lat: str, width: float):
    """Least distance from a point to anything outside the 3 x 3 cell block around it."""
    rad = math.radians(width)
    reach = F.least(F.lit(90.0), F.abs(F.col(lat)) + 2 * width)
    lon_bound = 2 * EARTH_RADIUS_M * F.asin(F.cos(F.radians(reach)) * math.sin(rad / 2))
    return F.least(F.lit(EARTH_RADIUS_M * rad), lon_bound)


def nearest(
    queries: DataFrame,
    points: DataFrame,
    group: Sequence[str],
    k: int,
    exclude_self: bool,
    checkpoint: bool = True,
) -> DataFrame:
    """The ``k`` nearest ``points`` of every query within the same ``group``.

    Both frames carry ``group`` columns plus ``id``, ``lat`` and ``lon``. Returns
    ``group, id, neighbor_rank, neighbor_id, distance_m`` ordered by distance then
    neighbour id. With ``exclude_self`` a point never matches its own id.
    """
    group = list(group)

    def settle(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if checkpoint else df

    if checkpoint:
        checkpoint_root(queries.sparkSession)
    pending_input = queries.select(*group, "id", "lat", "lon")
    # Among points at one exact position only the k + 1 smallest ids can ever be
    # chosen (equal distances are ranked by id), so the others are dropped; the
    # limit is applied per task before the shuffle, so a crowded position is
    # reduced where it is read.
    same_spot = Window.partitionBy(*group, "lat", "lon").orderBy("id")
    candidates = points.select(*group, "id", "lat", "lon").withColumn("_n", F.row_number().over(same_spot))
    pts = settle(candidates.where(F.col("_n") <= k + 1).select(
        *group, F.col("id").alias("neighbor_id"), F.col("lat").alias("_nlat"), F.col("lon").alias("_nlon")))
    pending = settle(_start_levels(pending_input, pts, group, k, exclude_self))
    first = pending.agg(F.min("_start")).first()[0] or 0
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    answered: list[DataFrame] = []
    for level in range(first, len(CELL_DEGREES)):
        width = CELL_DEGREES[level]
        n_lon = round(360 / width)
        due = pending.where(F.col("_start") <= level)
        q = _cells(due, "lat", "lon", width).withColumn("_safe", _safe_radius("lat", width))
        q = q.withColumn("_o", F.explode(offsets)).select(
            *group, "id", "lat", "lon", "_safe",
            (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
            F.pmod(F.col("_cx") + F.col("_o.dx"), F.lit(n_lon)).alias("_cx"),
        ).dropDuplicates([*group, "id", "_cy", "_cx"])
        p = _cells(pts, "_nlat", "_nlon", width)
        ranked = settle(_rank(q.join(p, [*group, "_cy", "_cx"]), group, k, exclude_self))
        settled_ids = ranked.groupBy(*group, "id").agg(
            F.count(F.lit(1)).alias("_n"), F.max("distance_m").alias("_far"), F.first("_safe").alias("_safe")
        ).where((F.col("_n") >= k) & (F.col("_far") < F.col("_safe"))).select(*group, "id")
        answered.append(ranked.join(settled_ids, [*group, "id"], "left_semi").drop("_safe"))
        pending = settle(pending.join(settled_ids, [*group, "id"], "left_anti"))
        if pending.isEmpty():
            break
    else:
        everything = pending.join(pts, group)
        answered.append(_rank(everything.withColumn("_safe", F.lit(None)), group, k, exclude_self).drop("_safe"))
    out = answered[0]
    for part in answered[1:]:
        out = out.unionByName(part)
    return settle(out)


def _start_levels(queries: DataFrame, pts: DataFrame, group: list[str], k: int, exclude_self: bool) -> DataFrame:
    """Each query with ``_start``: the finest level whose 3 x 3 block around it
    holds enough points to possibly settle it (the coarsest level otherwise).

    Finer levels could not settle the query, so it joins candidates only from
    its start level on; exactness still comes from the settle check. The block
    counts come from one aggregation of points per level and cell.
    """
    need = k + (1 if exclude_self else 0)
    levels = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(w).alias("w")) for i, w in enumerate(CELL_DEGREES)])
    occupied = pts.select(*group, F.explode(levels).alias("l"), "_nlat", "_nlon").select(
        *group, F.col("l.level").alias("level"),
        F.floor(F.col("_nlat") / F.col("l.w")).cast("bigint").alias("_cy"),
        F.pmod(
            F.floor(F.col("_nlon") / F.col("l.w")).cast("bigint"),
            F.round(F.lit(360.0) / F.col("l.w")).cast("bigint"),
        ).alias("_cx"),
    ).groupBy(*group, "level", "_cy", "_cx").agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    blocks = queries.select(*group, "id", "lat", "lon", F.explode(levels).alias("l")).select(
        *group, "id", F.col("l.level").alias("level"), F.col("l.w").alias("w"),
        F.floor(F.col("lat") / F.col("l.w")).cast("bigint").alias("_qy"),
        F.floor(F.col("lon") / F.col("l.w")).cast("bigint").alias("_qx"),
        F.round(F.lit(360.0) / F.col("l.w")).cast("bigint").alias("_nx"),
    ).withColumn("_o", F.explode(offsets)).select(
        *group, "id", "level", (F.col("_qy") + F.col("_o.dy")).alias("_cy"),
        F.pmod(F.col("_qx") + F.col("_o.dx"), F.col("_nx")).alias("_cx"),
    ).dropDuplicates([*group, "id", "level", "_cy", "_cx"])
    counts = blocks.join(occupied, [*group, "level", "_cy", "_cx"]).groupBy(*group, "id", "level").agg(
        F.sum("_n").alias("_n"))
    first = counts.where(F.col("_n") >= need).groupBy(*group, "id").agg(F.min("level").alias("_start"))
    last = len(CELL_DEGREES) - 1
    return queries.join(first, [*group, "id"], "left").withColumn("_start", F.coalesce("_start", F.lit(last)))


def _rank(pairs: DataFrame, group: list[str], k: int, exclude_self: bool) -> DataFrame:
    if exclude_self:
        pairs = pairs.where(F.col("id") != F.col("neighbor_id"))
    pairs = pairs.withColumn(
        "distance_m", haversine_m(F.col("lat"), F.col("lon"), F.col("_nlat"), F.col("_nlon"))
    )
    w = Window.partitionBy(*group, "id").orderBy("distance_m", "neighbor_id")
    ranked = pairs.withColumn("neighbor_rank", F.row_number().over(w)).where(F.col("neighbor_rank") <= k)
    return ranked.select(*group, "id", "neighbor_rank", "neighbor_id", "distance_m", "_safe")


def within(points: DataFrame, group: Sequence[str], metres: float) -> DataFrame:
    """All ordered pairs of different ``points`` of a ``group`` that are at most ``metres`` apart: ``id``, ``neighbor_id``.

    Points are hashed into cubes around the Earth's centre. A straight line is never longer
    than the way along the surface, so neighbours lie in the same or an adjoining cube,
    near the poles and the antimeridian too.
    """
    group, side = list(group), metres + 1
    lat, lon = F.radians("lat"), F.radians("lon")
    place = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    cubes = points.select(*group, "id", "lat", "lon", *(F.floor(v * (EARTH_RADIUS_M / side)).alias(c) for c, v in place.items()))
    steps = F.array(*(F.struct(*(F.lit(d).alias(c) for c, d in zip(place, move))) for move in itertools.product((-1, 0, 1), repeat=3)))
    around = cubes.withColumn("_d", F.explode(steps)).select(
        *group, F.col("id").alias("neighbor_id"), F.col("lat").alias("_nlat"), F.col("lon").alias("_nlon"),
        *((F.col(c) + F.col(f"_d.{c}")).alias(c) for c in place))
    near = haversine_m(F.col("lat"), F.col("lon"), F.col("_nlat"), F.col("_nlon")) <= metres
    return cubes.join(around, [*group, *place]).where((F.col("id") != F.col("neighbor_id")) & near).select(*group, "id", "neighbor_id")
