"""Proximity joins without a cross join: all pairs within a distance, and the nearest however far.

Points become unit vectors in 3-D and fall into cubes whose side is the chord
of the search radius.  Two points within the radius have a chord no longer
than that, so they sit in the same or in adjacent cubes: each point is matched
only against the 27 cubes around it, and the exact distance then filters the
candidates.  Cubes have no pole or date-line seams, and the work per cube is
bounded by how many points fit in a few hundred metres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.distance import KM_PER_DEGREE, km_fixed

EARTH_RADIUS_KM = KM_PER_DEGREE * 180 / math.pi


def _cube_side(radius_km: float) -> float:
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    return chord * 1.01 + 1e-12


def _unit_vector(lat: str, lon: str) -> list[Column]:
    rlat, rlon = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [F.cos(rlat) * F.cos(rlon), F.cos(rlat) * F.sin(rlon), F.sin(rlat)]


def _with_cube(df: DataFrame, lat: str, lon: str, side: float) -> DataFrame:
    return df.select("*", *[F.floor(c / side).alias(f"_c{i}") for i, c in enumerate(_unit_vector(lat, lon))])


def pairs_within(points: DataFrame, id_col: str, lat: str, lon: str,
                 radius_km: float) -> DataFrame:
    """Unordered pairs ``(a, b)`` with ``a < b`` whose corrected distance is at most ``radius_km``.

    Returns ``<id>_a, <id>_b, km``.  Points with a null coordinate are skipped.
    """
    side = _cube_side(radius_km)
    pts = _with_cube(points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
                     .select(id_col, lat, lon), lat, lon, side)
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    left = pts.select(*[F.col(c).alias(f"a_{c}") for c in (id_col, lat, lon)],
                      *[F.col(f"_c{i}") for i in range(3)])
    right = (pts.select(*[F.col(c).alias(f"b_{c}") for c in (id_col, lat, lon)],
                        *[F.col(f"_c{i}").alias(f"_b{i}") for i in range(3)])
             .withColumn("_d0", F.explode(offsets)).withColumn("_d1", F.explode(offsets))
             .withColumn("_d2", F.explode(offsets))
             .select("*", *[(F.col(f"_b{i}") + F.col(f"_d{i}")).alias(f"_c{i}") for i in range(3)]))
    joined = left.join(right, ["_c0", "_c1", "_c2"]).filter(
        F.col(f"a_{id_col}") < F.col(f"b_{id_col}"))
    km = km_fixed(F.col(f"a_{lat}"), F.col(f"a_{lon}"), F.col(f"b_{lat}"), F.col(f"b_{lon}"))
    return (joined.select(F.col(f"a_{id_col}").alias(f"{id_col}_a"),
                          F.col(f"b_{id_col}").alias(f"{id_col}_b"), km.alias("km"))
            .filter(F.col("km") <= radius_km))


#: Sides of the nested cubes, on a sphere of radius 1: from 1,600 km down to 400 m.
CUBE_SIDES = [2.0 ** -n for n in (2, 5, 8, 11, 14)]
#: More than the rounding error of a distance, on the same sphere.
_ROUNDING = 1e-7


def nearest(points: DataFrame, places: DataFrame, point_id: str, place_id: str, k: int,
            lat: str = "lat", lon: str = "lon") -> DataFrame:
    """The ``k`` places nearest to each point, however far: ``<point>, rank, <place>, km``.

    A place with several positions is as far as its nearest one; ties go to the smaller
    place id. Ids of points are unique; null ids and positions are skipped.

    Places lie in nested cubes. Each point starts with the few largest cubes and goes on
    with the smaller ones inside, leaving out those that are farther away than ``k``
    places certainly are. So a point far from everything costs no more than a near one.
    """
    axes = ["x", "y", "z"]
    located = lambda df, key: df.select(F.col(key), F.col(lat).alias("lat"), F.col(lon).alias("lon")).dropna().distinct().select(
        "*", *[c.alias(a) for a, c in zip(axes, _unit_vector("lat", "lon"))])
    cube = lambda side: F.struct(*[F.floor(F.col(a) / side).alias(a) for a in axes])
    # Each place is counted at one of its positions.
    spots = located(places, place_id).withColumn("counts", (F.struct("lat", "lon") == F.min(
        F.struct("lat", "lon")).over(Window.partitionBy(place_id))).cast("int"))

    def boxes(side: float) -> DataFrame:
        return spots.groupBy(cube(side).alias("cube")).agg(
            F.sum("counts").alias("n"), *[f(a).alias(f"{a}_{f.__name__}") for a in axes for f in (F.min, F.max)])

    def reachable(found: DataFrame) -> DataFrame:
        low = [F.greatest(F.col(f"{a}_min") - F.col(a), F.col(a) - F.col(f"{a}_max"), F.lit(0.0)) for a in axes]
        high = [F.greatest(F.col(f"{a}_max") - F.col(a), F.col(a) - F.col(f"{a}_min")) for a in axes]
        length = lambda parts: F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))
        of_point = Window.partitionBy(point_id)
        held = F.sum("n").over(of_point.orderBy("high").rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return (found.withColumn("low", length(low)).withColumn("high", length(high)).withColumn("held", held)
                .withColumn("bound", F.min(F.when(F.col("held") >= k, F.col("high"))).over(of_point))
                .where(F.col("bound").isNull() | (F.col("low") <= F.col("bound") + _ROUNDING))
                .select(point_id, "lat", "lon", *axes, "cube"))

    largest = boxes(CUBE_SIDES[0])
    # One row: a sphere meets fewer than 512 cubes of this side.
    start = largest.agg(F.collect_list(F.struct(*largest.columns)).alias("boxes"))
    found = reachable(located(points, point_id).join(F.broadcast(start)).select("*", F.inline("boxes")))
    for above, side in zip(CUBE_SIDES, CUBE_SIDES[1:]):
        inside = boxes(side).withColumn("above", F.struct(*[
            F.floor(F.col(f"cube.{a}") * side / above).alias(a) for a in axes]))
        found = reachable(found.withColumnRenamed("cube", "above").join(inside, "above"))
    at = spots.select(place_id, F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), cube(CUBE_SIDES[-1]).alias("cube"))
    km = km_fixed(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    rank = F.row_number().over(Window.partitionBy(point_id).orderBy("km", place_id))
    return (found.join(at, "cube").groupBy(point_id, place_id).agg(F.min(km).alias("km"))
            .select(point_id, rank.alias("rank"), place_id, "km").where(F.col("rank") <= k))
