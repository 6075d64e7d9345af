"""Places within a given distance of each other on the earth.

The sphere is cut into cubes so small that all places in one, and in cubes beside it, are near
each other. Sums over these cubes need no pairs. Places are only compared where one cube may hold
near and far ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.operators.reuse import stored

EARTH_RADIUS_KM = 6371.0088
# Cubes are numbered from -OFFSET to OFFSET along each axis, in 20 bits.
OFFSET = 1 << 19
# So many cubes, laid corner to corner, span the distance within which places are near.
SPAN = 2


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees; null if a coordinate is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h)))


def sphere_axes(latitude: str = "latitude", longitude: str = "longitude") -> dict[str, Column]:
    """The point of a place on a sphere of radius 1."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _side(km: float) -> float:
    """Side of a cube of which ``SPAN`` diagonals are ``km``, less a margin for rounding."""
    return 2 * math.sin(km / (2 * EARTH_RADIUS_KM)) / (math.sqrt(3) * SPAN) * (1 - 1e-9)


def _cube(side: float) -> Column:
    """Number of the cube that holds a place with the columns of ``sphere_axes``."""
    x, y, z = (F.floor(F.col(a) / side).cast("long") + OFFSET for a in ("x", "y", "z"))
    return (x * (2 * OFFSET) + y) * (2 * OFFSET) + z


def with_cube(places: DataFrame, km: float) -> DataFrame:
    """Add ``cube``: places that share one are at most ``km`` apart. Coordinates must not be null."""
    return places.withColumns(sphere_axes()).withColumn("cube", _cube(_side(km))).drop("x", "y", "z")


def _met(one: DataFrame, two: DataFrame, steps: list[tuple[int, int, int]]) -> DataFrame:
    """``from_cube`` of ``one`` and ``cube`` of ``two`` where one of ``steps`` leads from the first to the second."""
    shifts = ", ".join(f"{(x * 2 * OFFSET + y) * 2 * OFFSET + z}L" for x, y, z in steps)
    around = one.select("cube").distinct().select(F.col("cube").alias("from_cube"), F.explode(
        F.transform(F.expr(f"array({shifts})"), lambda s: s + F.col("cube"))).alias("cube"))
    return around.join(two.select("cube").distinct(), "cube")


def near_cubes(one: DataFrame, two: DataFrame, whole: bool) -> DataFrame:
    """``from_cube`` of ``one`` and ``cube`` of ``two``, for cubes with near places.

    With ``whole`` those whose places are all near each other, a cube and itself included; else
    those where some may be near and some not.
    """
    span = range(-2 * SPAN, 2 * SPAN + 1)
    steps = []
    for step in ((x, y, z) for x in span for y in span for z in span):
        closest, furthest = (sum(max(abs(d) + more, 0) ** 2 for d in step) for more in (-1, 1))
        if closest <= 3 * SPAN ** 2 and whole == (furthest <= 3 * SPAN ** 2):
            steps.append(step)
    return _met(one, two, steps)


def near_pairs(one: DataFrame, two: DataFrame, key: str, km: float, cubes: DataFrame | None = None) -> DataFrame:
    """``key`` of ``one``, and ``other`` of ``two`` with its ``distance_km``, for near places in ``cubes``.

    Both have ``key``, ``latitude``, ``longitude`` and ``cube``; further columns of ``two`` are kept.
    By default these are the cubes that hold near and far places.
    """
    met = near_cubes(one, two, whole=False) if cubes is None else cubes
    left = one.select(key, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.col("cube").alias("from_cube"))
    pairs = left.join(met, "from_cube").join(two.withColumnRenamed(key, "other"), "cube")
    return pairs.withColumn("distance_km", great_circle_km(
        F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))).where(F.col("distance_km") <= km).drop(
        "_lat", "_lon", "latitude", "longitude", "cube", "from_cube")


def cube_sums(one: DataFrame, two: DataFrame, value: str) -> DataFrame:
    """For each ``cube`` of ``one`` the ``sum`` of ``value`` over the cubes of ``two`` that are near as a whole."""
    sums = two.groupBy("cube").agg(F.sum(value).alias("sum"))
    return near_cubes(one, two, whole=True).join(sums, "cube").groupBy(F.col("from_cube").alias("cube")).agg(
        F.sum("sum").alias("sum"))


def near_sums(one: DataFrame, two: DataFrame, key: str, value: str, km: float) -> DataFrame:
    """For each place of ``one`` the ``sum`` of ``value`` over the places of ``two`` within ``km``; 0 without any.

    Pairs are added up in the task that finds them, so they are never stored or sent on.
    """
    beyond = near_pairs(one, two, key, km).groupBy(key).agg(F.sum(value).alias("beyond"))
    return one.join(cube_sums(one, two, value), "cube", "left").join(beyond, key, "left").withColumn(
        "sum", F.coalesce("sum", F.lit(0)) + F.coalesce("beyond", F.lit(0))).drop("beyond")


# Sides of the cubes in which neighbours are sought, on a sphere of radius 1; the last holds any pair.
SEARCH_SIDES = [2.0 ** k for k in range(-15, 2, 2)]
# The search begins with the largest of the first sides whose cubes hold no more targets than this.
FIRST_SIDES, TARGETS_IN_CUBE = 5, 8


def _first_side(points: DataFrame) -> int:
    """Index of the side to begin with: a target shares its cube with few others on average."""
    cubes = F.array(*[F.struct(F.lit(k).alias("k"), _cube(SEARCH_SIDES[k]).alias("cube")) for k in range(FIRST_SIDES)])
    counts = points.select(F.explode(cubes).alias("c")).groupBy("c").count().groupBy("c.k").agg(
        (F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("mates"))
    return max((r.k for r in counts.collect() if r.mates <= TARGETS_IN_CUBE), default=0)


def nearest_places(places: DataFrame, targets: DataFrame, key: str, km: float = math.inf) -> DataFrame:
    """For each of ``places`` the nearest of ``targets`` within ``km``: ``key``, ``target`` and ``distance_km``.

    Both have ``key``, ``latitude`` and ``longitude``, none of them null. Points on the sphere are
    put into cubes, and a place meets the targets of its own and the 26 cubes around it. A target
    no further than a cube's side is surely the nearest; places without one go on to larger cubes.
    The first cubes are the smaller the closer targets lie, so a place meets few of them however
    many there are. Targets at one point are compared once, as the smallest ``key``.
    """
    points = stored(targets.groupBy("latitude", "longitude").agg(F.min(key).alias("target")).withColumns(sphere_axes()).select(
        "target", F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"), "x", "y", "z"), "targets")
    left, found = places.select(key, "latitude", "longitude").withColumns(sphere_axes()), None
    around = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon"))
    for side in SEARCH_SIDES[_first_side(points):]:
        here, there = left.withColumn("cube", _cube(side)), points.withColumn("cube", _cube(side))
        met = here.select(key, "latitude", "longitude", F.col("cube").alias("from_cube")).join(
            _met(here, there, around), "from_cube").join(there.select("target", "to_lat", "to_lon", "cube"), "cube")
        near = met.select(key, F.struct(distance.alias("distance_km"), "target").alias("near"))
        # A chord of length s spans 2 asin(s / 2); the margin covers rounding at a cube's edge.
        reach = 2 * EARTH_RADIUS_KM * math.asin(side / 2) * (1 - 1e-9) if side < 2 else math.inf
        nearest = stored(near.groupBy(key).agg(F.min("near").alias("near")).select(key, "near.*")
                         .where(F.col("distance_km") <= min(reach, km)), "nearest")
        found = nearest if found is None else found.unionByName(nearest)
        if reach >= km:
            break
        left = stored(left.join(nearest, key, "left_anti"), "places-left")
        if left.isEmpty():
            break
    return found
