"""Where people live close together, and where new stores would reach most of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators.dedup import current_city_rows
from reportkit.operators.graph import components
from reportkit.operators.nearby import (
    cube_sums,
    great_circle_km,
    near_cubes,
    near_pairs,
    near_sums,
    nearest_places,
    with_cube,
)
from reportkit.operators.reuse import stored
from reportkit.sources.tables import city_stats

NEAR_KM = 50.0
URBAN_RESIDENTS = 500_000
SITES = 20
SITES_SCHEMA = "site struct<lat double, lon double>, earlier array<struct<lat double, lon double>>"


def placed_cities(cities: DataFrame, km: float) -> DataFrame:
    """Current cities with both coordinates: their residents, whether they have a store, and their ``cube``."""
    current = current_city_rows(cities).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    return with_cube(current.select(
        "city_code", "state", "city", "latitude", "longitude", F.coalesce("pop_resident", F.lit(0)).cast("long").alias("residents"),
        F.coalesce(F.col("walmart") > 0, F.lit(False)).alias("store")), km)


def areas_of(cities: DataFrame, km: float = NEAR_KM, residents: int = URBAN_RESIDENTS) -> DataFrame:
    """``city_code``, ``area_id`` and ``is_core`` of the cities that belong to an urban area.

    A core city and the cities within ``km`` of it have at least ``residents`` people. Core cities near
    each other share an area, named after its smallest core city. Others join their nearest core city's.
    Where many people live, the cubes around a city tell that it is a core city, and areas are linked
    by cube. Only cities that this leaves open, and those at the borders of areas, are compared.
    """
    place = ["city_code", "latitude", "longitude", "cube"]
    peopled = cities.where("residents != 0")
    crowded = stored(cube_sums(cities, peopled, "residents").where(F.col("sum") >= residents).select("cube"), "crowded-cubes")
    unsure = near_sums(cities.join(crowded, "cube", "left_anti").select(place), peopled, "city_code", "residents", km)
    reached = stored(cities.join(crowded, "cube", "left_semi").select(*place, F.lit(True).alias("is_core")).unionByName(
        unsure.select(*place, (F.col("sum") >= residents).alias("is_core"))), "reached")
    core, others = reached.where("is_core").select(place), reached.where("NOT is_core").select(place)

    def grouped(part: DataFrame, links: DataFrame) -> DataFrame:
        """``part`` with the smallest of its values of ``area`` that ``links`` (``a``, ``b``) join."""
        groups = components(links).select(F.col("node").alias("area"), "component")
        return stored(part.join(groups, "area", "left").withColumn("area", F.coalesce("component", "area")).drop("component"), "areas")

    parts = grouped(core.select("cube", F.col("cube").alias("area")).distinct(),
                    near_cubes(core, core, whole=True).toDF("a", "b"))
    # Cubes that may hold near cities only matter if they aren't in one area yet.
    borders = near_cubes(core, core, whole=False).join(parts.select(F.col("cube").alias("from_cube"), F.col("area").alias("a")), "from_cube").join(
        parts.withColumnRenamed("area", "b"), "cube").where("a < b")
    met = near_pairs(core, core.join(parts, "cube"), "city_code", km, stored(borders.select("from_cube", "cube"), "borders"))
    links = met.select("city_code", F.col("area").alias("b")).distinct().join(
        core.join(parts, "cube").select("city_code", F.col("area").alias("a")), "city_code").select("a", "b").distinct()
    placed = core.join(grouped(parts, links), "cube")
    names = placed.groupBy("area").agg(F.min("city_code").alias("area_id"))
    named = stored(placed.join(names, "area").select("city_code", "latitude", "longitude", "area_id"), "core-cities")
    joined = nearest_places(others, named, "city_code", km).join(
        named.select(F.col("city_code").alias("target"), "area_id"), "target")
    return named.select("city_code", "area_id", F.lit(True).alias("is_core")).unionByName(
        joined.select("city_code", "area_id", F.lit(False).alias("is_core")))


def urban_areas(spark: SparkSession, base: str) -> DataFrame:
    """Every current city with the urban area it belongs to, if any, and whether it is one of its core cities."""
    cities = city_stats(spark, base)
    found = areas_of(stored(placed_cities(cities, NEAR_KM), "cities"))
    return current_city_rows(cities).select("city_code", "state").join(found, "city_code", "left").withColumn(
        "is_core", F.coalesce("is_core", F.lit(False)))


def plan_sites(cities: DataFrame, sites: int = SITES, km: float = NEAR_KM) -> DataFrame:
    """Up to ``sites`` cities for new stores: ``rank``, ``city_code``, ``new_residents`` and ``served_residents``.

    A city is served if it or one within ``km`` has a store. Each site is the city that newly serves
    most residents, given the stores and sites before it; ties go to the smallest code. Choosing ends
    when nobody would be served any more. What each city would serve is kept as one number; a new site
    lowers it for the cities around.
    """
    spark, place = cities.sparkSession, ["city_code", "latitude", "longitude", "cube"]
    served = nearest_places(cities.select(place), cities.where("store"), "city_code", km)
    unserved = stored(cities.where("residents != 0").join(served, "city_code", "left_anti").select(*place, "residents"), "unserved")
    total, left = (df.agg(F.coalesce(F.sum("residents"), F.lit(0))).first()[0] for df in (cities, unserved))
    gains = stored(near_sums(cities.select(place), unserved, "city_code", "residents", km).where("sum > 0"), "gains")
    chosen: list[tuple[int, int, int, int]] = []
    earlier: list[tuple[float, float]] = []
    reached = total - left

    def away(site: Column) -> Column:
        return great_circle_km(site["lat"], site["lon"], F.col("latitude"), F.col("longitude"))

    for rank in range(1, sites + 1):
        best = gains.orderBy(F.desc("sum"), "city_code").first()
        if best is None:
            break
        reached += best["sum"]
        chosen.append((rank, best.city_code, best["sum"], reached))
        site = spark.createDataFrame([((best.latitude, best.longitude), earlier)], SITES_SCHEMA)
        earlier = [*earlier, (best.latitude, best.longitude)]
        now = unserved.join(F.broadcast(site)).where((away(F.col("site")) <= km) & ~F.exists("earlier", lambda s: away(s) <= km))
        served_now = now.select(F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("city"), "residents")
        around = gains.join(F.broadcast(site)).where(away(F.col("site")) <= 2.001 * km).select(place)
        lost = around.join(F.broadcast(served_now), away(F.col("city")) <= km).groupBy("city_code").agg(
            F.sum("residents").alias("lost"))
        gains = stored(gains.join(lost, "city_code", "left").withColumn(
            "sum", F.col("sum") - F.coalesce("lost", F.lit(0))).where("sum > 0").drop("lost"), "gains")
    return spark.createDataFrame(
        chosen, "rank int, city_code long, new_residents long, served_residents long")


def store_site_plan(spark: SparkSession, base: str) -> DataFrame:
    """The next supermarket sites in the order in which to open them."""
    cities = stored(placed_cities(city_stats(spark, base), NEAR_KM), "cities")
    return plan_sites(cities).join(cities.select("city_code", "state", "city"), "city_code").select(
        "rank", "city_code", "state", "city", "new_residents", "served_residents")
