"""Urban areas, store sites and segments of cities against plain versions over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from reportkit.operators import nearby
from reportkit.operators.nearby import EARTH_RADIUS_KM
from reportkit.operators.reuse import stored
from reportkit.plans import places, segments
from reportkit.sources.tables import CITY_STATS_SCHEMA


def all_distances(cities) -> np.ndarray:
    lat, lon = np.radians([c[1] for c in cities]), np.radians([c[2] for c in cities])
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


@pytest.fixture(scope="module")
def cities():
    rng = np.random.default_rng(1)
    # Made-up cities: code, latitude, longitude, residents, stores. Some lie at one point, some across the date line.
    spots = [(-23, -46), (60, 179.9), (60, -179.9), (89.9, 10), (0, 0)]
    rows = [(k, *(np.array(spots[k % 5]) + rng.normal(size=2) * [0.4, 0.6]).tolist(), int(rng.integers(0, 90_000)), None)
            for k in range(300)]
    rows = [(k, min(lat, 90.0), (lon + 180) % 360 - 180, pop, 1 if k in (7, 8) else store) for k, lat, lon, pop, store in rows]
    return [*rows, (900, *rows[0][1:3], 400_000, 0), (901, *rows[0][1:3], None, None)]


@pytest.fixture(scope="module")
def folder(spark, cities, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("cities"))
    columns = CITY_STATS_SCHEMA.fieldNames()
    rows = [dict(city_code=k, latitude=lat, longitude=lon, pop_resident=pop, walmart=store, state="S", city=f"C{k}",
                 reference_year=2016) for k, lat, lon, pop, store in [*cities, (999, None, 1.0, 10 ** 6, 1)]]
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], CITY_STATS_SCHEMA).write.parquet(f"{base}/city_stats.parquet")
    return base


def test_urban_areas_equal_all_pairs(spark, folder, cities):
    distance = all_distances(cities)
    near, codes = distance <= 50, np.array([c[0] for c in cities])
    core = near @ np.array([c[3] or 0 for c in cities]) >= 500_000
    area = np.where(core, codes, 10 ** 6)
    for _ in cities:
        area = np.where(core, np.where(near & core, area, 10 ** 6).min(axis=1), area)
    want = {999: (None, False)}
    for k, code in enumerate(codes.tolist()):
        joined = [(distance[k, j], codes[j], area[j]) for j in np.flatnonzero(near[k] & core)]
        want[code] = (area[k], True) if core[k] else (min(joined)[2] if joined else None, False)
    assert len({a for a, _ in want.values()}) > 3 and 10 < core.sum() < len(cities)
    assert {r.city_code: (r.area_id, r.is_core) for r in places.urban_areas(spark, folder).collect()} == want


def test_sites_are_chosen_greedily(spark, folder, cities):
    near, residents = all_distances(cities) <= 50, np.array([c[3] or 0 for c in cities])
    served, want = (near & np.array([c[4] == 1 for c in cities])).any(axis=1), []
    while len(want) < 20 and (near @ (~served * residents)).any():
        gain = near @ (~served * residents)
        site = min(range(len(cities)), key=lambda k: (-gain[k], cities[k][0]))
        served |= near[site]
        want.append((len(want) + 1, cities[site][0], gain[site], residents[served].sum()))
    found = places.store_site_plan(spark, folder).orderBy("rank").collect()
    assert [(r["rank"], r.city_code, r.new_residents, r.served_residents) for r in found] == want


def test_segments_are_as_good_as_many_random_starts(spark, sf01):
    found = segments.city_segments(spark, sf01).collect()
    own = segments.indicators()
    current = segments.current_cities(spark, sf01, ["pop_resident", "households", "households_urban", "idhm", "gdp_capita", "cars"])
    rows = current.select("city_code", *own.values()).collect()
    known = {r[0]: r[1:] for r in rows if None not in r[1:]}
    points = np.array(list(known.values()))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    rng, best = np.random.default_rng(2), np.inf
    for _ in range(20):
        means = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(100):
            nearest = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
            means = np.array([points[nearest == s].mean(axis=0) if (nearest == s).any() else means[s] for s in range(5)])
        best = min(best, ((points - means[nearest]) ** 2).sum())
    segment = {r.city_code: r.segment for r in found}
    assert {k for k, s in segment.items() if s} == set(known) and len(found) == len(rows)
    labels = np.array([segment[k] for k in known])
    means = {s: points[labels == s].mean(axis=0) for s in set(labels.tolist())}
    distances = {k: np.linalg.norm(p - means[segment[k]]) for k, p in zip(known, points, strict=True)}
    assert set(means) <= set(range(1, 6)) and sum(d ** 2 for d in distances.values()) <= 1.1 * best
    assert {r.city_code: r.distance for r in found if r.segment} == pytest.approx(distances)


def test_rows_without_known_values_have_no_segment(spark):
    rows = spark.createDataFrame([(1, None, 2.0), (2, float("nan"), 1.0)], "id long, a double, b double")
    assert [tuple(r) for r in segments.segmented(rows, "id", ["a", "b"]).orderBy("id").collect()] == [(1, None, None), (2, None, None)]


def test_what_is_stored_grows_with_the_cities_and_not_with_their_pairs(spark, monkeypatch):
    # A made-up crowded region: each of 1,500 cities is within 50 km of hundreds of others.
    rng, rows = np.random.default_rng(3), []
    for k, (lat, lon) in enumerate((rng.random((1500, 2)) * 0.8).tolist()):
        rows.append((k, lat, lon, 1000, False))
    cities = nearby.with_cube(spark.createDataFrame(
        rows, "city_code long, latitude double, longitude double, residents long, store boolean"), 50.0)
    sizes = []

    def counted(df, name):
        kept = stored(df, name)
        sizes.append(kept.count())
        return kept

    for module in (places, nearby):
        monkeypatch.setattr(module, "stored", counted)
    assert places.plan_sites(cities, sites=2).count() == 2
    assert max(sizes) <= len(rows)


def test_close_targets_are_sought_in_small_cubes(spark):
    def first(spread: float) -> float:
        rng = np.random.default_rng(4)
        points = spark.createDataFrame((rng.random((2000, 2)) * spread).tolist(), "latitude double, longitude double")
        return nearby.SEARCH_SIDES[nearby._first_side(points.withColumns(nearby.sphere_axes()))]

    # The same number of targets in a larger region lies further apart.
    assert first(0.5) < first(8.0) <= first(60.0)


def test_crowded_urban_areas_need_few_comparisons(spark, monkeypatch):
    # A made-up crowded region: each of 1,500 cities is within 50 km of hundreds of others.
    rows = [(k, *spot, 10_000) for k, spot in enumerate((np.random.default_rng(5).random((1500, 2)) * 0.8).tolist())]
    cities = nearby.with_cube(spark.createDataFrame(
        rows, "city_code long, latitude double, longitude double, residents long"), 50.0)
    compared, near_pairs = [], nearby.near_pairs

    def counted(*args):
        pairs = near_pairs(*args)
        compared.append(pairs.count())
        return pairs

    for module in (places, nearby):
        monkeypatch.setattr(module, "near_pairs", counted)
    assert {tuple(r) for r in places.areas_of(cities).collect()} == {(k, 0, True) for k in range(1500)}
    assert sum(compared) <= 10 * len(rows)
