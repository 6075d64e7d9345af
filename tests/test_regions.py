"""The regional reports against values worked out by hand, and the reuse policies."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reportkit.operators.reuse import POLICIES, Reuse, materialize, pin
from reportkit.plans import regions
from reportkit.sources.tables import CITY_STATS_SCHEMA, city_stats

PROFILE_TYPES = {"state": "string", "capital": "string", "gdp_2016": "double", "area": "double",
                 "agr_area": "double", "gdp_capita": "double"}


def _profile(spark, rows):
    """A state profile holding the given measures; every other column is NULL.

    The measures below are state totals whose truncated rates can be worked
    out by hand.
    """
    schema = ", ".join(f"{c} {PROFILE_TYPES.get(c, 'long')}" for c in regions.PROFILE_COLUMNS)
    full = [tuple(r.get(c) for c in regions.PROFILE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schema)


def _metric(df, col):
    return [(r.state, r[col]) for r in df.orderBy("rank").collect()]


def test_mcdonalds_density_known_values(spark):
    rows = [dict(state="DF", pop_2016=2977216, mc_donalds_ct=28), dict(state="SP", pop_2016=44749699, mc_donalds_ct=315),
            dict(state="RJ", pop_2016=16635996, mc_donalds_ct=103), dict(state="SC", pop_2016=6910553, mc_donalds_ct=26),
            dict(state="RS", pop_2016=11286500, mc_donalds_ct=40), dict(state="AC", pop_2016=816687, mc_donalds_ct=0)]
    got = _metric(regions.mcdonalds_density(_profile(spark, rows)), "mcd_1m_inh")
    assert got == [("DF", 9.4), ("SP", 7.03), ("RJ", 6.19), ("SC", 3.76), ("RS", 3.54)]


def test_walmart_density_known_values(spark):
    rows = [dict(state="RS", pop_2016=11286500, wal_mart_ct=52), dict(state="PE", pop_2016=9410336, wal_mart_ct=22),
            dict(state="SE", pop_2016=2265779, wal_mart_ct=5), dict(state="BA", pop_2016=15276566, wal_mart_ct=32),
            dict(state="AL", pop_2016=3358963, wal_mart_ct=6)]
    got = _metric(regions.walmart_density(_profile(spark, rows)), "walmart_1m_inh")
    assert got == [("RS", 4.6), ("PE", 2.33), ("SE", 2.2), ("BA", 2.09), ("AL", 1.78)]


def test_gdp_per_capita_known_values(spark):
    rows = [dict(state=s, pop_2016=p, gdp_2016=g, gdp_capita=g / p * 1000) for s, p, g in [
        ("DF", 2977216, 2.35497104e8), ("SP", 44749699, 1.7657257060075645e9), ("RJ", 16635996, 6.148317895841064e8),
        ("SC", 6910553, 2.0441083797054672e8), ("MS", 2682386, 7.90870977463913e7)]]
    got = _metric(regions.gdp_per_capita_ranking(_profile(spark, rows)), "gdp_capita")
    assert got == [("DF", 79099), ("SP", 39457), ("RJ", 36957), ("SC", 29579), ("MS", 29483)]


def test_post_office_reports_known_values(spark):
    rows = [dict(state="TO", pop_2016=1532902, post_offices_ct=151), dict(state="MG", pop_2016=20997560, post_offices_ct=1925),
            dict(state="RS", pop_2016=11286500, post_offices_ct=972), dict(state="CE", pop_2016=8963663, post_offices_ct=745),
            dict(state="MT", pop_2016=3305531, post_offices_ct=274)]
    rates = regions.post_office_rates(_profile(spark, rows))
    got = _metric(regions.post_offices_per_capita(rates), "post_office_1m_inh")
    assert got == [("TO", 98.5), ("MG", 91.67), ("RS", 86.12), ("CE", 83.11), ("MT", 82.89)]
    rows = [dict(state="RJ", post_offices_ct=544, area=43750.46017074585), dict(state="DF", post_offices_ct=60, area=5760.77978515625),
            dict(state="ES", post_offices_ct=308, area=46074.50023651123), dict(state="SP", post_offices_ct=1447, area=248219.94022870064),
            dict(state="SC", post_offices_ct=512, area=95731.03971099854), dict(state="ZZ", post_offices_ct=9, area=0.0)]
    rates = regions.post_office_rates(_profile(spark, rows))
    got = _metric(regions.post_offices_per_area(rates), "post_office_100k_km2")
    assert got == [("RJ", 1243.41), ("DF", 1041.52), ("ES", 668.48), ("SP", 582.95), ("SC", 534.83)]


def test_vehicles_known_values(spark):
    rows = [dict(state=s, pop_2016=p, cars_ct=c, moto_ct=m) for s, p, c, m in [
        ("SC", 6910553, 2942198, 1151969), ("SP", 44749699, 18274046, 5617982), ("PR", 11242720, 4435871, 1471749),
        ("DF", 2977216, 1288107, 211392), ("RS", 11286500, 4319444, 1281229), ("XX", 100, None, 5)]]
    got = _metric(regions.vehicles_ranking(_profile(spark, rows)), "veh_1k_inh")
    assert got == [("SC", 592.45), ("SP", 533.9), ("PR", 525.46), ("DF", 503.65), ("RS", 496.22)]


def test_agriculture_known_values(spark):
    rows = [dict(state=s, area=a, agr_area=g) for s, a, g in [
        ("PR", 199305.5, 105806.85), ("SP", 248219.94022870064, 88242.08), ("RS", 278848.5, 90721.48),
        ("DF", 5760.77978515625, 1628.94), ("GO", 340125.5, 64331.29)]]
    df = regions.agriculture_ranking(_profile(spark, rows)).orderBy("rank")
    assert [(r.state, r.area, r.agr_area_pct) for r in df.collect()] == [
        ("PR", 199305, 53.0), ("SP", 248219, 35.5), ("RS", 278848, 32.5), ("DF", 5760, 28.2), ("GO", 340125, 18.9)]


def test_ties_go_to_the_smaller_state(spark):
    rows = [dict(state=s, pop_2016=1000000, wal_mart_ct=0) for s in "QWERTYU"]
    got = [r.state for r in regions.walmart_density(_profile(spark, rows)).orderBy("rank").collect()]
    assert got == ["E", "Q", "R", "T", "U"]


def _city(**values):
    """A made-up city delivery with the given values and every other column NULL."""
    base = {f.name: None for f in CITY_STATS_SCHEMA.fields}
    base.update(reference_year=2016, delivered_at=dt.datetime(2026, 1, 1), source_file="f.csv")
    base.update(values)
    return tuple(base[f.name] for f in CITY_STATS_SCHEMA.fields)


def test_all_null_group_and_zero_population(spark):
    rows = [_city(city_code=1, city="Uno", state="NN", is_capital=None),
            _city(city_code=2, city="Dos", state="NN", is_capital=0, pop_gdp=0, gdp_text="10,5", area_text="1,000.5")]
    profile_df = regions.region_profile(spark.createDataFrame(rows, CITY_STATS_SCHEMA))
    profile = profile_df.collect()[0]
    assert (profile.capital, profile.wal_mart_ct, profile.mc_donalds_ct) == ("Dos", 0, 0)
    assert profile.hotels_ct is None and profile.cars_ct is None and profile.gdp_capita is None
    assert (profile.gdp_2016, profile.area, profile.pop_2016) == (10.5, 1000.5, 0)
    vehicles = regions.vehicles_ranking(profile_df).collect()[0]
    assert vehicles.veh_1k_inh is None


@pytest.fixture(scope="module")
def cities(spark, data_root):
    return city_stats(spark, os.path.join(data_root, "sf0.01"))


def test_policies_never_change_reports(spark, cities):
    results = [sorted(map(tuple, regions.region_reports_long(cities, p).collect())) for p in POLICIES]
    assert all(r == results[0] for r in results)
    assert len(results[0]) == 2 * 27 + 7 * 5


def test_partition_count_does_not_change_the_profile(spark, cities):
    a = sorted(map(tuple, regions.region_profile(cities.repartition(1)).collect()))
    b = sorted(map(tuple, regions.region_profile(cities.repartition(13)).collect()))
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cache_is_used_and_released(spark, cities):
    profile = regions.region_profile(cities)
    with materialize(profile, Reuse.CACHE) as cached:
        assert "InMemoryTableScan" in _plan(regions.population_ranking(cached))
    assert "InMemoryTableScan" not in _plan(regions.population_ranking(regions.region_profile(cities)))


def _checkpointed_results(spark) -> int:
    local = "/" + spark.sparkContext.getCheckpointDir().removeprefix("file:").lstrip("/")
    return sum(name.startswith("rdd-") for _, folders, _ in os.walk(local) for name in folders)


@pytest.mark.parametrize(("policy", "written"), [
    (Reuse.NONE, 1), (Reuse.CHECKPOINT, 2), (Reuse.LAZY_CHECKPOINT, 2)])
def test_each_policy_writes_its_own_checkpoint(spark, cities, policy, written):
    """The pinned result is one; a checkpointed profile below it is another."""
    before = _checkpointed_results(spark)
    with materialize(regions.region_profile(cities), policy) as profile:
        pin(regions.population_ranking(profile))
    assert _checkpointed_results(spark) - before == written


def test_report_dict_matches_long_form(spark, cities):
    named = regions.region_reports(cities, Reuse.CACHE)
    long = regions.region_reports_long(cities, Reuse.NONE)
    for name, df in named.items():
        metric = regions.REPORT_LAYOUTS[name][1]
        want = sorted((r["rank"], r.state, float(r[metric]) if r[metric] is not None else None) for r in df.collect())
        got = sorted((r["rank"], r.state, r.metric) for r in long.filter(F.col("report") == name).collect())
        assert got == want
