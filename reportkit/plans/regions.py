"""The regional statistics job: city deliveries to a state profile to ranked reports.

Plan shape: the current row of every city (one shuffle on ``city_code`` with
map-side partial aggregation), one cleaning projection, one aggregation per
state (a second shuffle, again partial first, so a state holding a large share
of cities is summed inside each map task), then reports that read the small
profile. The profile is the one result worth materializing: it is tiny, every
report reads it, and recomputing it rescans the cities.

GDP and area are parsed to exact decimals and summed exactly before becoming
doubles, so the sums do not depend on partitioning or summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.parsing import numeric_or_parsed, parse_decimal_comma, parse_grouped_number
from reportkit.functions.rates import hectares_to_km2, ratio, truncate, truncated_rate
from reportkit.operators.dedup import CURRENT_CITIES_SQL, current_city_rows
from reportkit.operators.relational import (
    leading_value, preview, sum_by, top_k, top_k_each, union_all, zero_fill,
)
from reportkit.operators.reuse import Reuse, across_policies, materialize, pin
from reportkit.sources.tables import CITY_STATS_SCHEMA, city_stats

# Raw columns the profile reads (plus the ordering columns of the current-row rule).
PROFILE_INPUTS = [
    "city_code", "city", "state", "is_capital", "pop_national", "pop_foreign", "pop_gdp",
    "gdp_text", "post_offices", "walmart", "mcdonalds", "cars", "motorcycles", "area_text",
    "planted_ha", "crop_value", "hotels", "beds",
]

PROFILE_COLUMNS = [
    "state", "capital", "pop_brazil", "pop_foreign", "pop_2016", "gdp_2016", "post_offices_ct",
    "wal_mart_ct", "mc_donalds_ct", "cars_ct", "moto_ct", "area", "agr_area", "agr_prod",
    "hotels_ct", "beds_ct", "gdp_capita",
]


# Holds every digit of GDP and area texts, so that rows aren't rounded before they are summed.
EXACT = "decimal(28,8)"


def clean_cities(cities: DataFrame, dtype: str = EXACT) -> DataFrame:
    """Parse GDP (decimal comma) and area (thousands commas); zero-fill the store counts.

    ``dtype="float"`` reproduces single-precision parsing; the default is exact.
    Every other measure keeps its NULLs.
    """
    parsed = cities.withColumns({
        "gdp": numeric_or_parsed(cities, "gdp_text", parse_decimal_comma, dtype),
        "area": numeric_or_parsed(cities, "area_text", parse_grouped_number, dtype),
    })
    return zero_fill(parsed, ["walmart", "mcdonalds"])


# Headers of the municipal extract and the columns that they fill.
EXTRACT_HEADERS = {
    "CITY": "city", "STATE": "state", "CAPITAL": "is_capital", "IBGE_RES_POP_BRAS": "pop_national",
    "IBGE_RES_POP_ESTR": "pop_foreign", "IBGE_PLANTED_AREA": "planted_ha", "IBGE_CROP_PRODUCTION_$": "crop_value",
    "AREA": "area_text", "GDP": "gdp_text", "POP_GDP": "pop_gdp", "HOTELS": "hotels", "BEDS": "beds",
    "Cars": "cars", "Motorcycles": "motorcycles", "MAC": "mcdonalds", "WAL-MART": "walmart",
    "POST_OFFICES": "post_offices",
}


def cities_of_extract(extract: DataFrame) -> DataFrame:
    """The profile's inputs from an extract scanned as text or with inferred types.

    Further columns are ignored. An extract has no city code: each record is a city of its own.
    """
    types = {f.name: f.dataType for f in CITY_STATS_SCHEMA.fields}
    return extract.select(F.lit(None).cast("long").alias("city_code"), *[
        F.col(f"`{header}`").try_cast(types[name]).alias(name) for header, name in EXTRACT_HEADERS.items()])


# Profile sums: output column -> city column.
PROFILE_SUMS = {
    "pop_brazil": "pop_national", "pop_foreign": "pop_foreign", "pop_2016": "pop_gdp", "gdp_2016": "gdp",
    "post_offices_ct": "post_offices", "wal_mart_ct": "walmart", "mc_donalds_ct": "mcdonalds",
    "cars_ct": "cars", "moto_ct": "motorcycles", "area": "area", "agr_area": "planted_ha",
    "agr_prod": "crop_value", "hotels_ct": "hotels", "beds_ct": "beds",
}


def aggregate_states(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One profile row per state, and per further ``keys``, from cleaned current city rows, in one aggregation."""
    summed = sum_by(clean, [*keys, "state"], PROFILE_SUMS,
                    leading_value("city", "is_capital", "city_code").alias("capital"))
    return summed.select(
        *keys, "state", "capital", "pop_brazil", "pop_foreign", "pop_2016",
        F.col("gdp_2016").cast("double").alias("gdp_2016"),
        "post_offices_ct", "wal_mart_ct", "mc_donalds_ct", "cars_ct", "moto_ct",
        F.col("area").cast("double").alias("area"),
        hectares_to_km2("agr_area").alias("agr_area"),
        "agr_prod", "hotels_ct", "beds_ct",
        ratio(F.col("gdp_2016").cast("double"), "pop_2016", 1000.0).alias("gdp_capita"))


def region_profile(cities: DataFrame, dtype: str = EXACT) -> DataFrame:
    """The state profile of raw city deliveries: current rows, cleaned, summed per state."""
    order_cols = ["reference_year", "delivered_at", "source_file"]
    current = current_city_rows(cities.select(*PROFILE_INPUTS, *order_cols), PROFILE_INPUTS)
    return aggregate_states(clean_cities(current, dtype))


# ---------------------------------------------------------------------------
# Reports over the profile. Each starts with rank, state, capital and sorts on
# its metric descending, NULL last, ties by state ascending.

def profile_metrics() -> dict[str, tuple[Column, int]]:
    """The ranked metric and the number of rows shown of every report over the profile."""
    return {
        "population": (F.col("pop_2016"), 30),
        "area": (F.round("area", 2), 30),
        "mcdonalds_density": (truncated_rate("mc_donalds_ct", "pop_2016", 1e6, 2), 5),
        "walmart_density": (truncated_rate("wal_mart_ct", "pop_2016", 1e6, 2), 5),
        "gdp_per_capita": (truncate("gdp_capita"), 5),
        "vehicles": (truncated_rate(F.col("cars_ct") + F.col("moto_ct"), "pop_2016", 1e3, 2), 5),
        # The share is taken of the full area; only the displayed area is truncated.
        "agriculture": (truncated_rate("agr_area", "area", 100, 1), 5),
        "hotel_beds": (truncated_rate("beds_ct", "pop_2016", 1e3, 2), 5),
        "foreign_share": (truncated_rate("pop_foreign", F.col("pop_brazil") + F.col("pop_foreign"), 100, 2), 5),
        "crop_value_per_ha": (truncated_rate("agr_prod", F.col("agr_area") * F.lit(100), 1, 2), 5),
    }


def rate_metrics() -> dict[str, tuple[Column, int]]:
    """The ranked metric and rows shown of the two reports over the post-office rates."""
    return {
        "post_offices_per_capita": (F.col("post_office_1m_inh"), 5),
        "post_offices_per_area": (F.col("post_office_100k_km2"), 5),
    }


def _whole_area() -> Column:
    """The area truncated to whole square kilometres, as the agriculture report shows it."""
    return truncate("area").alias("area")


# name -> (columns shown besides rank, state and capital; metric column name)
REPORT_LAYOUTS: dict[str, tuple[list, str]] = {
    "population": ([], "pop_2016"),
    "area": ([], "area"),
    "mcdonalds_density": (["pop_2016", "mc_donalds_ct"], "mcd_1m_inh"),
    "walmart_density": (["pop_2016", "wal_mart_ct"], "walmart_1m_inh"),
    "gdp_per_capita": (["pop_2016", "gdp_2016"], "gdp_capita"),
    "vehicles": (["pop_2016", "cars_ct", "moto_ct"], "veh_1k_inh"),
    "agriculture": ([_whole_area, "agr_area"], "agr_area_pct"),
    "hotel_beds": (["pop_2016", "hotels_ct", "beds_ct"], "beds_1k_inh"),
    "foreign_share": (["pop_brazil", "pop_foreign"], "foreign_pct"),
    "crop_value_per_ha": (["agr_prod", "agr_area"], "crop_value_per_ha"),
    "post_offices_per_capita": (["pop_2016", "post_offices_ct"], "post_office_1m_inh"),
    "post_offices_per_area": (["post_offices_ct", "area"], "post_office_100k_km2"),
}

# The nine standard reports; the last two read the post-office rates.
STANDARD_REPORTS = ["population", "area", "mcdonalds_density", "walmart_density", "gdp_per_capita",
                    "vehicles", "agriculture", "post_offices_per_capita", "post_offices_per_area"]
METRIC_TYPES = {"population": "long", "gdp_per_capita": "long"}


def ranked_report(source: DataFrame, name: str, metric: Column, k: int) -> DataFrame:
    """One report in its own columns: rank, state, capital, shown columns, metric."""
    shown, metric_name = REPORT_LAYOUTS[name]
    cols = [c() if callable(c) else c for c in shown]
    typed = metric.cast(METRIC_TYPES.get(name, "double")).alias(metric_name)
    return top_k(source.select("state", "capital", *cols, typed), metric_name, k)


def profile_report(profile: DataFrame, name: str, k: int | None = None) -> DataFrame:
    """Report ``name`` over the state profile, with its usual number of rows unless ``k``."""
    metric, default_k = profile_metrics()[name]
    return ranked_report(profile, name, metric, k or default_k)


def population_ranking(profile: DataFrame, k: int = 30) -> DataFrame:
    """States by population, the first ``k``."""
    return profile_report(profile, "population", k)


def area_ranking(profile: DataFrame, k: int = 30) -> DataFrame:
    """States by land area rounded to two decimals, the first ``k``."""
    return profile_report(profile, "area", k)


def mcdonalds_density(profile: DataFrame, k: int = 5) -> DataFrame:
    """States by fast-food restaurants per million inhabitants, the first ``k``."""
    return profile_report(profile, "mcdonalds_density", k)


def walmart_density(profile: DataFrame, k: int = 5) -> DataFrame:
    """States by supermarket stores per million inhabitants, the first ``k``."""
    return profile_report(profile, "walmart_density", k)


def gdp_per_capita_ranking(profile: DataFrame, k: int = 5) -> DataFrame:
    """States by GDP per inhabitant truncated to whole units, the first ``k``."""
    return profile_report(profile, "gdp_per_capita", k)


def vehicles_ranking(profile: DataFrame, k: int = 5) -> DataFrame:
    """States by cars and motorcycles per thousand inhabitants, the first ``k``."""
    return profile_report(profile, "vehicles", k)


def agriculture_ranking(profile: DataFrame, k: int = 5) -> DataFrame:
    """States by share of land planted, the first ``k``."""
    return profile_report(profile, "agriculture", k)


def hotel_beds_ranking(profile: DataFrame, k: int = 5) -> DataFrame:
    """States by hotel beds per thousand inhabitants, the first ``k``."""
    return profile_report(profile, "hotel_beds", k)


def foreign_share_ranking(profile: DataFrame, k: int = 5) -> DataFrame:
    """States by percentage of foreign residents, the first ``k``."""
    return profile_report(profile, "foreign_share", k)


def crop_value_per_ha_ranking(profile: DataFrame, k: int = 5) -> DataFrame:
    """States by crop value per planted hectare, the first ``k``."""
    return profile_report(profile, "crop_value_per_ha", k)


def post_office_rates(profile: DataFrame) -> DataFrame:
    """Both post-office rates for every state; shared by the two post-office reports."""
    return profile.select(
        "state", "capital", "pop_2016", "post_offices_ct", "area",
        truncated_rate("post_offices_ct", "pop_2016", 1e6, 2).alias("post_office_1m_inh"),
        truncated_rate("post_offices_ct", "area", 1e5, 2).alias("post_office_100k_km2"),
    )


def post_offices_per_capita(rates: DataFrame, k: int = 5) -> DataFrame:
    """States by post offices per million inhabitants, from the rates, the first ``k``."""
    return ranked_report(rates, "post_offices_per_capita", F.col("post_office_1m_inh"), k)


def post_offices_per_area(rates: DataFrame, k: int = 5) -> DataFrame:
    """States by post offices per 100,000 square kilometres, from the rates, the first ``k``."""
    return ranked_report(rates, "post_offices_per_area", F.col("post_office_100k_km2"), k)


def gdp_share(profile: DataFrame) -> DataFrame:
    """Each state's percentage of the national GDP (total as a scalar subquery)."""
    total = profile.select(F.sum("gdp_2016")).scalar()
    return profile.select("state", "gdp_2016",
                          (F.try_divide(F.col("gdp_2016"), total) * F.lit(100.0)).alias("gdp_share_pct"))


def profile_preview(profile: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` profile rows with the smallest state values, in state order."""
    shown = profile.select("state", "capital", "pop_2016", "gdp_2016", "area", "gdp_capita")
    return preview(shown, n, [F.col("state").asc_nulls_first()])


def region_reports_long(cities: DataFrame, policy: Reuse | str = Reuse.CACHE,
                        reports: list[str] | None = None) -> DataFrame:
    """The standard reports of raw city deliveries; see ``profile_reports_long``."""
    return profile_reports_long(region_profile(cities), policy, reports)


def extract_reports_long(extract: DataFrame, policy: Reuse | str = Reuse.CACHE) -> DataFrame:
    """The standard reports of a municipal extract; see ``profile_reports_long``."""
    return profile_reports_long(aggregate_states(clean_cities(cities_of_extract(extract))), policy)


def profile_reports_long(profile: DataFrame, policy: Reuse | str = Reuse.CACHE,
                         reports: list[str] | None = None) -> DataFrame:
    """The standard reports as ``report, rank, state, capital, metric``.

    The profile is materialized once under ``policy``; every report over it is
    ranked in a single pass. The post-office rates are derived from the
    materialized profile and materialized again for their two reports. The
    stacked result is pinned before any cache is released.
    """
    reports = reports or STANDARD_REPORTS
    on_profile = {n: m for n, m in profile_metrics().items() if n in reports}
    on_rates = {n: m for n, m in rate_metrics().items() if n in reports}
    keep = ["state", "capital"]
    with materialize(profile, policy) as profile:
        parts = [top_k_each(profile, on_profile, keep)] if on_profile else []
        with materialize(post_office_rates(profile), policy) as rates:
            if on_rates:
                parts.append(top_k_each(rates, on_rates, keep))
            return pin(union_all(*parts))


def region_reports(cities: DataFrame, policy: Reuse | str = Reuse.CACHE) -> dict[str, DataFrame]:
    """The nine standard reports by name, each in its own columns, from one materialized profile.

    Every report is pinned while the profile is materialized, so the returned
    DataFrames stay valid (and cheap) after the cache is released.
    """
    out: dict[str, DataFrame] = {}
    metrics = profile_metrics()
    with materialize(region_profile(cities), policy) as profile:
        for name in STANDARD_REPORTS[:-2]:
            metric, k = metrics[name]
            out[name] = pin(ranked_report(profile, name, metric, k))
        with materialize(post_office_rates(profile), policy) as rates:
            out["post_offices_per_capita"] = pin(post_offices_per_capita(rates))
            out["post_offices_per_area"] = pin(post_offices_per_area(rates))
    return out


def _pinned_profile(cities: DataFrame, policy: Reuse) -> DataFrame:
    with materialize(region_profile(cities), policy) as profile:
        return pin(profile)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

def _profile(spark: SparkSession, base: str) -> DataFrame:
    """The plan of the state profile, for a job that is its only reader."""
    return region_profile(city_stats(spark, base))


def state_profile(spark: SparkSession, base: str) -> DataFrame:
    """The state profile of the city deliveries in ``base``, computed once for all reports that read it."""
    return pin(_profile(spark, base))


def report_population(spark: SparkSession, base: str) -> DataFrame:
    """The population report over the state profile of ``base``."""
    return population_ranking(_profile(spark, base))


def report_area(spark: SparkSession, base: str) -> DataFrame:
    """The area report over the state profile of ``base``."""
    return area_ranking(_profile(spark, base))


def report_mcdonalds_density(spark: SparkSession, base: str) -> DataFrame:
    """The fast-food density report over the state profile of ``base``."""
    return mcdonalds_density(_profile(spark, base))


def report_walmart_density(spark: SparkSession, base: str) -> DataFrame:
    """The supermarket density report over the state profile of ``base``."""
    return walmart_density(_profile(spark, base))


def report_gdp_per_capita(spark: SparkSession, base: str) -> DataFrame:
    """The GDP-per-inhabitant report over the state profile of ``base``."""
    return gdp_per_capita_ranking(_profile(spark, base))


def report_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """The vehicles report over the state profile of ``base``."""
    return vehicles_ranking(_profile(spark, base))


def report_agriculture(spark: SparkSession, base: str) -> DataFrame:
    """The planted-share report over the state profile of ``base``."""
    return agriculture_ranking(_profile(spark, base))


def report_hotel_beds(spark: SparkSession, base: str) -> DataFrame:
    """The hotel-beds report over the state profile of ``base``."""
    return hotel_beds_ranking(_profile(spark, base))


def report_foreign_share(spark: SparkSession, base: str) -> DataFrame:
    """The foreign-residents report over the state profile of ``base``."""
    return foreign_share_ranking(_profile(spark, base))


def report_crop_value_per_ha(spark: SparkSession, base: str) -> DataFrame:
    """The crop-value report over the state profile of ``base``."""
    return crop_value_per_ha_ranking(_profile(spark, base))


def state_gdp_share(spark: SparkSession, base: str) -> DataFrame:
    """Each state's share of the national GDP, over the state profile of ``base``."""
    return gdp_share(_profile(spark, base))


def state_profile_preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` profile rows in state order."""
    return profile_preview(_profile(spark, base), n)


def post_office_rates_job(spark: SparkSession, base: str) -> DataFrame:
    """Both rates for every state, from a profile materialized for the two reports."""
    with materialize(_profile(spark, base), Reuse.CACHE) as profile:
        return pin(post_office_rates(profile))


def report_post_offices_per_capita(spark: SparkSession, base: str) -> DataFrame:
    """The post-offices-per-inhabitant report over the rates of ``base``."""
    return post_offices_per_capita(post_office_rates(_profile(spark, base)))


def report_post_offices_per_area(spark: SparkSession, base: str) -> DataFrame:
    """The post-offices-per-area report over the rates of ``base``."""
    return post_offices_per_area(post_office_rates(_profile(spark, base)))


def region_reports_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole regional job under the cache policy, as one long table."""
    return region_reports_long(city_stats(spark, base), Reuse.CACHE)


def region_reports_all_policies(spark: SparkSession, base: str) -> DataFrame:
    """The whole regional job once per policy, tagged ``policy``."""
    cities = city_stats(spark, base)
    return across_policies(lambda policy: region_reports_long(cities, policy))


STATE_PROFILE_POLICY_COLUMNS = [
    "state", "capital", "pop_2016", "gdp_2016", "post_offices_ct", "wal_mart_ct",
    "mc_donalds_ct", "cars_ct", "moto_ct", "area", "agr_area", "gdp_capita",
]


def state_profile_all_policies(spark: SparkSession, base: str) -> DataFrame:
    """The state profile once per policy, tagged ``policy``; the rows never differ."""
    cities = city_stats(spark, base)
    return across_policies(
        lambda policy: _pinned_profile(cities, policy).select(*STATE_PROFILE_POLICY_COLUMNS))


# ---------------------------------------------------------------------------
# DuckDB statements stating what the jobs above return, over views named as
# the tables.


PLAIN_DECIMAL_SQL = r"'^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$'"

STATE_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_CITIES_SQL}),
clean AS (
  SELECT *,
    CAST(CASE WHEN regexp_matches(replace(gdp_text, ',', '.'), {PLAIN_DECIMAL_SQL})
         THEN regexp_extract(replace(gdp_text, ',', '.'), {PLAIN_DECIMAL_SQL}, 1) END AS DECIMAL(28,8)) AS gdp,
    CAST(CASE WHEN regexp_matches(replace(area_text, ',', ''), {PLAIN_DECIMAL_SQL})
         THEN regexp_extract(replace(area_text, ',', ''), {PLAIN_DECIMAL_SQL}, 1) END AS DECIMAL(28,8)) AS area
  FROM cur)
SELECT state,
  arg_min(city, (is_capital IS NULL, -CAST(is_capital AS BIGINT), city, city_code)) AS capital,
  CAST(sum(pop_national) AS BIGINT) AS pop_brazil,
  CAST(sum(pop_foreign) AS BIGINT) AS pop_foreign,
  CAST(sum(pop_gdp) AS BIGINT) AS pop_2016,
  CAST(sum(gdp) AS DOUBLE) AS gdp_2016,
  CAST(sum(post_offices) AS BIGINT) AS post_offices_ct,
  CAST(sum(coalesce(walmart, 0)) AS BIGINT) AS wal_mart_ct,
  CAST(sum(coalesce(mcdonalds, 0)) AS BIGINT) AS mc_donalds_ct,
  CAST(sum(cars) AS BIGINT) AS cars_ct,
  CAST(sum(motorcycles) AS BIGINT) AS moto_ct,
  CAST(sum(area) AS DOUBLE) AS area,
  sum(planted_ha) / 100 AS agr_area,
  CAST(sum(crop_value) AS BIGINT) AS agr_prod,
  CAST(sum(hotels) AS BIGINT) AS hotels_ct,
  CAST(sum(beds) AS BIGINT) AS beds_ct,
  CAST(sum(gdp) AS DOUBLE) / nullif(CAST(sum(pop_gdp) AS DOUBLE), 0) * 1000 AS gdp_capita
FROM clean GROUP BY state
"""


def _trunc_rate_sql(num: str, den: str, factor: str, scale: str) -> str:
    return f"CAST(trunc(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0) * {factor}) AS BIGINT) / {scale}"


def _ranked_sql(select: str, metric: str, k: int) -> str:
    return f"""
WITH profile AS ({STATE_PROFILE_SQL}), r AS (SELECT {select} FROM profile)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {metric} DESC NULLS LAST, state ASC) AS INTEGER) AS rank, *
  FROM r) WHERE rank <= {k}
"""


REPORT_POPULATION_SQL = _ranked_sql("state, capital, pop_2016", "pop_2016", 30)
REPORT_AREA_SQL = _ranked_sql("state, capital, round(area, 2) AS area", "area", 30)
REPORT_MCDONALDS_DENSITY_SQL = _ranked_sql(
    "state, capital, pop_2016, mc_donalds_ct, "
    + _trunc_rate_sql("mc_donalds_ct", "pop_2016", "100000000", "100") + " AS mcd_1m_inh",
    "mcd_1m_inh", 5)
REPORT_WALMART_DENSITY_SQL = _ranked_sql(
    "state, capital, pop_2016, wal_mart_ct, "
    + _trunc_rate_sql("wal_mart_ct", "pop_2016", "100000000", "100") + " AS walmart_1m_inh",
    "walmart_1m_inh", 5)
REPORT_GDP_PER_CAPITA_SQL = _ranked_sql(
    "state, capital, pop_2016, gdp_2016, CAST(trunc(gdp_capita) AS BIGINT) AS gdp_capita",
    "gdp_capita", 5)
POST_OFFICE_RATES_SQL = f"""
WITH profile AS ({STATE_PROFILE_SQL})
SELECT state, capital, pop_2016, post_offices_ct, area,
  {_trunc_rate_sql("post_offices_ct", "pop_2016", "100000000", "100")} AS post_office_1m_inh,
  {_trunc_rate_sql("post_offices_ct", "area", "10000000", "100")} AS post_office_100k_km2
FROM profile
"""
REPORT_POST_OFFICES_PER_CAPITA_SQL = _ranked_sql(
    "state, capital, pop_2016, post_offices_ct, "
    + _trunc_rate_sql("post_offices_ct", "pop_2016", "100000000", "100") + " AS post_office_1m_inh",
    "post_office_1m_inh", 5)
REPORT_POST_OFFICES_PER_AREA_SQL = _ranked_sql(
    "state, capital, post_offices_ct, area, "
    + _trunc_rate_sql("post_offices_ct", "area", "10000000", "100") + " AS post_office_100k_km2",
    "post_office_100k_km2", 5)
REPORT_VEHICLES_SQL = _ranked_sql(
    "state, capital, pop_2016, cars_ct, moto_ct, "
    + _trunc_rate_sql("cars_ct + moto_ct", "pop_2016", "100000", "100") + " AS veh_1k_inh",
    "veh_1k_inh", 5)
REPORT_AGRICULTURE_SQL = _ranked_sql(
    "state, capital, CAST(trunc(area) AS BIGINT) AS area, agr_area, "
    + _trunc_rate_sql("agr_area", "area", "1000", "10") + " AS agr_area_pct",
    "agr_area_pct", 5)
REPORT_HOTEL_BEDS_SQL = _ranked_sql(
    "state, capital, pop_2016, hotels_ct, beds_ct, "
    + _trunc_rate_sql("beds_ct", "pop_2016", "100000", "100") + " AS beds_1k_inh",
    "beds_1k_inh", 5)
REPORT_FOREIGN_SHARE_SQL = _ranked_sql(
    "state, capital, pop_brazil, pop_foreign, "
    + _trunc_rate_sql("pop_foreign", "pop_brazil + pop_foreign", "10000", "100") + " AS foreign_pct",
    "foreign_pct", 5)
REPORT_CROP_VALUE_PER_HA_SQL = _ranked_sql(
    "state, capital, agr_prod, agr_area, "
    + _trunc_rate_sql("agr_prod", "agr_area * 100", "100", "100") + " AS crop_value_per_ha",
    "crop_value_per_ha", 5)
STATE_GDP_SHARE_SQL = f"""
WITH profile AS ({STATE_PROFILE_SQL})
SELECT state, gdp_2016, gdp_2016 / nullif((SELECT sum(gdp_2016) FROM profile), 0) * 100 AS gdp_share_pct
FROM profile
"""
STATE_PROFILE_PREVIEW_SQL = f"""
WITH profile AS ({STATE_PROFILE_SQL})
SELECT state, capital, pop_2016, gdp_2016, area, gdp_capita FROM profile ORDER BY state LIMIT 5
"""
STATE_PROFILE_ALL_POLICIES_SQL = f"""
WITH profile AS ({STATE_PROFILE_SQL}), policies AS (
  SELECT * FROM (VALUES ('none'), ('cache'), ('checkpoint'), ('lazy_checkpoint')) AS t(policy))
SELECT policy, {", ".join(STATE_PROFILE_POLICY_COLUMNS)} FROM policies, profile
"""

_REPORT_SQL = {
    "population": (REPORT_POPULATION_SQL, "pop_2016"),
    "area": (REPORT_AREA_SQL, "area"),
    "mcdonalds_density": (REPORT_MCDONALDS_DENSITY_SQL, "mcd_1m_inh"),
    "walmart_density": (REPORT_WALMART_DENSITY_SQL, "walmart_1m_inh"),
    "gdp_per_capita": (REPORT_GDP_PER_CAPITA_SQL, "gdp_capita"),
    "vehicles": (REPORT_VEHICLES_SQL, "veh_1k_inh"),
    "agriculture": (REPORT_AGRICULTURE_SQL, "agr_area_pct"),
    "post_offices_per_capita": (REPORT_POST_OFFICES_PER_CAPITA_SQL, "post_office_1m_inh"),
    "post_offices_per_area": (REPORT_POST_OFFICES_PER_AREA_SQL, "post_office_100k_km2"),
}
REGION_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, rank, state, capital, CAST({metric} AS DOUBLE) AS metric FROM ({sql})"
    for name, (sql, metric) in _REPORT_SQL.items())
REGION_REPORTS_ALL_POLICIES_SQL = f"""
WITH r AS ({REGION_REPORTS_SQL}),
p AS (SELECT * FROM (VALUES ('none'), ('cache'), ('checkpoint'), ('lazy_checkpoint')) AS t(policy))
SELECT policy, report, rank, state, capital, metric FROM p, r
"""
