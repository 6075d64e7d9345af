"""Plan shapes that keep the jobs scalable, read from Spark's physical plans."""

from __future__ import annotations

import os
import re

import pytest

from reportkit.operators.relational import top_k_each
from reportkit.plans import catalogue, cities, ratings, regions
from reportkit.sources.tables import city_stats

# Jobs that only build a plan (no writes, no eager steps inside).
LAZY_JOBS = {
    regions: ["report_population", "report_area", "report_mcdonalds_density",
              "report_walmart_density", "report_gdp_per_capita", "report_post_offices_per_capita",
              "report_post_offices_per_area", "report_vehicles", "report_agriculture",
              "report_hotel_beds", "report_foreign_share", "report_crop_value_per_ha",
              "state_gdp_share", "state_profile_preview"],
    cities: ["state_capital", "city_gdp_parsed", "city_area_parsed",
             "store_counts_zero_filled", "capital_distance", "top_cities_per_state",
             "gdp_scale_anomalies", "city_null_profile", "duplicate_city_rows", "national_rollup",
             "state_sector_mix", "rural_urban_breakdown", "tourism_region_summary",
             "idhm_weighted_by_state", "banks_per_100k", "restatement_impact",
             "gdp_capita_quantiles_approx", "city_ingest_quality"],
    ratings: ["top_rated_count_by_lang", "top_rated_count_by_year", "top_rated_share_by_lang",
              "rating_distribution_by_lang", "title_average_rating", "top_titles_by_ratings",
              "reader_activity", "approx_distinct_reader_titles", "approx_title_counts",
              "ratings_by_year_lang_cube", "book_ratings_row_count", "late_ratings_report",
              "ratings_by_main_author", "five_star_ratings", "ratings_feed_health"],
    catalogue: ["main_author", "books_per_main_author", "author_book_counts", "coauthor_pairs",
                "catalogue_duplicate_isbns", "books_by_publication_year", "publisher_rating_summary",
                "language_code_summary", "catalogue_parse_quality"],
}
CASES = [(m, n) for m, names in LAZY_JOBS.items() for n in names]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_no_pair_joins_or_python_rows(spark, base, module, name):
    plan = _physical(getattr(module, name)(spark, base))
    for node in FORBIDDEN:
        assert node not in plan, node


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_every_shuffled_aggregation_is_partial_first(spark, base, module, name):
    nodes = [n for n in _physical(getattr(module, name)(spark, base)).splitlines() if " Sort [" not in n]
    for above, node, below in zip(nodes, nodes[1:], nodes[2:]):
        if "Exchange hashpartitioning" in node and "Aggregate(" in above:
            assert "Aggregate(" in below, (above, node, below)


def test_profile_reads_only_needed_columns(spark, base):
    plan = _physical(regions.region_profile(city_stats(spark, base)))
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "idhm" not in scan and "gva_main" not in scan and "pop_gdp" in scan
    assert plan.count("Exchange hashpartitioning") == 2


def test_rankings_limit_before_the_shuffle(spark, base):
    profile = regions.region_profile(city_stats(spark, base))
    for df in (cities.top_cities_per_state(spark, base),
               top_k_each(profile, regions.profile_metrics(), ["state", "capital"])):
        assert "WindowGroupLimit" in _physical(df)


def test_reports_read_one_stored_profile(spark, base):
    profile = regions.state_profile(spark, base)
    for report in (regions.population_ranking(profile), regions.post_offices_per_area(regions.post_office_rates(profile))):
        assert "FileScan" not in _physical(report)


def test_ratings_are_reduced_per_title_before_the_join(spark, base):
    plan = _physical(ratings.ratings_by_main_author(spark, base))
    join = plan.index("Join")
    # The ratings side of the join is an aggregate keyed by the title form.
    assert re.search(r"Aggregate\(keys=\[form", plan[join:])
