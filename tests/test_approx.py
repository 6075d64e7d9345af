"""Approximate answers against exact counts computed here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reportkit.operators.dedup import current_city_rows
from reportkit.plans import cities, ratings
from reportkit.sources.tables import book_ratings, city_stats


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_distinct_pairs_within_three_percent(spark, base):
    exact = {r.lang: r.n for r in book_ratings(spark, base).groupBy("lang")
             .agg(F.count_distinct("name", "title").alias("n")).collect()}
    got = {r.lang: (r.rows, r.pairs_approx) for r in ratings.approx_distinct_reader_titles(spark, base).collect()}
    rows = dict(book_ratings(spark, base).groupBy("lang").count().collect())
    assert set(got) == set(rows)
    for lang, (n_rows, approx) in got.items():
        assert n_rows == rows[lang]
        assert abs(approx - exact.get(lang, 0)) <= 0.03 * exact.get(lang, 0)


def test_heavy_hitters_bounds(spark, base):
    feed = book_ratings(spark, base)
    total = feed.count()
    exact = dict(feed.groupBy("title").count().collect())
    got = dict(ratings.approx_title_counts(spark, base).collect())
    for title, n in exact.items():
        if n >= 0.01 * total:
            assert title in got
        if n < 0.009 * total:
            assert title not in got
    for title, approx in got.items():
        assert abs(approx - exact[title]) <= 0.001 * total


def test_quantiles_within_rank_error(spark, base):
    current = current_city_rows(city_stats(spark, base).select(
        "city_code", "state", "gdp_capita", "reference_year", "delivered_at", "source_file"),
        ["state", "gdp_capita"]).filter(F.col("gdp_capita").isNotNull())
    values = {}
    for r in current.collect():
        values.setdefault(r.state, []).append(r.gdp_capita)
    got = cities.gdp_capita_quantiles_approx(spark, base).collect()
    assert {r.state for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.state])
        n = len(xs)
        assert r.cities == n
        slack = max(1.0, 0.01 * n)
        for q, v in ((0.5, r.median_gdp_capita), (0.9, r.p90_gdp_capita)):
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo - slack <= q * n <= hi + slack
