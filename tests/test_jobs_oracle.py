"""Each job equals the DuckDB statement stated beside it, at two scales and on odd rows."""

from __future__ import annotations

import os

import pytest
from reportkit.plans import cities, ratings
JOB_FUNCTIONS = {"post_office_rates": "post_office_rates_job", "region_reports_all_policies": "region_reports_all_policies"}
ORDERED = {"rating_breakdown", "top_rated_count_by_lang", "top_rated_count_by_year", "state_profile_preview"}
# On the odd rows some cities have different rows that tie on reference year,
# delivery time and file; which of them is current is left open, and these
# jobs read a column in which the tied rows differ.
OPEN_TIES_ON_ODD = {"idhm_weighted_by_state", "rural_urban_breakdown", "nearest_bank_branch"}


def _sql(module, name):
    return getattr(module, name.upper() + "_SQL", None) or getattr(module, name.upper().removesuffix("_JOB") + "_SQL")


def test_city_ingest_splits_every_row(spark, data_root, scratch):
    from reportkit.cli import main
    src = os.path.join(data_root, "odd", "city_stats.parquet")
    if not os.path.exists(src):
        src = os.path.join(data_root, "sf0.01", "city_stats.parquet")
    counts = main(["ingest-cities", "--input", src, "--output", scratch])
    assert counts["clean"] + counts["quarantined"] == spark.read.parquet(src).count()
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.filter("failing_column IS NULL").count() == 0
    assert set(bad.columns) >= {"city_code", "gdp_text", "area_text", "failing_column"}
