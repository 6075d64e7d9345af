"""Ordered picks, per-key picks and rankings on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reportkit.operators.dedup import current_city_rows, first_receipts
from reportkit.operators.relational import count_by, leading_value, top_k, top_k_each, union_all


def test_capital_rule(spark):
    # Made-up cities of four made-up states.
    rows = [("AA", "Zeta", 1, 1), ("AA", "Alpha", 0, 2), ("AA", "Beta", None, 3),   # one flagged city
            ("BB", "Omega", 1, 4), ("BB", "Delta", 1, 5),                             # two flagged cities
            ("CC", "Kappa", None, 6), ("CC", "Iota", 0, 7),                           # NULL below 0
            ("DD", "Nu", None, 8), ("DD", "Mu", None, 9)]                             # only NULL flags
    df = spark.createDataFrame(rows, "state string, city string, is_capital int, city_code long")
    got = dict(df.groupBy("state").agg(leading_value("city", "is_capital", "city_code").alias("c")).collect())
    assert got == {"AA": "Zeta", "BB": "Delta", "CC": "Iota", "DD": "Mu"}


def test_current_row_rule(spark):
    t = dt.datetime
    # Made-up deliveries of three cities.
    rows = [(1, 2016, t(2026, 1, 1), "a.csv", 10), (1, 2016, t(2026, 2, 1), "b.csv", 11),  # later wins
            (1, 2015, t(2026, 3, 1), "c.csv", 12),                                       # stale year loses
            (2, 2016, t(2026, 1, 1), "z.csv", 20), (2, 2016, t(2026, 1, 1), "y.csv", 21),  # smaller file
            (3, 2016, t(2026, 1, 1), "a.csv", 30), (3, 2016, t(2026, 1, 1), "a.csv", 30)]  # exact repeat
    df = spark.createDataFrame(rows, "city_code long, reference_year int, delivered_at timestamp, "
                                     "source_file string, pop_gdp long")
    got = {r.city_code: r.pop_gdp for r in current_city_rows(df).collect()}
    assert got == {1: 11, 2: 21, 3: 30}


def test_first_receipt(spark):
    t = dt.datetime
    # Made-up receipts of two ratings.
    rows = [(7, 5, t(2026, 1, 2)), (7, 4, t(2026, 1, 1)), (8, 3, t(2026, 1, 1)), (8, 3, t(2026, 1, 1))]
    df = spark.createDataFrame(rows, "rating_id long, rating int, received_at timestamp")
    got = {r.rating_id: r.rating for r in first_receipts(df, ["rating"]).collect()}
    assert got == {7: 4, 8: 3}


def test_top_k_breaks_ties_by_state_and_puts_null_last(spark):
    rows = [("B", 2.0), ("A", 2.0), ("C", None), ("D", 3.0), ("E", 1.0)]
    df = spark.createDataFrame(rows, "state string, m double")
    got = [(r["rank"], r.state) for r in top_k(df, "m", 4).orderBy("rank").collect()]
    assert got == [(1, "D"), (2, "A"), (3, "B"), (4, "E")]
    assert top_k(df, "m", 10).count() == 5


def test_top_k_each_matches_separate_rankings(spark):
    rows = [(s, float(i % 4), float(-i)) for i, s in enumerate("ABCDEFGHIJ")]
    df = spark.createDataFrame(rows, "state string, x double, y double")
    both = top_k_each(df, {"x": (F.col("x"), 3), "y": (F.col("y"), 5)}, ["state"])
    for name, k in (("x", 3), ("y", 5)):
        want = [(r["rank"], r.state) for r in top_k(df.select("state", name), name, k).collect()]
        got = [(r["rank"], r.state) for r in both.filter(F.col("report") == name).collect()]
        assert sorted(got) == sorted(want)


def test_count_by_orders_nulls(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("a",)], "k string")
    assert [tuple(r) for r in count_by(df, "k").collect()] == [(None, 1), ("a", 2), ("b", 1)]
    assert [tuple(r) for r in count_by(df, "k", descending=True).collect()] == [("b", 1), ("a", 2), (None, 1)]


def test_union_all_keeps_duplicates(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert union_all(df, df, df).count() == 3


def test_fixed_width_first_receipts_equal_the_struct_pick(spark, data_root):
    import os

    from reportkit.operators.dedup import pick_per_key
    from reportkit.sources.tables import book_ratings

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.01")
    feed = book_ratings(spark, folder)
    cols = ["rating", "year", "rated_at"]
    fast = first_receipts(feed, cols)
    general = pick_per_key(feed, ["rating_id"], [F.col("received_at")], cols)
    assert "HashAggregate" in fast._jdf.queryExecution().executedPlan().toString()
    assert fast.exceptAll(general).count() == 0 and general.exceptAll(fast).count() == 0
