"""Streaming laws: restarts, replayed files and batches, and any batch split give the batch answer."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oracle import duckdb_rows
from reportkit.operators.dedup import current_city_rows
from reportkit.plans import ratings, regions
from reportkit.sources.tables import BOOK_RATINGS_SCHEMA, book_ratings, city_stats
from reportkit.streaming import city_feed, ratings_feed, sessions
from reportkit.streaming.storage import BatchPartitionedTable, PartitionedVersionedTable


def _stage(df: DataFrame, order_col: str, files: int, folder: str) -> list[str]:
    """Write ``df`` as ``files`` Parquet files of increasing ``order_col`` into a holding folder."""
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _deliver(parts: list[str], landing: str, start: int = 0) -> None:
    """Move staged files into the landing folder, oldest first, with increasing times."""
    os.makedirs(landing, exist_ok=True)
    now = time.time() + start
    for i, part in enumerate(parts):
        target = os.path.join(landing, f"part-{start + i:05d}.parquet")
        shutil.copyfile(part, target)
        os.utime(target, (now + i, now + i))


def _rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_ingest_survives_restart_and_ignores_a_replayed_file(spark, base, scratch):
    parts = _stage(book_ratings(spark, base), "received_at", 4, f"{scratch}/staged")
    landing, root = f"{scratch}/landing", f"{scratch}/ingest"
    _deliver(parts[:2], landing)
    ratings_feed.ingest_ratings(spark, landing, root)
    _deliver(parts[2:], landing, start=2)
    table = ratings_feed.ingest_ratings(spark, landing, root)
    _, want = duckdb_rows(base, """
        SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS rn
        FROM book_ratings WHERE name IS NOT NULL AND title IS NOT NULL AND lang IS NOT NULL
          AND rating BETWEEN 3 AND 6 AND year IS NOT NULL) WHERE rn = 1""")
    assert table.count() == len(want) == table.select("rating_id").distinct().count()
    _deliver(parts[:1], landing, start=10)  # the first file delivered again under a new name
    again = ratings_feed.ingest_ratings(spark, landing, root)
    assert _rows(again) == _rows(table)


def test_running_counts_equal_the_batch_counts(spark, base, scratch):
    parts = _stage(book_ratings(spark, base), "received_at", 5, f"{scratch}/staged")
    landing, root = f"{scratch}/landing", f"{scratch}/counts"
    _deliver(parts[:3], landing)
    ratings_feed.running_five_star_counts(spark, landing, root)
    _deliver(parts[3:], landing, start=3)
    got = ratings_feed.running_five_star_counts(spark, landing, root)
    assert _rows(got) == _rows(ratings.top_rated_count_by_lang(spark, base))


def test_hourly_windows_equal_batch_windows(spark, base, scratch):
    parts = _stage(book_ratings(spark, base), "received_at", 3, f"{scratch}/staged")
    _deliver(parts, f"{scratch}/landing")
    got = ratings_feed.hourly_windows(spark, f"{scratch}/landing", f"{scratch}/windows")
    firsts = ratings.first_receipts(book_ratings(spark, base), ["rated_at", "rating"])
    want = (firsts.groupBy(F.window("rated_at", "1 hour").alias("w"))
            .agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"),
                 F.count_if(F.col("rating") == 5).alias("five_star"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "ratings", "avg_rating", "five_star"))
    key = lambda r: r[0]
    g, w = sorted(map(tuple, got.collect()), key=key), sorted(map(tuple, want.collect()), key=key)
    assert [x[:3] + x[4:] for x in g] == [x[:3] + x[4:] for x in w]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(g, w))


def test_watermark_windows_never_exceed_the_full_counts(spark, base, scratch):
    parts = _stage(book_ratings(spark, base), "received_at", 3, f"{scratch}/staged")
    _deliver(parts, f"{scratch}/landing")
    got = ratings_feed.watermarked_hourly_counts(spark, f"{scratch}/landing", f"{scratch}/wm")
    full = {r.window_start: r.ratings for r in
            ratings_feed.hourly_windows(spark, f"{scratch}/landing", f"{scratch}/all").collect()}
    rows = got.collect()
    assert rows and all(r.ratings <= full[r.window_start] for r in rows)


def test_watermark_drops_a_row_of_a_closed_window(spark, scratch):
    import datetime as dt

    # Ratings made up for this test: (id, hour rated, hour received); the fourth comes twelve hours late.
    feed = [(1, 0, 0), (2, 10, 10), (3, 11, 11), (4, 0, 12), (5, 20, 20)]
    for at, (rating_id, rated, received) in enumerate(feed):
        row = (rating_id, "n", "t", 5, 2020, "en", dt.datetime(2026, 1, 1, rated, 30), dt.datetime(2026, 1, 1, received, 31))
        _deliver(_stage(spark.createDataFrame([row], BOOK_RATINGS_SCHEMA), "received_at", 1, f"{scratch}/{at}"),
                 f"{scratch}/landing", start=at)
    got = ratings_feed.watermarked_hourly_counts(spark, f"{scratch}/landing", f"{scratch}/wm")
    assert sorted((r.window_start.hour, r.ratings) for r in got.collect()) == [(0, 1), (10, 1), (11, 1)]


def test_replayed_batch_does_not_double(spark, scratch):
    table = BatchPartitionedTable(spark, f"{scratch}/t", BOOK_RATINGS_SCHEMA)
    batch = spark.createDataFrame([(1, "n", "t", 5, 2020, "en", None, None)], BOOK_RATINGS_SCHEMA)
    table.write(batch, 0)
    table.write(batch, 0)
    assert table.read().count() == 1


@pytest.mark.parametrize("files", [1, 4])
def test_upsert_equals_current_rows_for_any_split(spark, base, scratch, files):
    parts = _stage(city_stats(spark, base), "delivered_at", files, f"{scratch}/staged")
    _deliver(parts, f"{scratch}/landing")
    got = city_feed.upsert_city_stream(spark, f"{scratch}/landing", f"{scratch}/up")
    want = current_city_rows(city_stats(spark, base))
    assert _rows(got) == _rows(want.select(*got.columns))
    _deliver(parts[:1], f"{scratch}/landing", start=10)  # a delivery merged twice
    again = city_feed.upsert_city_stream(spark, f"{scratch}/landing", f"{scratch}/up")
    assert _rows(again) == _rows(got)


def test_profile_refresh_equals_full_profile(spark, base, scratch):
    parts = _stage(city_stats(spark, base), "delivered_at", 4, f"{scratch}/staged")
    landing, root = f"{scratch}/landing", f"{scratch}/profile"
    _deliver(parts[:2], landing)
    city_feed.refresh_profile_stream(spark, landing, root)
    _deliver(parts[2:], landing, start=2)
    got = city_feed.refresh_profile_stream(spark, landing, root)
    assert _rows(got) == _rows(regions.region_profile(city_stats(spark, base)).select(*got.columns))


def test_running_totals_emit_updates_including_null_keys(spark, scratch):
    from pyspark.sql import types as T

    from reportkit.streaming.storage import RunningTotals

    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("count", T.LongType())])
    totals = RunningTotals(spark, f"{scratch}/rt", ["lang"], schema)
    totals.add(spark.createDataFrame([("en", 2), (None, 1)], schema), 0)
    updated = totals.add(spark.createDataFrame([(None, 4)], schema), 1)
    assert [tuple(r) for r in updated.collect()] == [(None, 5)]
    totals.add(spark.createDataFrame([(None, 4)], schema), 1)  # the same batch replayed
    assert sorted(map(tuple, totals.totals().collect()), key=repr) == [("en", 2), (None, 5)]


def test_merge_rewrites_only_touched_partitions(spark, scratch):
    import datetime as dt

    from reportkit.sources.tables import CITY_STATS_SCHEMA

    def city(code, state, when, pop):
        row = {f.name: None for f in CITY_STATS_SCHEMA.fields}
        row.update(city_code=code, city=f"c{code}", state=state, reference_year=2016,
                   delivered_at=dt.datetime(2026, 1, when), source_file=f"{state}.csv", pop_gdp=pop)
        return tuple(row[f.name] for f in CITY_STATS_SCHEMA.fields)

    table = city_feed.current_city_table(spark, f"{scratch}/current", partitions=64)
    first = [city(i, s, 1, 100 + i) for i, s in enumerate(["AA", "BB", "CC", "DD", "EE"] * 4)]
    table.merge(spark.createDataFrame(first, CITY_STATS_SCHEMA), 0)
    before = table._manifest()
    table.merge(spark.createDataFrame([city(0, "AA", 2, 999)], CITY_STATS_SCHEMA), 1)
    after = table._manifest()
    changed = {p for p in after if after[p] != before.get(p)}
    part = spark.createDataFrame([(0,)], "city_code long").select(table._part()).first()[0]
    assert changed == {part}
    table.merge(spark.createDataFrame([city(1, "CC", 3, 5)], CITY_STATS_SCHEMA), 2)  # city 1 changes its state
    rows = {r.city_code: (r.state, r.pop_gdp) for r in table.read().collect()}
    assert len(rows) == 20 and rows[0] == ("AA", 999) and rows[1] == ("CC", 5)


def test_merged_deliveries_all_survive_and_replays_change_nothing(spark, sf001, scratch):
    rows = city_stats(spark, sf001)
    first, second = (rows.filter(F.col("city_code") % 2 == k) for k in (0, 1))
    city_feed.merge_deliveries(spark, f"{scratch}/cities", first)
    both = city_feed.merge_deliveries(spark, f"{scratch}/cities", second)
    codes = rows.select("city_code").distinct().count()
    assert both.count() == codes
    assert city_feed.merge_deliveries(spark, f"{scratch}/cities", second, version=1).count() == codes


def test_sessions_merge_over_batches_and_restarts(spark, scratch):
    # Made-up ratings, delivered out of order: minutes of the day, and the time at which the row is received.
    minutes = [0, 60, 30, 1430, 1460, 200, 231, 90, 90]
    rows = [(k, "Ann Lee", f"T{k % 4}", 3 + k % 3, 2020, "en", m, k) for k, m in enumerate(minutes)]
    rows += [(50, "Bo Chen", "T1", 5, 2020, "en", 10, 4), (0, "Ann Lee", "T9", 3, 2020, "en", 700, 8)]
    at = [F.timestamp_seconds(F.col(c) * 60).alias(c) for c in ("rated_at", "received_at")]
    frame = spark.createDataFrame(rows, "rating_id long, name string, title string, rating int, year int, lang string, "
                                        "rated_at long, received_at long")
    parts = _stage(frame.select("rating_id", "name", "title", "rating", "year", "lang", *at), "received_at", 4, f"{scratch}/staged")
    landing, root = f"{scratch}/landing", f"{scratch}/sessions"
    _deliver(parts[:2], landing)
    sessions.reader_sessions(spark, landing, root, partitions=2)
    _deliver(parts[2:], landing, start=2)
    found = sessions.reader_sessions(spark, landing, root, partitions=2).select(
        "name", F.unix_seconds("started_at") / 60, F.unix_seconds("ended_at") / 60, "ratings", "titles", "avg_rating")
    assert _rows(found) == [("Ann Lee", 0.0, 90.0, 5, 4, 4.2), ("Ann Lee", 1430.0, 1460.0, 2, 2, 3.5),
                            ("Ann Lee", 200.0, 200.0, 1, 1, 5.0), ("Ann Lee", 231.0, 231.0, 1, 1, 3.0), ("Bo Chen", 10.0, 10.0, 1, 1, 5.0)]


def test_several_tasks_write_a_large_partition(spark, scratch):
    table = PartitionedVersionedTable(spark, f"{scratch}/t", T.StructType([T.StructField("k", T.LongType())]), "k",
                                      lambda df: df, partitions=1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if every share were large
    try:
        kept = table.merge(spark.range(5000).withColumnRenamed("id", "k"))
        assert len(kept.inputFiles()) > 1
        assert kept.distinct().count() == kept.count() == 5000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
