"""Structured Streaming jobs over city deliveries.

Delivery files land in ``delivered_at`` order. Each micro-batch is merged into
a current table with one row per ``city_code`` (highest reference year, then
latest delivery, then smallest file name), rewriting only the table partitions
the batch touches. The merge is order-free and idempotent -- merging the same
rows again picks the same rows -- so replays, restarts and any split into
batches give the same table.

``ProfileRefresh`` also keeps the state profile as a table and recomputes
only the states a batch touched: the states of its rows and the states those
cities had before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportkit.operators.dedup import current_city_rows
from reportkit.operators.reuse import Reuse, materialize
from reportkit.plans.regions import aggregate_states, clean_cities
from reportkit.sources.tables import CITY_STATS_SCHEMA
from reportkit.streaming.ratings_feed import read_feed, run_until_caught_up
from reportkit.streaming.storage import PartitionedVersionedTable, VersionedTable


def current_city_table(spark: SparkSession, path: str, partitions: int = 256) -> PartitionedVersionedTable:
    """The persistent current-city table at ``path``, keyed by ``city_code``.

    Rows are spread over hash partitions of ``city_code``, evenly whatever the states'
    sizes, and a batch rewrites only the partitions of its cities.
    """
    return PartitionedVersionedTable(spark, path, CITY_STATS_SCHEMA, "city_code",
                                     current_city_rows, partitions)


def merge_deliveries(spark: SparkSession, path: str, deliveries: DataFrame,
                     version: int | None = None) -> DataFrame:
    """Upsert ``deliveries`` into the current table at ``path``, by default as its next version."""
    return current_city_table(spark, path).merge(deliveries, version)


def upsert_city_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Merge every delivery file into ``root/current`` as it arrives; return the current table."""
    table = current_city_table(spark, f"{root}/current")

    def process(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    query = (read_feed(spark, landing, CITY_STATS_SCHEMA, files_per_batch).writeStream
             .foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return table.read()


def _profile_schema(spark: SparkSession):
    return aggregate_states(clean_cities(spark.createDataFrame([], CITY_STATS_SCHEMA))).schema


class ProfileRefresh:
    """The current cities and the state profile as tables, refreshed per delivery batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.cities = current_city_table(spark, f"{root}/current")
        self.profile = VersionedTable(spark, f"{root}/profile", _profile_schema(spark), lambda df: df)

    def refresh(self, deliveries: DataFrame, version: int) -> None:
        with materialize(deliveries.select(*CITY_STATS_SCHEMA.fieldNames()), Reuse.CACHE) as batch:
            before = self.cities.read_before(version)
            moved_from = before.join(batch.select("city_code"), "city_code", "left_semi").select("state")
            touched = batch.select("state").union(moved_from).distinct()
            with materialize(touched, Reuse.CACHE) as states:
                current = self.cities.merge(batch, version)
                fresh = aggregate_states(clean_cities(current.join(states, "state", "left_semi")))
                kept = self.profile.read(self.profile.latest_version(before=version)).join(
                    states, "state", "left_anti")
                self.profile.replace(kept.unionByName(fresh), version)

    def read(self) -> DataFrame:
        return self.profile.read()


def refresh_profile_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Refresh the stored profile from every delivery file as it arrives; return the profile."""
    refresher = ProfileRefresh(spark, root)
    query = (read_feed(spark, landing, CITY_STATS_SCHEMA, files_per_batch).writeStream
             .foreachBatch(refresher.refresh).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return refresher.read()

