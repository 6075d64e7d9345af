"""Readers' sittings, kept up to date while the ratings feed streams in.

A sitting is a run of one reader's ratings without a pause of more than ``PAUSE``. Two sittings
of which one was stored and one has just arrived merge by the same rule as two ratings do. The
order of arrival therefore doesn't matter, and a late rating can join two sittings into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions.parsing import utc_day
from reportkit.streaming.ratings_feed import FirstReceipts, read_feed, run_until_caught_up
from reportkit.streaming.storage import PartitionedVersionedTable

PAUSE = "30 minutes"
SITTING_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()), T.StructField("ratings", T.LongType()),
    T.StructField("rated", T.LongType()), T.StructField("rating_sum", T.LongType()),
    T.StructField("titles", T.ArrayType(T.StringType())),
])


def sittings_of(ratings: DataFrame) -> DataFrame:
    """Each rating as a sitting of its own."""
    return ratings.select("name", F.col("rated_at").alias("started_at"), F.col("rated_at").alias("ended_at"),
                          F.lit(1).cast("long").alias("ratings"), F.col("rating").isNotNull().cast("long").alias("rated"),
                          F.coalesce("rating", F.lit(0)).cast("long").alias("rating_sum"), F.array("title").alias("titles"))


def _merged(sittings: DataFrame, keys: list[str]) -> DataFrame:
    by_time = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("started_at") > before + F.expr(f"INTERVAL {PAUSE}"), F.lit(True)).cast("int")
    numbers = F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return sittings.withColumn("begins", begins).withColumn("number", numbers).groupBy(*keys, "number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("ratings", "rated", "rating_sum")],
        F.array_distinct(F.flatten(F.collect_list("titles"))).alias("titles")).drop("number")


def merge_sittings(sittings: DataFrame) -> DataFrame:
    """Join the sittings of each reader that aren't a pause apart.

    Days are merged first, so that of a very busy reader only a few rows a day meet in one task.
    """
    by_day = _merged(sittings.withColumn("day", utc_day("started_at")), ["name", "day"])
    return _merged(by_day.drop("day"), ["name"]).select(*SITTING_SCHEMA.fieldNames())


def reader_sessions(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1,
                    partitions: int = 16) -> DataFrame:
    """Merge the ratings of every landing file into ``root/sittings`` as it arrives; return the sessions.

    Each rating counts once, from its earliest receipt, however late it comes. Restartable: the stream
    checkpoint lives in ``root/_checkpoint``, and a batch that is replayed replaces its own version.
    """
    receipts = FirstReceipts(spark, f"{root}/receipts")
    table = PartitionedVersionedTable(spark, f"{root}/sittings", SITTING_SCHEMA, "name", merge_sittings, partitions)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.merge(sittings_of(receipts.add(batch, batch_id)), batch_id)

    run_until_caught_up(read_feed(spark, landing, files_per_batch=files_per_batch).writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    return table.read().select("name", "started_at", "ended_at", "ratings", F.size("titles").cast("long").alias("titles"),
                               (F.col("rating_sum") / F.col("rated")).alias("avg_rating"))
