"""Structured Streaming jobs over the ratings feed.

The feed arrives as Parquet files in ``received_at`` order. Each job reads the
landing folder as a stream with the declared schema and processes it in
micro-batches with ``foreachBatch``:

* within a batch, each ``rating_id`` keeps its earliest ``received_at`` row;
* ids already stored by earlier batches are found with a semi join of the
  stored ids against the batch's ids and dropped, so each rating counts once
  across the whole stream;
* every output of batch ``N`` is written as a new attempt under
  ``batch_id=N`` and committed in a log, so a batch replayed after a stop
  supersedes its own earlier output and the stream checkpoint makes the whole
  job exactly-once.

``watermarked_hourly_counts`` is the one job that uses Spark's own streaming
state instead: a watermark on ``rated_at`` finalises hourly windows and drops
rows that arrive after their window was closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reportkit.operators.dedup import first_receipts
from reportkit.operators.reuse import Reuse, materialize
from reportkit.sources.tables import BOOK_RATINGS_SCHEMA
from reportkit.streaming.storage import BatchPartitionedTable, RunningTotals


def read_feed(spark: SparkSession, landing: str, schema: T.StructType = BOOK_RATINGS_SCHEMA,
              files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream with a declared schema, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def valid_rating() -> Column:
    """A row is valid with an id, reader, title and language, a rating of 3 to 6 and a year."""
    cond = (F.col("rating_id").isNotNull() & F.col("name").isNotNull() & F.col("title").isNotNull()
            & F.col("lang").isNotNull() & F.col("rating").between(3, 6) & F.col("year").isNotNull())
    return F.coalesce(cond, F.lit(False))


class FirstReceipts:
    """Each ``rating_id`` once across a stream: its earliest row, stored per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchPartitionedTable(spark, path, BOOK_RATINGS_SCHEMA)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's first receipts of ids not seen before; return what was stored.

        The stored ids are semi-joined with the batch's ids first: that side is
        batch-sized, so adaptive execution can broadcast it and the stored ids
        are only scanned, never shuffled. The anti join that follows is
        between two batch-sized sides.
        """
        with materialize(first_receipts(batch), Reuse.CACHE) as earliest:
            stored = self.table.read(before=batch_id).select("rating_id")
            seen = stored.join(earliest.select("rating_id"), "rating_id", "left_semi")
            return self.table.write(earliest.join(seen, "rating_id", "left_anti"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def _start(stream: DataFrame, process, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingest_ratings(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Append valid first receipts to ``root/table``; invalid rows go to ``root/quarantine``.

    Restartable: the stream checkpoint lives in ``root/_checkpoint``. Returns
    the ratings table.
    """
    receipts = FirstReceipts(spark, f"{root}/table")
    quarantine = BatchPartitionedTable(spark, f"{root}/quarantine", BOOK_RATINGS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        with materialize(batch.withColumn("_valid", valid_rating()), Reuse.CACHE) as rows:
            quarantine.write(rows.filter(~F.col("_valid")), batch_id)
            receipts.add(rows.filter(F.col("_valid")).drop("_valid"), batch_id)

    run_until_caught_up(_start(read_feed(spark, landing, files_per_batch=files_per_batch),
                               process, f"{root}/_checkpoint"))
    return receipts.read()


LANG_COUNT_SCHEMA = T.StructType([T.StructField("lang", T.StringType()), T.StructField("count", T.LongType())])


def running_five_star_counts(spark: SparkSession, landing: str, root: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Five-star counts per language, updated after every micro-batch.

    Each batch stores the count changes of its newly seen ratings and emits
    the updated totals of the languages it touched. Returns the totals after
    the whole stream.
    """
    receipts = FirstReceipts(spark, f"{root}/receipts")
    counts = RunningTotals(spark, f"{root}/counts", ["lang"], LANG_COUNT_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = receipts.add(batch, batch_id)
        counts.add(new.filter(F.col("rating") == 5).groupBy("lang").count(), batch_id)

    run_until_caught_up(_start(read_feed(spark, landing, files_per_batch=files_per_batch),
                               process, f"{root}/_checkpoint"))
    return counts.totals()


WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("ratings", T.LongType()), T.StructField("rated", T.LongType()),
    T.StructField("rating_sum", T.LongType()), T.StructField("five_star", T.LongType()),
])


def _hourly(rows: DataFrame) -> DataFrame:
    w = F.window("rated_at", "1 hour")
    return rows.groupBy(w.alias("w")).agg(
        F.count("*").alias("ratings"), F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"), F.count_if(F.col("rating") == 5).alias("five_star"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "ratings", "rated", "rating_sum", "five_star")


def hourly_windows(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Ratings per UTC hour of ``rated_at``, updated per micro-batch, late rows included.

    Each batch stores the window changes of its newly seen ratings and emits
    the updated windows it touched, so a rating arriving days late still lands
    in its own hour. Returns the windows after the whole stream.
    """
    receipts = FirstReceipts(spark, f"{root}/receipts")
    windows = RunningTotals(spark, f"{root}/windows", ["window_start", "window_end"], WINDOW_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        windows.add(_hourly(receipts.add(batch, batch_id)), batch_id)

    run_until_caught_up(_start(read_feed(spark, landing, files_per_batch=files_per_batch),
                               process, f"{root}/_checkpoint"))
    return windows.totals().select(
        "window_start", "window_end", "ratings",
        (F.col("rating_sum") / F.col("rated")).alias("avg_rating"), "five_star")


def watermarked_hourly_counts(spark: SparkSession, landing: str, root: str, delay: str = "2 hours",
                              files_per_batch: int = 1) -> DataFrame:
    """Hourly windows finalised by a watermark ``delay`` behind the newest ``rated_at``.

    Repeats of a rating within the watermark are dropped; rows whose window has
    already been closed are dropped. Finalised windows are appended to
    ``root/windows``, which is returned.
    """
    stream = read_feed(spark, landing, files_per_batch=files_per_batch)
    windows = (stream.withWatermark("rated_at", delay)
               .dropDuplicatesWithinWatermark(["rating_id"])
               .groupBy(F.window("rated_at", "1 hour").alias("w"))
               .agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"),
                    F.count_if(F.col("rating") == 5).alias("five_star"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "ratings", "avg_rating", "five_star"))
    query = (windows.writeStream.format("parquet").outputMode("append")
             .option("path", f"{root}/windows").option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(f"{root}/windows")
