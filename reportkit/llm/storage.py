"""Input tables, and what operators share to deal out and recognise their rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which follows the size of the input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_key() -> tuple[Column, Column]:
    """Hashes of text and id that tell rows apart and are never null."""
    return F.col("text_hash").alias("_text"), F.xxhash64("doc_id").alias("_id")


def with_row_key(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whole, as ``row``, beside their key; so no column of theirs can clash with it."""
    text, doc_id = F.xxhash64("text").alias("_text"), F.xxhash64("doc_id").alias("_id")
    return docs.select(F.struct("*").alias("row"), text, doc_id)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Deal batches out in smaller ones, so that a task holds what it makes of ``rows`` texts at once.

    Memory that Arrow has freed but keeps is given back after each batch; workers live on between tasks.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        pa.default_memory_pool().release_unused()
