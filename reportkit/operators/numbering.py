"""Whole numbers from 0 for the rows of a table, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.operators.reuse import stored


def numbered(rows: DataFrame, name: str = "index") -> DataFrame:
    """A stored copy of ``rows`` with ``name``, which counts them from 0 in any order."""
    # Spark's own numbers hold the task in their upper bits and the row within it in the lower 33.
    kept = stored(rows.withColumn(name, F.monotonically_increasing_id()), "numbered")
    part, within = F.shiftright(name, 33), F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    starts, total = [], 0
    for number, size in sorted(kept.groupBy(part.alias("_part")).count().collect()):  # one row a task
        starts.append((number, total))
        total += size
    begin = kept.sparkSession.createDataFrame(starts, "_part long, _begin long")
    return kept.withColumn("_part", part).join(F.broadcast(begin), "_part").withColumn(
        name, F.col("_begin") + within).drop("_part", "_begin")
