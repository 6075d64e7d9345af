"""Pick one row per key by an ordering, as a single aggregation.

Picking "the newest delivery of each city" or "the first receipt of each
rating" is written as ``groupBy(key).agg(min(struct(order..., row...)))``
rather than a window: the aggregate runs map-side first (partial aggregation),
so a key that holds a large share of all rows is reduced inside each map task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.sources.tables import CITY_STATS_SCHEMA

_ROW = "__row"
_ORDER = "__order"


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are smallest.

    ``columns`` are carried from the chosen row (default: all others); the key
    columns come first. The aggregate is the minimum of one struct holding the
    ordering values followed by the carried columns, so a single buffer is
    kept per key and rows that tie on ``order`` are resolved by the carried
    values themselves: the same input always gives the same rows.
    """
    keep = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias(_ORDER)
    chosen = F.min(F.struct(ordering, *keep)).alias(_ROW)
    return df.groupBy(*keys).agg(chosen).select(*keys, f"{_ROW}.*").drop(_ORDER)


def current_city_order() -> list[Column]:
    """Order in which a city's current row comes first: highest reference year, latest delivery, file name."""
    return [-F.col("reference_year").cast("long"), -F.unix_micros("delivered_at"), F.col("source_file")]


def current_city_rows(cities: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current row of each ``city_code``.

    Highest ``reference_year`` first, then the latest ``delivered_at``, then the
    smallest ``source_file``: an older reference year never replaces a newer
    one, even when delivered later. Exact repeats collapse to one row.
    """
    return pick_per_key(cities, ["city_code"], current_city_order(), columns)


def first_city_rows(cities: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The first delivery of each ``city_code``: the earliest ``delivered_at``."""
    return pick_per_key(cities, ["city_code"], [F.unix_micros("delivered_at")], columns)


_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType)


def first_receipts(ratings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each ``rating_id`` once, from its earliest ``received_at`` row.

    Pass only the ``columns`` a consumer needs: they are all that is shuffled.
    Rows that share ``rating_id`` and ``received_at`` are copies, so when every
    carried column is fixed-width each one is taken with its own
    ``min_by(column, received_at)``: the buffers stay fixed-width and Spark
    keeps a hash aggregation instead of sorting every map partition.
    """
    keep = [c for c in (columns if columns is not None else ratings.columns) if c != "rating_id"]
    types = {f.name: f.dataType for f in ratings.schema.fields}
    if keep and all(isinstance(types[c], _FIXED_WIDTH) for c in keep):
        picks = [F.min_by(c, "received_at").alias(c) if c != "received_at" else F.min(c).alias(c) for c in keep]
        return ratings.groupBy("rating_id").agg(*picks)
    return pick_per_key(ratings, ["rating_id"], [F.col("received_at")], keep)


def distinct_books(catalogue: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each ``book_id`` once; records sharing a ``book_id`` are identical copies."""
    keep = ["book_id"] + [c for c in (columns or catalogue.columns) if c != "book_id"]
    return catalogue.select(*keep).dropDuplicates(["book_id"])


# DuckDB statement of the current city rows; rows that tie in the order above go by all their columns.
CURRENT_CITIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city_code
    ORDER BY reference_year DESC, delivered_at DESC, source_file ASC,
      {", ".join(f"{c} ASC NULLS FIRST" for c in CITY_STATS_SCHEMA.fieldNames())}) AS rn
  FROM city_stats) WHERE rn = 1
"""
