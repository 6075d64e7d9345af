"""Declared schemas and readers for the three raw inputs.

The readers never infer a schema: each table is read with the schema below, so
a missing or retyped column fails at analysis time instead of silently changing
an answer, and Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Municipal statistics extract: one row per delivered city record.
CITY_STATS_SCHEMA = _schema([
    ("city_code", _L), ("city", _S), ("state", _S), ("is_capital", _I),
    ("pop_resident", _I), ("pop_national", _I), ("pop_foreign", _I),
    ("households", _I), ("households_urban", _I), ("households_rural", _I),
    ("planted_ha", _L), ("crop_value", _L),
    ("idhm", _D), ("idhm_income", _D), ("idhm_longevity", _D), ("idhm_education", _D),
    ("longitude", _D), ("latitude", _D), ("altitude", _D),
    ("area_text", _S), ("tourism_region", _S), ("tourism_category", _S), ("rural_urban", _S),
    ("gva_agro", _D), ("gva_industry", _D), ("gva_services", _D), ("gva_public", _D),
    ("gva_total", _D), ("taxes", _D),
    ("gdp_text", _S), ("pop_gdp", _L), ("gdp_capita", _D), ("gva_main", _S),
    ("municipal_expense", _L), ("companies_total", _I), ("hotels", _I), ("beds", _I),
    ("bank_private", _I), ("bank_public", _I), ("cars", _I), ("motorcycles", _I),
    ("uber", _I), ("mcdonalds", _I), ("walmart", _I), ("post_offices", _I),
    ("reference_year", _I), ("delivered_at", _TS), ("source_file", _S),
])

# Ratings feed: one row per delivered rating event.
BOOK_RATINGS_SCHEMA = _schema([
    ("rating_id", _L), ("name", _S), ("title", _S), ("rating", _I), ("year", _I),
    ("lang", _S), ("rated_at", _TS), ("received_at", _TS),
])

# Book catalogue export: everything but the id is text.
BOOK_CATALOGUE_SCHEMA = _schema([
    ("book_id", _L), ("title", _S), ("authors", _S), ("average_rating", _S),
    ("isbn", _S), ("isbn13", _S), ("language_code", _S), ("num_pages", _S),
    ("ratings_count", _S), ("text_reviews_count", _S), ("publication_date", _S),
    ("publisher", _S),
])

SCHEMAS = {
    "city_stats": CITY_STATS_SCHEMA,
    "book_ratings": BOOK_RATINGS_SCHEMA,
    "book_catalogue": BOOK_CATALOGUE_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the raw inputs from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def city_stats(spark: SparkSession, base: str) -> DataFrame:
    """The city deliveries in ``base``."""
    return read_table(spark, base, "city_stats")


def book_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The ratings feed in ``base``."""
    return read_table(spark, base, "book_ratings")


def book_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """The book catalogue export in ``base``."""
    return read_table(spark, base, "book_catalogue")
