"""Delimited text sources and sinks.

Three ways to scan a delimited file, matching how the regional and catalogue
jobs receive their inputs:

* ``sep=";", null="null", infer=True`` -- the regional extract, types inferred
  with an extra pass over the data;
* the defaults -- a comma-separated file whose every column stays text;
* ``schema=...`` -- a declared schema, the one to use at scale because it skips
  the inference pass and cannot drift with the data.

Headers keep awkward names (``SHOP-COUNT``, ``AGE_60+``, `` VALUE_TOTAL ``) as
they are; rename them straight after the scan, because such names do not parse
inside SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# ISO 8601 with microseconds and the zone offset.
MICROSECOND_TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    null: str | None = None,
    infer: bool = False,
    schema: T.StructType | str | None = None,
    header: bool = True,
    timestamp_format: str | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Scan delimited text with a header.

    ``infer`` asks Spark to infer column types; ``schema`` declares them and
    wins over ``infer``. Without either, every column is a string. ``null`` is
    the token read as NULL (an empty field is NULL in any case). ``quoted``
    reads text that ``write_delimited`` wrote so: fields may hold separators,
    doubled quotes and line breaks, and a file is then read by one task.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if quoted:
        reader = reader.option("escape", '"').option("multiLine", True).option("lineSep", "\n")
    if timestamp_format is not None:
        reader = reader.option("timestampFormat", timestamp_format)
    if null is not None:
        reader = reader.option("nullValue", null)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    null: str | None = None,
    header: bool = True,
    mode: str = "errorifexists",
    timestamp_format: str = MICROSECOND_TIMESTAMPS,
    quoted: bool = False,
) -> None:
    """Write ``df`` as delimited text with a header, one file per partition.

    Text is written exactly (no white space is trimmed) and timestamps keep
    their microseconds, so a scan with the same options reads the rows back. ``quoted`` puts quotes
    around every field, for text that holds separators, quotes or line breaks.
    """
    writer = (df.write.mode(mode).option("header", header).option("sep", sep)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", timestamp_format))
    if quoted:
        writer = writer.option("quoteAll", True).option("escape", '"')
    if null is not None:
        writer = writer.option("nullValue", null)
    writer.csv(path)
