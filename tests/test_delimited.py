"""Delimited scans: awkward headers, the null token, empty fields and formatted numbers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from reportkit.functions.parsing import parse_grouped_number
from reportkit.sources.delimited import MICROSECOND_TIMESTAMPS, read_delimited, write_delimited

# Made up for these tests: a header with spaces and signs, the null token, an empty field, a grouped number.
LINES = "plot no;+/-;noted on; size \n7;null;x;3,200.5\n8;-4;;12.25\n"


def _scan(spark, scratch, **options):
    path = f"{scratch}/plots.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(LINES)
    return read_delimited(spark, path, sep=";", **options)


def test_inferred_scan_keeps_names_and_nulls(spark, scratch):
    df = _scan(spark, scratch, null="null", infer=True)
    assert df.columns == ["plot no", "+/-", "noted on", " size "]
    assert dict(df.dtypes)["+/-"] == "int" and dict(df.dtypes)[" size "] == "string"
    rows = df.orderBy("plot no").collect()
    assert [r["+/-"] for r in rows] == [None, -4] and rows[1]["noted on"] is None
    sizes = df.select(parse_grouped_number(F.col(" size ")).alias("s")).orderBy("s").collect()
    assert [r.s for r in sizes] == [Decimal("12.25"), Decimal("3200.5")]


def test_string_scan_and_declared_scan(spark, scratch):
    assert set(dict(_scan(spark, scratch).dtypes).values()) == {"string"}
    declared = _scan(spark, scratch, null="null", schema="plot int, change int, noted string, size string")
    assert declared.columns[-1] == "size" and declared.count() == 2


def test_round_trip_keeps_text_and_timestamps(spark, scratch):
    import datetime as dt
    rows = [(1, "  padded ", dt.datetime(2026, 1, 2, 3, 4, 5, 678901), None), (2, "", None, 2.5)]
    df = spark.createDataFrame(rows, "id long, s string, t timestamp, x double")
    write_delimited(df, f"{scratch}/out", sep=";", null="null")
    back = read_delimited(spark, f"{scratch}/out", sep=";", null="null", schema=df.schema,
                          timestamp_format=MICROSECOND_TIMESTAMPS)
    got = sorted(map(tuple, back.collect()))
    assert got[0] == (1, "  padded ", dt.datetime(2026, 1, 2, 3, 4, 5, 678901), None)
    assert got[1][0] == 2 and got[1][3] == 2.5
