"""Column expressions that turn locale-formatted or free text into typed values.

Every parser here is total: text that is not a well-formed value becomes NULL
instead of raising, whatever the session's ANSI setting, and the work stays in
JVM expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# A plain signed decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), no exponent, no grouping; surrounding white
# space allowed. Group 1 is the number itself.
PLAIN_DECIMAL = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"
# A plain non-negative integer with optional surrounding white space.
PLAIN_UNSIGNED_INT = r"^\s*(\d+)\s*$"
# Month/day/year with one or two digit month and day and a four digit year.
MONTH_DAY_YEAR = r"^\s*(\d{1,2}/\d{1,2}/\d{4})\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """NULL for text that is empty or only white space, else the text unchanged."""
    c = _col(c)
    return F.when(~c.rlike(r"^\s*$"), c)


def is_blank(c: ColumnOrName) -> Column:
    """True for empty or white-space-only text, false otherwise (NULL for NULL)."""
    return _col(c).rlike(r"^\s*$")


def plain_decimal(c: ColumnOrName, dtype: str = "decimal(18,2)") -> Column:
    """Read text as a plain signed decimal number, rounding half up to ``dtype``.

    NULL when the text is NULL, blank, not such a number (``1e5``, ``n/a``,
    ``1.2.3``) or too large for ``dtype``.
    """
    text = _col(c).cast("string")
    number = F.regexp_extract(text, PLAIN_DECIMAL, 1)
    return F.when(text.rlike(PLAIN_DECIMAL), number.try_cast(dtype))


def parse_decimal_comma(c: ColumnOrName, dtype: str = "decimal(18,2)") -> Column:
    """Parse a number written with a decimal comma: every ``,`` becomes ``.``.

    ``748162,58`` and ``748162.58`` give the same value; text that still holds a
    thousands separator (``1,234,567.00``, ``1.234,5``) becomes NULL. ``dtype``
    ``"float"`` reproduces single-precision arithmetic.
    """
    return plain_decimal(F.regexp_replace(_col(c).cast("string"), ",", "."), dtype)


def parse_grouped_number(c: ColumnOrName, dtype: str = "decimal(18,2)") -> Column:
    """Parse a number written with thousands commas: every ``,`` is dropped.

    ``1,045.13`` gives 1045.13 and ``1.234,5`` gives 1.23 (the comma is removed,
    then the value is rounded to two places).
    """
    return plain_decimal(F.regexp_replace(_col(c).cast("string"), ",", ""), dtype)


def parse_unsigned_int(c: ColumnOrName, dtype: str = "int") -> Column:
    """Read text as a plain non-negative integer; NULL otherwise or on overflow."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_UNSIGNED_INT),
                  F.regexp_extract(text, PLAIN_UNSIGNED_INT, 1).try_cast(dtype))


def parse_month_day_year(c: ColumnOrName) -> Column:
    """Read ``M/D/YYYY`` text as a date; NULL unless it names a real calendar day.

    ``2/31/1987`` and ``13/1/2000`` give NULL, as does any other layout.
    """
    text = _col(c)
    return F.when(text.rlike(MONTH_DAY_YEAR),
                  F.try_to_date(F.regexp_extract(text, MONTH_DAY_YEAR, 1), "M/d/yyyy"))


def utc_day(timestamp: ColumnOrName) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def title_match_form(c: ColumnOrName) -> Column:
    """Normalise a title for matching: trimmed, white-space runs made one space, lower case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def numeric_or_parsed(df: DataFrame, name: str, parser, dtype: str = "decimal(18,2)") -> Column:
    """``name`` as ``dtype``: cast directly when the column is already numeric, else parsed.

    A delimited scan with inferred types may deliver GDP as a double; the
    double ``1.5E7`` then gives 15000000.00 instead of going through text.
    """
    if isinstance(df.schema[name].dataType, T.NumericType):
        return F.col(name).try_cast(dtype)
    return parser(name, dtype)
