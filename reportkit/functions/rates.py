"""Arithmetic used by the regional reports.

Rates are *truncated*, never rounded, with a fixed order of operations:
divide first, multiply by one constant, truncate toward zero, then divide by
the power of ten. ``int(29 / 100 * 100)`` is 28 while
``int(29 * 100 / 100)`` is 29, so the order is part of the answer.

Divisions use ``try_divide``: a NULL or zero divisor gives NULL, never an
error and never infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 1.0) -> Column:
    """``num / den * scale`` in double arithmetic; NULL for a NULL or zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(scale)


def truncate(c: ColumnOrName) -> Column:
    """Truncate toward zero to a whole number (a ``long``)."""
    return _col(c).try_cast("long")


def truncated_rate(num: ColumnOrName, den: ColumnOrName, per: float, digits: int) -> Column:
    """Rate of ``num`` per ``per`` units of ``den``, truncated to ``digits`` decimals.

    Computed as ``trunc(num / den * (per * 10**digits)) / 10**digits``, so 315
    restaurants over 44,749,699 people per million is 7.03, not 7.04.
    """
    factor = float(per) * 10 ** digits
    return truncate(ratio(num, den, factor)) / F.lit(float(10 ** digits))


def hectares_to_km2(c: ColumnOrName) -> Column:
    """Convert hectares to square kilometres."""
    return _col(c) / F.lit(100)


def first_token(c: ColumnOrName, sep: str = "-") -> Column:
    """The part of ``c`` before the first ``sep``; the whole value when there is none.

    Nothing is trimmed: ``"-a"`` and ``""`` give ``""`` and NULL gives NULL.
    """
    return F.substring_index(_col(c), sep, 1)
