"""Conversions that never fail: text to int, double and UTC instant.

Spark's casts accept more than the wire format allows (``7.0`` for a double, ``1d``, a date
without time, a space instead of ``T``), so each conversion first checks the text against
the accepted form and only then casts with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding spaces, an optional sign and decimal digits.
INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Optional spaces and sign; decimal or exponent notation, or NaN / Infinity.
DOUBLE_TEXT = r"^ *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *\z"
# ISO-8601 date-time with optional fraction (up to 6 digits) and optional zone.
ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: str | Column) -> Column:
    """32-bit integer from text such as ``' 7 '``, ``+7`` or ``007``; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def strict_double(text: str | Column) -> Column:
    """Double from decimal or exponent text (``1e3`` is 1000), NaN or Infinity; else NULL."""
    t = _col(text)
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def iso_instant(text: str | Column) -> Column:
    """UTC instant of an ISO-8601 date-time; a missing zone means UTC. Bad text gives NULL.

    Relies on the session time zone being UTC for zone-less text (see ``session.ensure_utc``).
    """
    t = _col(text)
    return F.when(t.rlike(ISO_TIME_TEXT), t.try_cast("timestamp"))


def utc_date(instant: str | Column) -> Column:
    """UTC calendar date of an instant (the session time zone is pinned to UTC)."""
    return F.to_date(_col(instant))


def finite(value: str | Column) -> Column:
    v = _col(value)
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
