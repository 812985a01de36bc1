"""Numeric parsing of entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendero.functions.text import strip_ws

# A finite decimal number as typed: optional sign, digits with an optional point,
# and an optional exponent. Hex, commas and words do not match.
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"


def to_decimal(c: Column, scale: int, precision: int = 12) -> tuple[Column, Column]:
    """Parse entered text as ``decimal(precision, scale)``.

    Returns ``(value, overflow)``. Null, blank or unreadable text gives 0 with no
    overflow; a readable number that does not fit gives null with ``overflow`` true.
    """
    s = strip_ws(c)
    readable = s.rlike(NUMBER_RE)
    parsed = s.try_cast(f"decimal({precision},{scale})")
    value = F.when(readable, parsed).otherwise(F.lit(0).cast(f"decimal({precision},{scale})"))
    overflow = F.coalesce(readable & parsed.isNull(), F.lit(False))
    return value, overflow


def to_decimal_strict(c: Column, scale: int, precision: int = 12) -> Column:
    """Entered amount: blank or null gives 0; unreadable or too large gives null."""
    s = strip_ws(c)
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    return (
        F.when(c.isNull() | (s == ""), zero)
        .when(s.rlike(NUMBER_RE), s.try_cast(f"decimal({precision},{scale})"))
    )


def to_optional_id(c: Column) -> tuple[Column, Column]:
    """Entered id text: blank gives null; returns ``(value, bad)`` for non-integers."""
    s = strip_ws(c)
    blank = c.isNull() | (s == "")
    value = F.when(~blank & s.rlike(INTEGER_RE), s.try_cast("bigint"))
    bad = ~blank & value.isNull()
    return value, F.coalesce(bad, F.lit(False))
