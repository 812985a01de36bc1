"""Calendar helpers: month and day ranges in the shop's time zone, local days, invoices.

Range filters are built from literal instants, so Catalyst pushes them to the Parquet
scan as plain comparisons on the stored timestamp. Grouping by local day or month uses
``from_utc_timestamp`` and integer arithmetic on microseconds, which does not depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_RE = re.compile(r"^\d{4}-\d{2}$")
_DAY_MICROS = 86_400_000_000


def parse_month(month: str | None) -> tuple[int, int] | None:
    """``YYYY-MM`` as (year, month); None when absent or not of that shape.

    A value of the right shape that names no month (``2024-13``) raises ValueError.
    """
    if month is None or not MONTH_RE.match(str(month)):
        return None
    year, mon = int(month[:4]), int(month[5:7])
    if not 1 <= mon <= 12 or year < 1:
        raise ValueError(f"not a month: {month!r}")
    return year, mon


def require_month(month: str | None) -> tuple[int, int]:
    """Like ``parse_month`` but a missing or malformed value is an error too."""
    parsed = parse_month(month)
    if parsed is None:
        raise ValueError(f"expected a month as YYYY-MM, got {month!r}")
    return parsed


def _instant(year: int, month: int, day: int, tz: str) -> dt.datetime:
    local = dt.datetime(year, month, day, tzinfo=ZoneInfo(tz))
    return local.astimezone(dt.timezone.utc)


def month_bounds(year: int, month: int, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """First instant of the month and of the next month, in ``tz``, as UTC datetimes."""
    nxt = (year + 1, 1) if month == 12 else (year, month + 1)
    return _instant(year, month, 1, tz), _instant(nxt[0], nxt[1], 1, tz)


def day_bounds(day: dt.date, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    """First instant of ``day`` and of the next day, in ``tz``, as UTC datetimes."""
    nxt = day + dt.timedelta(days=1)
    return _instant(day.year, day.month, day.day, tz), _instant(nxt.year, nxt.month, nxt.day, tz)


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware instant; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def in_range(ts: Column, bounds: tuple[dt.datetime, dt.datetime]) -> Column:
    lo, hi = bounds
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def local_day(ts: Column, tz: str = "UTC") -> Column:
    """Calendar day of an instant as seen in ``tz``."""
    micros = F.unix_micros(F.from_utc_timestamp(ts, tz))
    days = ((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def local_month(ts: Column, tz: str = "UTC") -> Column:
    """``YYYY-MM`` of an instant as seen in ``tz``."""
    return F.date_format(local_day(ts, tz), "yyyy-MM")


def invoice_no(day: Column, n: Column) -> Column:
    """``V-YYYYMMDD-NNNN``; the counter keeps growing past four digits."""
    return F.format_string("V-%s-%04d", F.date_format(day, "yyyyMMdd"), n)
