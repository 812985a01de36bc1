"""Text expressions: trimming, blank handling, flags, payloads and HTML escaping."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind at either end: ASCII controls, Unicode separators
# (no-break space included) and the byte-order mark.
_EDGE_WS = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"

# Flag texts that mean true; everything else, null included, means false.
TRUE_TEXTS = ("true", "t", "1")


_PY_EDGE_WS = re.compile(
    "^[\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]+"
    "|[\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]+$"
)


def strip_text(value: str | None) -> str:
    """Python twin of ``strip_ws`` for parameters typed by a user."""
    return "" if value is None else _PY_EDGE_WS.sub("", value)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def clean_text(c: Column) -> Column:
    """Trimmed text; null when blank."""
    s = strip_ws(c)
    return F.when(s != "", s)


def to_flag(c: Column) -> Column:
    """True only for exactly ``true``, ``t`` or ``1``; null and anything else is false."""
    return F.coalesce(c.isin(*TRUE_TEXTS), F.lit(False))


def default_payload(barcode: Column) -> Column:
    """The QR text a product label carries when it has no stored payload."""
    return F.concat(F.lit("PROD:"), barcode)


def label_payload(qr_payload: Column, barcode: Column) -> Column:
    """Stored payload unless null or empty, else the default one."""
    return F.when(qr_payload.isNull() | (qr_payload == ""), default_payload(barcode)).otherwise(
        qr_payload
    )


def html_escape(c: Column) -> Column:
    """Escape the five HTML special characters."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def money_text(c: Column) -> Column:
    """Two decimals, no grouping; null prints as ``0.00``."""
    return F.coalesce(c, F.lit(0)).cast("decimal(38,2)").cast("string")


def like_pattern(q: str) -> str:
    """A LIKE pattern matching ``q`` anywhere, where only ``%`` and ``_`` are wildcards.

    Backslashes are doubled so they match themselves instead of escaping.
    """
    return "%" + q.replace("\\", "\\\\") + "%"
