"""Scanned-text normalisation: which barcode does a decoded QR or barcode text name?

The rules, first match wins, on ``t`` (the trimmed text with one ``PROD:`` removed):

1. empty: no barcode;
2. ``PROD:`` prefix (case-sensitive): the rest, trimmed;
3. a strict JSON object: member ``barcode``, else ``product_barcode``, the first that is
   present and not ``0``, ``false``, ``null`` or ``""``, as text, trimmed;
4. an absolute URL with a scheme: the percent-decoded query parameter ``barcode``, else
   ``product``, the first non-empty one, trimmed;
5. the text itself.

Everything is a native expression (``try_parse_json``, ``try_parse_url``,
``try_url_decode``), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendero.functions.text import strip_ws

PREFIX = "PROD:"
_URL_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def strip_prefix(c: Column) -> Column:
    """Remove one leading ``PROD:``, nothing else."""
    return F.when(c.startswith(PREFIX), F.substring(c, len(PREFIX) + 1, 1 << 30)).otherwise(c)


def stripped_text(qr_text: Column) -> Column:
    """The scan text as the till receives it: trimmed, one ``PROD:`` removed, never null."""
    return strip_prefix(F.coalesce(strip_ws(qr_text), F.lit("")))


def _json_member(obj: Column, name: str) -> Column:
    path = f"$.{name}"
    sub = F.try_variant_get(obj, path, "variant")
    kind = F.schema_of_variant(sub)
    text = F.try_variant_get(obj, path, "string")
    # A number with an exponent is a double, whose text would be 1000.0 or 1.0E12.
    plain = F.try_variant_get(obj, path, "decimal(38,6)").cast("string")
    text = F.when(kind == "DOUBLE", F.coalesce(F.regexp_replace(plain, r"\.?0+$", ""), text)).otherwise(text)
    falsy = (
        sub.isNull()
        | (kind == "VOID")
        | ((kind == "BOOLEAN") & (text == "false"))
        | ((kind == "STRING") & (text == ""))
        | (kind.rlike(_NUMERIC_TYPES) & (F.try_variant_get(obj, path, "double") == 0))
    )
    return F.when(~falsy, strip_ws(text))


def _url_param(t: Column, name: str) -> Column:
    raw = F.try_parse_url(t, F.lit("QUERY"), F.lit(name))
    decoded = F.try_url_decode(raw)
    return F.when(decoded != "", strip_ws(decoded))


def normalized_barcode(s: Column) -> Column:
    """Barcode named by the once-stripped scan text ``s``; null when ``s`` is blank."""
    t = strip_ws(s)
    obj = F.try_parse_json(t)
    is_object = F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False))
    from_json = F.when(is_object, F.coalesce(_json_member(obj, "barcode"),
                                             _json_member(obj, "product_barcode")))
    is_url = t.rlike(_URL_SCHEME)
    from_url = F.when(is_url, F.coalesce(_url_param(t, "barcode"), _url_param(t, "product")))
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(t.startswith(PREFIX), strip_ws(F.substring(t, len(PREFIX) + 1, 1 << 30)))
        .otherwise(F.coalesce(from_json, from_url, t))
    )
