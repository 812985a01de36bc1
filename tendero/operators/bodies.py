"""Reads raw request bodies, form-encoded or JSON, into the text fields of the till jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD_BODY = "bad_body"
FIELDS = {"scan": ("qr_text",),
          "checkout": ("payment_method", "discount", "cash_received", "qr_confirmed")}


def _form_field(body: Column, name: str) -> tuple[Column, Column]:
    """The decoded field, null when absent, and whether its encoding is broken."""
    present = body.rlike(f"(^|&){name}=")
    value = F.try_url_decode(F.regexp_extract(body, f"(?:^|&){name}=([^&]*)", 1))
    return F.when(present, value), present & value.isNull()


def read_request_bodies(bodies: DataFrame) -> DataFrame:
    """``kind, id``, every field as text, and ``reason`` (``bad_body`` when unreadable).

    A body that starts with ``{`` is JSON, any other one is form-encoded UTF-8. Fields
    that are absent, or belong to the other kind of request, are null; empty ones stay
    empty text. A null body is unreadable.
    """
    body = F.col("body")
    is_json, parsed = F.ltrim(body).startswith("{"), F.try_parse_json(body)
    broken, fields = body.isNull() | (is_json & parsed.isNull()), {}
    for kind, names in FIELDS.items():
        for name in names:
            form, undecodable = _form_field(body, name)
            own = F.col("kind") == kind
            member = F.try_variant_get(parsed, f"$.{name}", "string")
            fields[name] = F.when(own, F.when(is_json, member).otherwise(form))
            broken = broken | (own & ~is_json & undecodable)
    return bodies.select(
        "kind", "id", *[F.when(~broken, value).alias(name) for name, value in fields.items()],
        F.when(broken, F.lit(BAD_BODY)).alias("reason"),
    )
