"""Quality reports agree with SQL; product cleaning agrees with a plain-Python twin."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tendero.plans import quality as Q
from tests.oracle import assert_same
from tests.replay import _NUMBER, distinct_by, rows, strip

CASES = [
    (Q.load_store, Q.LOAD_STORE_SQL),
    (Q.constraint_violations, Q.CONSTRAINT_VIOLATIONS_SQL),
    (Q.orphan_rows, Q.ORPHAN_ROWS_SQL),
    (Q.duplicate_keys, Q.DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_root

    root = os.path.join(data_root(), folder)
    assert_same(job(spark, root), root, sql)


def _number(text, places):
    s = strip(text)
    if text is None or s == "" or not _NUMBER.match(s):
        return Decimal(0).quantize(Decimal(10) ** -places), False
    try:
        v = Decimal(s).quantize(Decimal(10) ** -places, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(v) >= Decimal(10) ** (12 - places):
        return None, True
    return v, False


def _id(text):
    s = strip(text)
    if text is None or s == "":
        return None, False
    if not re.match(r"^[+-]?[0-9]+$", s) or not -(2 ** 63) <= int(s) < 2 ** 63:
        return None, True
    return int(s), False


def _date(text):
    s = strip(text)
    if text is None or s == "":
        return None, False
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", s):
        return None, True
    try:
        return dt.date.fromisoformat(s), False
    except ValueError:
        return None, True


def clean_one(r):
    barcode, name = strip(r["barcode"]) or None, strip(r["name"]) or None
    nums = [_number(r[c], p) for c, p in (("cost", 2), ("price", 2), ("stock", 3),
                                          ("stock_min", 3))]
    exp, bad_date = _date(r["expires_at"])
    ids = [_id(r[c]) for c in ("category_id", "brand_id", "supplier_id")]
    if barcode is None or name is None:
        reason = "missing_field"
    elif any(o for _, o in nums):
        reason = "overflow"
    elif bad_date:
        reason = "bad_date"
    elif any(b for _, b in ids):
        reason = "bad_id"
    else:
        reason = None
    if reason is not None:
        return (r["seq"], r["id"]) + (None,) * 14 + (reason,)
    return (r["seq"], r["id"], barcode, name, *[v for v, _ in nums],
            strip(r["unit"]) or "und", strip(r["image_url"]) or None,
            strip(r["qr_payload"]) or f"PROD:{barcode}", exp, *[v for v, _ in ids],
            r["active"] in ("true", "t", "1"), None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_products(spark, folder):
    from tests.conftest import data_root

    root = os.path.join(data_root(), folder)
    want = {r["seq"]: clean_one(r) for r in distinct_by(rows(root, "product_changes"), "seq")}
    got = {r.seq: tuple(r) for r in Q.clean_products(spark, root).collect()}
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:5]
    assert got.keys() == want.keys()
