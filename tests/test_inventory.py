"""Journal and monthly-summary jobs agree with SQL; product inserts follow request order."""

from __future__ import annotations

import pytest

from tendero.operators import reports
from tendero.plans import inventory as I
from tendero.plans import masterdata as M
from tendero.plans import reports as R
from tendero.plans.common import store
from tests.oracle import assert_same
from tests.replay import distinct_by, rows, strip


@pytest.mark.parametrize("job,sql", [(I.post_movements, I.POST_MOVEMENTS_SQL),
                                     (I.purge_movements, I.PURGE_MOVEMENTS_SQL)],
                         ids=["post_movements", "purge_movements"])
def test_journal_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_monthly_summary_matches_sql(spark, sf01):
    s = store(spark, sf01)
    assert_same(reports.monthly_summary(s["tickets"], s["ticket_lines"]), sf01,
                R.MONTHLY_SUMMARY_SQL)


def test_insert_products_serial(spark, sf01):
    from tests.test_quality import clean_one

    dims = {n: {r["id"] for r in rows(sf01, n)} for n in ("categories", "brands", "providers")}
    taken = {p["barcode"] for p in rows(sf01, "products")}
    want = {}
    for r in sorted(distinct_by(rows(sf01, "product_changes"), "seq"), key=lambda r: r["seq"]):
        if r["id"] is not None:
            continue
        c = clean_one(r)
        barcode = c[2] if c[-1] is None else strip(r["barcode"]) or None
        if c[-1] is not None:
            want[r["seq"]] = (c[2], False, c[-1])
            continue
        refs_ok = all(v is None or v in dims[d] for v, d in
                      ((c[12], "categories"), (c[13], "brands"), (c[14], "providers")))
        if barcode in taken:
            want[r["seq"]] = (barcode, False, "duplicate_barcode")
        elif not refs_ok:
            want[r["seq"]] = (barcode, False, "unknown_reference")
        else:
            taken.add(barcode)
            want[r["seq"]] = (barcode, True, None)
    got = {r.seq: (r.barcode, r.accepted, r.reason) for r in M.insert_products(spark, sf01).collect()}
    assert got == want
