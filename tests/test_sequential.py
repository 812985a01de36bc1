"""Sequential product and staff edits equal applying the requests one at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from tendero.operators import  sequential
from tendero.plans import masterdata as M
from tendero.session import cut_lineage
from tests.replay import distinct_by, rows
from tests.test_quality import clean_one

FIELDS = ("barcode", "name", "cost", "price", "stock", "stock_min", "unit", "image_url",
          "qr_payload", "expires_at", "category_id", "brand_id", "supplier_id", "active")


def serial_products(root: str, inserts: bool):
    products = {p["id"]: dict(p) for p in rows(root, "products")}
    start = max(products)
    dims = {n: {r["id"] for r in rows(root, n)} for n in ("categories", "brands", "providers")}
    holders = {p["barcode"]: {i} for i, p in products.items()}
    outcome = {}
    for r in sorted(distinct_by(rows(root, "product_changes"), "seq"), key=lambda r: r["seq"]):
        if r["id"] is None and not inserts:
            continue
        c = clean_one(r)
        if c[-1] is not None:
            outcome[r["seq"]] = (r["id"], False, c[-1])
            continue
        new = dict(zip(FIELDS, c[2:16]))
        ent = r["id"] if r["id"] is not None else start + r["seq"]
        exists = r["id"] is None or r["id"] in products
        others = holders.get(new["barcode"], set()) - {ent}
        refs_ok = all(new[k] is None or new[k] in dims[d] for k, d in
                      (("category_id", "categories"), ("brand_id", "brands"),
                       ("supplier_id", "providers")))
        if others:
            outcome[r["seq"]] = (r["id"], False, "duplicate_barcode")
        elif not refs_ok:
            outcome[r["seq"]] = (r["id"], False, "unknown_reference")
        elif not exists:
            outcome[r["seq"]] = (r["id"], False, None)
        else:
            old = products.get(ent)
            if old is not None:
                holders[old["barcode"]].discard(ent)
            row = dict(old or {"id": ent, "created_at": r["changed_at"]})
            row.update(new)
            row["updated_at"] = r["changed_at"]
            products[ent] = row
            holders.setdefault(new["barcode"], set()).add(ent)
            outcome[r["seq"]] = (r["id"], True, None)
    return outcome, products


def test_update_products_serial(spark, sf01):
    want, _ = serial_products(sf01, inserts=False)
    got = {r.seq: (r.id, r.applied, r.reason) for r in M.update_products(spark, sf01).collect()}
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:8]
    assert got.keys() == want.keys()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_master_merge_serial(spark, folder):
    from tests.conftest import data_root
    import os

    root = os.path.join(data_root(), folder)
    _, products = serial_products(root, inserts=True)
    stored = max(p["id"] for p in rows(root, "products"))
    for n, new in enumerate(sorted(i for i in products if i > stored), 1):
        products[new]["id"] = stored + n
    want = {p["barcode"]: (p["id"], p["name"], p["price"], p["stock"], p["active"],
                           p["updated_at"].replace(tzinfo=None) if p["updated_at"].tzinfo is None
                           else p["updated_at"].astimezone(dt.timezone.utc).replace(tzinfo=None))
            for p in products.values()}
    got = {}
    for r in M.product_master_merge(spark, root).collect():
        got[r.barcode] = (r.id, r.name, r.price, r.stock, r.active, r.updated_at)
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:5]
    assert len(got) == len(want)


def test_many_claims_to_one_key_need_few_passes(spark, monkeypatch):
    """Two products ask for one barcode in turn: the first keeps it until it takes another."""
    stored = []

    def counted(df):
        stored.append(df)
        return cut_lineage(df)

    monkeypatch.setattr(sequential, "cut_lineage", counted)
    opening = spark.createDataFrame([(1, "a"), (2, "b")], "ent bigint, key string")
    asked = [(seq, 1 + seq % 2, "wanted", True) for seq in range(1, 41)]
    asked += [(41, 2, "free", True), (42, 1, "wanted", False), (43, 1, "wanted", True), (44, 2, "wanted", True)]
    requests = spark.createDataFrame(asked, "seq bigint, ent bigint, key string, eligible boolean")
    found = {r.seq: r.dup for r in sequential.claim_keys(opening, requests).collect()}
    expected = {seq: seq % 2 == 0 for seq in range(1, 41)} | {41: False, 42: False, 43: False, 44: True}
    # The request with seq 1 is the second product's; it leaves the barcode with seq 41.
    assert found == {seq: expected[seq] for seq, *_ in asked}
    assert len(stored) <= 8
