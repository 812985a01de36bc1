"""Scan and checkout jobs equal a one-at-a-time replay over the sample tables."""

from __future__ import annotations

import pytest
from tendero.plans import tills as P
from tests.replay import Shop, normalize


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root
    import os

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def shop(folder):
    return Shop(folder)


@pytest.fixture(scope="module")
def scan_result(shop):
    return shop.scan_replay()


def test_normalize_scans(spark, folder, shop):
    got = {r.id: r.barcode for r in P.normalize_scans(spark, folder).collect()}
    want = {r["id"]: normalize(r["qr_text"])[1] for r in shop.scans}
    assert got.keys() == want.keys()
    diff = {k: (got[k], want[k]) for k in got if got[k] != want[k]}
    assert not diff, list(diff.items())[:10]


def test_ingest_scan_requests_stripped(spark, folder, shop):
    got = {r.id: r.stripped for r in P.ingest_scan_requests(spark, folder).collect()}
    want = {r["id"]: normalize(r["qr_text"])[0] for r in shop.scans}
    assert got == want


def test_resolve_scans(spark, folder, shop):
    got = {r.id: (r.product_id, r.matched_by, r.reason)
           for r in P.resolve_scans(spark, folder).collect()}
    want = {}
    for r in shop.scans:
        pid, how = shop.resolve(*normalize(r["qr_text"]))
        want[r["id"]] = (pid, how, None if pid is not None else "not_found")
    assert got == want


def test_scan_to_cart(spark, folder, scan_result):
    carts, _, _ = scan_result
    got = {(r.pos_id, r.product_id): r.qty for r in P.scan_to_cart(spark, folder).collect()}
    assert got == carts


def test_scan_rejections(spark, folder, scan_result):
    _, rejected, _ = scan_result
    got = {r.id: r.reason for r in P.scan_rejections(spark, folder).collect()}
    assert got == rejected


def test_admit_scans(spark, folder, scan_result):
    _, _, numbered = scan_result
    got = {r.id: (r.pos_id, r.product_id, r.n, r.passed)
           for r in P.admit_scans(spark, folder).collect()}
    assert got == numbered


@pytest.fixture(scope="module")
def checkout_result(shop, scan_result):
    return shop.checkout_replay(scan_result[0])
