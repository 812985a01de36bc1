"""Product versions, due prices and stock cards against going through the rows one by one."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from tendero.plans import masterdata as M
from tests.conftest import data_root
from tests.oracle import canonical_rows
from tests.replay import distinct_by, rows
from tests.test_quality import clean_one
from tests.test_sequential import FIELDS, serial_products


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def versions(root):
    """Per product: (seq, valid_from, fields), in seq order; new products have ids above the stored ones."""
    outcome, _ = serial_products(root, inserts=True)
    stored = rows(root, "products")
    found = {p["id"]: [(None, p["created_at"], {f: p[f] for f in FIELDS})] for p in stored}
    start = max(found)
    for change in sorted(distinct_by(rows(root, "product_changes"), "seq"), key=lambda r: r["seq"]):
        if outcome[change["seq"]][1]:
            product = change["id"] if change["id"] is not None else start + change["seq"]
            found.setdefault(product, []).append(
                (change["seq"], change["changed_at"], dict(zip(FIELDS, clean_one(change)[2:16]))))
    return found


def test_product_history(spark, root, versions):
    stored, due = {p["id"] for p in rows(root, "products")}, []
    for product, own in versions.items():
        ends = [start for _, start, _ in own[1:]] + [None]
        due += [(product if product in stored else None, seq, start, end, *(v[f] for f in ("barcode", "name", "cost", "price", "active")))
                for (seq, start, v), end in zip(own, ends)]
    assert canonical_rows(M.product_history(spark, root).collect()) == canonical_rows(due)


def test_price_audit(spark, root, versions):
    tickets = {t["id"]: t["created_at"] for t in rows(root, "tickets")}
    stored, due = {p["id"] for p in rows(root, "products")}, []
    for line in rows(root, "ticket_lines"):
        at = tickets.get(line["sale_id"])
        if at is None:
            continue
        own = versions[line["product_id"]] if line["product_id"] in stored else []
        in_force = max(((start, seq is not None, seq or 0, v["price"]) for seq, start, v in own if start <= at), default=None)
        price = in_force and in_force[3]
        if price != line["price_snap"]:
            seq = in_force[2] if in_force and in_force[1] else None
            over = None if price is None else (line["qty"] * (line["price_snap"] - price)).quantize(Decimal("0.00001"))
            due.append((line["id"], line["sale_id"], line["product_id"], at, seq, price, line["price_snap"], over))
    assert canonical_rows(M.price_audit(spark, root).collect()) == canonical_rows(due)


def test_stock_card(spark, root, versions):
    tickets = {t["id"]: t["created_at"] for t in rows(root, "tickets")}
    entries = defaultdict(list)
    for line in rows(root, "ticket_lines"):
        if line["sale_id"] in tickets:
            entries[line["product_id"]].append((tickets[line["sale_id"]], "sale", line["id"], line["qty"]))
    due = []
    for product in rows(root, "products"):
        edits = [(at, "edit", seq, v["stock"]) for seq, at, v in versions[product["id"]] if seq is not None]
        balance = product["stock"]
        for n, (at, kind, ref, value) in enumerate(sorted(entries[product["id"]] + edits), 1):
            after = value if kind == "edit" else balance - value
            due.append((kind, ref, product["id"], n, at, after - balance, after))
            balance = after
    assert canonical_rows(M.stock_card(spark, root).collect()) == canonical_rows(due)
