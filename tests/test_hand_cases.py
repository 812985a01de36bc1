"""Hand-sized shop: the semantic traps of reports, catalog, invoices and checkout.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tendero.operators import catalog, reports
from tendero.sources.schemas import (
    BRANDS, CATEGORIES, PRODUCTS, PROVIDERS, STAFF, TICKET_LINES,
    TICKETS,
)

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


@pytest.fixture(scope="module")
def shop(spark):
    p = [
        (1, "100", "Bread", D("1.00"), D("2.00"), D("10.000"), D("2.000"), "und", None, None,
         None, None, None, None, True, T0, T0),
        (2, "200", "Red Wine", D("30.00"), D("50.00"), D("2.000"), D("2.000"), "und", None,
         "SHELF-7", dt.date(2024, 2, 17), None, None, None, True, T0, T0),
        (3, "300", "Ice 50%", D("0.05"), D("0.10"), D("3.500"), D("0.000"), "kg", None,
         "PROD:alt", dt.date(2024, 1, 1), None, None, None, True, T0, T0),
        (4, "400", "Old Rum", D("20.00"), D("35.00"), D("0.000"), D("1.000"), "und", None, None,
         dt.date(2024, 2, 11), None, None, None, False, T0, T0),
        (5, "500", "Cola 500", D("3.00"), D("5.00"), D("8.000"), D("1.000"), "und", None, None,
         dt.date(2024, 2, 18), None, None, None, True, T0, T0),
    ]
    t = [
        (1, "A1", 2, ts(2024, 1, 31, 23, 59, 59), "PAID", "CASH", D("4.00"), D("0.00"),
         D("4.00"), D("0.00")),
        (2, "A2", 2, ts(2024, 2, 1), "PAID", "CARD", D("106.00"), D("6.00"), D("100.00"),
         D("0.00")),
        (3, "A3", 3, ts(2024, 2, 10, 9), "VOID", "CASH", D("50.00"), D("0.00"), D("50.00"),
         D("0.00")),
        (4, "A4", 2, ts(2024, 2, 10, 10), "PAID", "QR", D("50.00"), D("60.00"), D("0.00"),
         D("0.00")),
        (5, "A5", 3, ts(2024, 2, 10, 11), "PAID", "CASH", D("7.00"), D("0.00"), D("7.00"),
         D("0.00")),
    ]
    lines = [
        (1, 1, 1, D("2.000"), D("1.00"), D("2.00"), "Bread", "100"),
        (2, 2, 1, D("3.000"), D("1.00"), D("2.00"), "Bread", "100"),
        (3, 2, 2, D("2.000"), D("30.00"), D("50.00"), "Wine", "200"),
        (4, 3, 2, D("1.000"), D("30.00"), D("50.00"), "Red Wine", "200"),
        (5, 4, 2, D("1.000"), D("30.00"), D("50.00"), "Red Wine", "200"),
    ]
    staff = [
        (1, "Admin", "admin@x.test", "admin", True, T0),
        (2, "Emp Two", "two@x.test", "empleado", True, T0),
        (3, "Emp Three", "three@x.test", "empleado", True, T0),
        (4, "Gone", "gone@x.test", "empleado", False, T0),
    ]
    df = spark.createDataFrame
    return {
        "products": df(p, PRODUCTS.schema),
        "tickets": df(t, TICKETS.schema),
        "ticket_lines": df(lines, TICKET_LINES.schema),
        "staff": df(staff, STAFF.schema),
        "categories": df([], CATEGORIES.schema),
        "brands": df([], BRANDS.schema),
        "providers": df([], PROVIDERS.schema),
    }


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_summary_month_edges(shop):
    t, lines = shop["tickets"], shop["ticket_lines"]
    assert one(reports.sales_summary(t, lines, "2024-02")) == (3, D("107.00"), D("35.67"),
                                                               D("14.00000"))
    assert one(reports.sales_summary(t, lines, "2024-03")) == (0, D("0.00"), D("0.00"),
                                                               D("0.00000"))
    assert one(reports.sales_summary(t, lines, "feb")) == (4, D("111.00"), D("27.75"),
                                                           D("16.00000"))
    with pytest.raises(ValueError):
        reports.sales_summary(t, lines, "2024-13")


def test_summary_time_zone_moves_midnight(shop):
    t, lines = shop["tickets"], shop["ticket_lines"]
    # 23:59:59 UTC on Jan 31 is Feb 1 in UTC+1; midnight Feb 1 UTC is Jan 31 in UTC-4.
    feb_east = one(reports.sales_summary(t, lines, "2024-02", tz="Africa/Lagos"))
    assert feb_east[0] == 4
    feb_west = one(reports.sales_summary(t, lines, "2024-02", tz="America/La_Paz"))
    assert feb_west[0] == 2


def test_payment_mix_and_revenue(shop):
    t, lines = shop["tickets"], shop["ticket_lines"]
    mix = [tuple(r) for r in reports.payment_mix(t, "2024-02").orderBy("rank").collect()]
    assert mix == [("CARD", 1, D("100.00"), 1), ("CASH", 1, D("7.00"), 2),
                   ("QR", 1, D("0.00"), 3)]
    top = [(r.name_snap, r.qty_sold, r.amount, r.profit)
           for r in reports.top_products_by_revenue(t, lines, "2024-02").orderBy("rank").collect()]
    assert top == [("Wine", D("2.000"), D("100.00000"), D("40.00000")),
                   ("Red Wine", D("1.000"), D("50.00000"), D("20.00000")),
                   ("Bread", D("3.000"), D("6.00000"), D("3.00000"))]


def test_best_sellers_and_share(shop):
    t, lines = shop["tickets"], shop["ticket_lines"]
    share = [(r.name_snap, r.qty_sold, r.share)
             for r in reports.top_seller_share(t, lines).orderBy("rank").collect()]
    assert share == [("Bread", D("5.000"), 100.0), ("Wine", D("2.000"), 40.0),
                     ("Red Wine", D("1.000"), 20.0)]


def test_dashboard_and_alerts(shop):
    cards = one(reports.dashboard_cards(shop["products"], shop["tickets"], shop["staff"],
                                        "2024-02-10"))
    assert cards == (4, 1, 2, D("7.00"), 3)
    low = sorted(r.id for r in catalog.low_stock_products(shop["products"]).collect())
    assert low == [2, 4]
    exp = [r.id for r in catalog.next_expiring(shop["products"]).orderBy("rank").collect()]
    assert exp == [3, 4, 2, 5]


def test_search_wildcards_and_literal_filter(shop):
    cat = catalog.product_catalog_frame(shop["products"], shop["categories"], shop["brands"],
                                        shop["providers"])
    assert [r.id for r in catalog.search_products(cat, "50%").orderBy("rank").collect()] == [5, 3]
    assert [r.id for r in catalog.search_products(cat, "  ").collect()] == []
    assert [r.id for r in catalog.search_products(cat, "b\\r").collect()] == []
    assert [r.id for r in catalog.filter_catalog(cat, "50%").collect()] == [3]
    assert sorted(r.id for r in catalog.filter_catalog(cat, " ").collect()) == [1, 2, 3, 4, 5]
