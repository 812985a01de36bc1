"""Request bodies give their fields back as they were sent."""

from __future__ import annotations

import json
from urllib.parse import quote, quote_plus

from tendero.operators.bodies import read_request_bodies

# Made-up field values with everything that an encoding could spoil.
ODD = ["", " a  b ", "ron añejo\n\t", "a&b=c", "100%+1", '{"barcode": "1"}', "'\"\\", "+"]


def test_round_trip(spark):
    rows, want = [], {}
    for i, text in enumerate(ODD):
        for j, body in enumerate([f"qr_text={quote_plus(text)}", f"x=1&qr_text={quote(text, safe='')}",
                                  json.dumps({"qr_text": text})]):
            rows.append(("scan", i * 10 + j, body))
            want[i * 10 + j] = (text, None)
    rows += [("scan", 900, ""), ("scan", 901, "{}"), ("scan", 902, '{"qr_text": "a"'),
             ("scan", 903, None), ("scan", 904, "qr_text=%zz")]
    want |= {900: (None, None), 901: (None, None)} | {i: (None, "bad_body") for i in (902, 903, 904)}
    got = read_request_bodies(spark.createDataFrame(rows, "kind string, id long, body string"))
    assert {r.id: (r.qr_text, r.reason) for r in got.collect()} == want


def test_checkout_fields(spark):
    body = "discount=&payment_method=CASH&cash_received=5%2C50"
    rows = spark.createDataFrame([("checkout", 1, body)], "kind string, id long, body string")
    row = read_request_bodies(rows).first()
    assert (row.payment_method, row.discount, row.cash_received, row.qr_confirmed, row.qr_text) == (
        "CASH", "", "5,50", None, None)
