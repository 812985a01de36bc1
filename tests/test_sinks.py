"""Written stores read back unchanged, reruns replace, documents are escaped."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tendero.operators import tickets as T
from tendero.operators.sequence import dense_numbers
from tendero.plans import masterdata as M
from tendero.plans import outputs as O
from tendero.sources import sales_store, sinks
from tendero.sources.schemas import PAYMENT_META, TICKET_LINES, TICKETS

UTC = dt.timezone.utc


def _frames(spark):
    t = [
        (1, "V-20250131-0001", 7, dt.datetime(2025, 1, 31, 23, 59, 59, tzinfo=UTC), "PAID",
         "CASH", Decimal("4.00"), Decimal("0.00"), Decimal("4.00"), Decimal("0.00")),
        (2, "V-20250201-0001", 7, dt.datetime(2025, 2, 1, 0, 0, tzinfo=UTC), "VOID", "QR",
         Decimal("10.00"), Decimal("12.00"), Decimal("0.00"), Decimal("0.00")),
    ]
    # Made-up lines for the test: one repeated row and one whose ticket is missing.
    line = (10, 1, 5, Decimal("2.000"), Decimal("1.00"), Decimal("2.00"), "Pan <b>&", "100")
    lines = [line, line, (11, 99, 5, Decimal("1.500"), Decimal("1.00"), Decimal("2.00"),
                          "Sal", "200")]
    meta = [(1, Decimal("5.00"), Decimal("1.00"), Decimal("5.00"),
             dt.datetime(2025, 1, 31, 23, 59, 59, tzinfo=UTC))]
    return (spark.createDataFrame(t, TICKETS.schema),
            spark.createDataFrame(lines, TICKET_LINES.schema),
            spark.createDataFrame(meta, PAYMENT_META.schema))


def test_store_round_trip_and_rerun(spark):
    tickets, lines, meta = _frames(spark)
    out = tempfile.mkdtemp(prefix="store-")
    first = {tuple(r) for r in sales_store.write_sales_store(tickets, lines, meta, out).collect()}
    assert ("ticket_lines", "unknown", 1) in first
    assert ("ticket_lines", "2025-01", 2) in first
    assert ("tickets", "2025-02", 1) in first
    again = {tuple(r) for r in sales_store.write_sales_store(tickets, lines, meta, out).collect()}
    assert again == first
    for name, df in (("tickets", tickets), ("ticket_lines", lines), ("payment_meta", meta)):
        back = sales_store.read_store_table(spark, out, name)
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_report_documents_escaped(spark):
    summary = spark.createDataFrame(
        [("2025-01", 1, Decimal("4.00"), Decimal("4.00"), Decimal("2.00000"))],
        "month string, total_sales bigint, total_amount decimal(18,2), "
        "average_ticket decimal(18,2), gross_profit decimal(38,5)")
    mix = spark.createDataFrame([("2025-01", "CASH", 1, Decimal("4.00"), 1)],
                                "month string, payment_method string, total bigint, "
                                "amount decimal(18,2), rank int")
    top = spark.createDataFrame(
        [("2025-01", 1, "Pan <b>&", "100", Decimal("2.000"), Decimal("4.00000"),
          Decimal("2.00000"))],
        "month string, rank int, name_snap string, barcode_snap string, "
        "qty_sold decimal(38,3), amount decimal(38,5), profit decimal(38,5)")
    out = tempfile.mkdtemp(prefix="docs-")
    paths = sinks.write_documents(sinks.report_documents(summary, mix, top), out)
    assert [os.path.basename(p) for p in paths] == ["reporte-2025-01.xls"]
    text = open(os.path.join(out, "reporte-2025-01.xls"), encoding="utf-8").read()
    assert "Pan &lt;b&gt;&amp;" in text and "<b>" not in text
    assert "Bs 4.00" in text and "Bs 2.00" in text


def test_monthly_export_writes_general(spark, sf001):
    out = tempfile.mkdtemp(prefix="export-")
    summary = O.monthly_report_export(spark, sf001, out)
    months = {r.month for r in summary.collect()}
    files = set(os.listdir(out)) - {f for f in os.listdir(out) if f.startswith(".")}
    assert files == {f"reporte-{m}.xls" for m in months}
    assert "general" in months


def test_export_runs_again_into_the_same_folder(spark, tmp_path):
    for text in ("first", "second"):
        docs = spark.createDataFrame([("a.xls", text)], "file_name string, document string")
        sinks.write_documents(docs, str(tmp_path))
    assert (tmp_path / "a.xls").read_text().strip() == "second"


def test_receipts_list_cash_only_for_cash_sales(spark):
    tickets, lines, meta = _frames(spark)
    staff = spark.createDataFrame([(7, "Ana")], "id long, display_name string")
    docs = T.ticket_documents(T.ticket_headers(tickets, staff, meta), lines)
    got = {r.id: r.receipt.split("\n") for r in sinks.render_receipts(docs, "Shop", "Bye").collect()}
    assert got[1][0] == "Shop" and got[1][-1] == "Bye" and "Ana" in got[1]
    assert [line.split()[-1] for line in got[1] if line.startswith(("A pagar", "Entregado", "Vuelto"))] == [
        "4.00", "5.00", "1.00"]
    assert "Pan <b>&" in got[1] and not [x for x in got[2] if x.startswith(("Entregado", "Vuelto"))]


def test_sales_can_be_posted_over_merged_products(spark, sf001):
    """Made-up checkouts of new products: line ids stay small, unique and in order."""
    merged = M.product_master_merge(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/products.parquet").agg(F.max("id")).first()[0]
    assert merged.agg(F.max("id")).first()[0] <= stored + merged.count()
    sold = merged.select(F.col("id").alias("product_id"), F.explode(F.sequence(F.lit(1), F.lit(150))).alias("seq"))
    numbered = dense_numbers(sold, ["seq", "product_id"], "n").orderBy("seq", "product_id").collect()
    assert [r.n for r in numbered] == list(range(1, len(numbered) + 1))
