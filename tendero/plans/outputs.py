"""Output jobs: the month-partitioned sales store, monthly report documents, receipts
and the label feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import reports, tickets
from tendero.plans.common import DEFAULT_TZ, store
from tendero.session import fresh_folder
from tendero.sources import sales_store, sinks

BUSINESS_NAME = "Tienda"
STORE_MESSAGE = "Guarde este recibo para cambios y devoluciones"


def write_sales_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write tickets, lines and payments partitioned by month; rerunning replaces them."""
    s = store(spark, root)
    folder = out or fresh_folder(spark, "sales-store")
    return sales_store.write_sales_store(s["tickets"], s["ticket_lines"], s["payment_meta"], folder)


def monthly_report_export(spark: SparkSession, root: str, out: str | None = None,
                          tz: str = DEFAULT_TZ, currency: str = "Bs") -> DataFrame:
    """Build every monthly report and the all-time one, write one document per report
    (``reporte-<month>.xls``), and return the summary rows."""
    s = store(spark, root)
    summary = reports.monthly_summary(s["tickets"], s["ticket_lines"], tz)
    mix = reports.monthly_payment_mix(s["tickets"], tz)
    top = reports.monthly_top_products(s["tickets"], s["ticket_lines"], tz)
    docs = sinks.report_documents(summary, mix, top, currency)
    sinks.write_documents(docs, out or fresh_folder(spark, "reports"))
    return summary


def render_receipts(spark: SparkSession, root: str, business_name: str = BUSINESS_NAME,
                    message: str = STORE_MESSAGE, currency: str = "Bs") -> DataFrame:
    s = store(spark, root)
    headers = tickets.ticket_headers(s["tickets"], s["staff"], s["payment_meta"])
    docs = tickets.ticket_documents(headers, s["ticket_lines"])
    return sinks.render_receipts(docs, business_name, message, currency)
