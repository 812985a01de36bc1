"""Sinks: report documents and printable receipts.

Writes go through Spark's file writers, so they work on any Hadoop-compatible shared
file system. Placing report documents uses the Hadoop FileSystem API of the session;
the only folders removed are staging folders created by the same call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.functions.text import html_escape, money_text



# ---------------------------------------------------------------- report documents

def _money(c: Column, currency: str) -> Column:
    return F.concat(F.lit(f"{currency} "), money_text(c))


def _html_row(cells: list[Column], tag: str = "td") -> Column:
    return F.concat(F.lit("<tr>"), *[F.concat(F.lit(f"<{tag}>"), c, F.lit(f"</{tag}>")) for c in cells],
                    F.lit("</tr>"))


def _html_table(caption: str, headings: list[str], rows: Column) -> Column:
    head = "".join(f"<th scope='col'>{h}</th>" for h in headings)
    start = f"<table><caption>{caption}</caption><thead><tr>{head}</tr></thead><tbody>"
    return F.concat(F.lit(start), F.coalesce(rows, F.lit("")), F.lit("</tbody></table>"))


def _ranked_rows(df: DataFrame, cells: dict[str, Column], name: str) -> DataFrame:
    """Per month, the rows of a ranked list as table rows; the lists are short."""
    rows = df.select("month", "rank", _html_row(list(cells.values())).alias("row"))
    ordered = F.array_sort(F.collect_list(F.struct("rank", "row")))
    return rows.groupBy("month").agg(F.array_join(F.transform(ordered, lambda x: x["row"]), "").alias(name))


def report_documents(summary: DataFrame, mix: DataFrame, top: DataFrame,
                     currency: str = "Bs") -> DataFrame:
    """One HTML document per report month, which spreadsheet programs open as three tables:
    the month's figures one below the other, takings by payment method, and best sellers.

    Text is escaped; amounts have two decimals.
    """
    def amount(name: str) -> Column:
        return _money(F.col(name), currency)

    methods = {"Forma de pago": html_escape(F.col("payment_method")),
               "Tickets": F.col("total").cast("string"), "Importe": amount("amount")}
    sellers = {"Puesto": F.col("rank").cast("string"), "Artículo": html_escape(F.col("name_snap")),
               "Código de barras": html_escape(F.col("barcode_snap")),
               "Unidades": F.col("qty_sold").cast("string"), "Ingresos": amount("amount"),
               "Beneficio": amount("profit")}
    figures = {"Tickets cobrados": F.col("total_sales").cast("string"),
               "Importe cobrado": amount("total_amount"), "Media por ticket": amount("average_ticket"),
               "Beneficio bruto": amount("gross_profit")}
    docs = summary.join(_ranked_rows(mix, methods, "methods"), "month", "left").join(
        _ranked_rows(top, sellers, "sellers"), "month", "left")
    month = html_escape(F.col("month"))
    html = F.concat(
        F.lit("<!DOCTYPE html><html lang='es'><head><meta charset='utf-8'><title>"), month,
        F.lit("</title></head><body>"),
        _html_table("Cifras del periodo", ["Cifra", "Valor"],
                    F.concat(*[_html_row([F.lit(name), value]) for name, value in figures.items()])),
        _html_table("Cobros por forma de pago", list(methods), F.col("methods")),
        _html_table("Artículos con más ingresos", list(sellers), F.col("sellers")),
        F.lit("</body></html>"),
    )
    name = F.concat(F.lit("reporte-"), F.col("month"), F.lit(".xls"))
    return docs.select(name.alias("file_name"), html.alias("document"))


def write_documents(docs: DataFrame, out: str) -> list[str]:
    """Write each row's ``document`` to ``out/<file_name>`` and return the paths.

    Spark writes one text folder per file name into a staging folder made by this call;
    the part files are then moved into place and the staging folder is removed. A document
    of the same name, as an earlier run leaves it, is written over.
    """
    spark = docs.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path
    target = path_cls(out)
    fs = target.getFileSystem(conf)
    fs.mkdirs(target)
    staging = f"{out.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    docs.select("file_name", "document").repartition("file_name").write.partitionBy(
        "file_name").text(staging)
    written = []
    for status in fs.listStatus(path_cls(staging)):
        name = status.getPath().getName()
        if not name.startswith("file_name="):
            continue
        file_name = name[len("file_name="):]
        parts = [s.getPath() for s in fs.listStatus(status.getPath())
                 if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {file_name}, found {len(parts)}")
        dest = path_cls(target, file_name)
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], fs, dest, True, True, conf)
        written.append(dest.toString())
    fs.delete(path_cls(staging), True)
    return sorted(written)


# ---------------------------------------------------------------- receipts

def render_receipts(documents: DataFrame, business_name: str, message: str,
                    currency: str = "Bs") -> DataFrame:
    """Printable receipt text per ticket document (see ``tickets.ticket_documents``).

    Two lines per item, then a column of amounts; what was handed over and the change are
    listed for ``CASH`` sales only. ``message`` ends the receipt.
    """
    def amount(label: str, value: Column) -> Column:
        return F.concat(F.rpad(F.lit(label), 12, " "), F.lpad(_money(value, currency), 24, " "))

    def item(x: Column) -> Column:
        each = F.concat(F.lit("  "), x["qty"].cast("string"), F.lit(" a "), _money(x["price_snap"], currency))
        return F.concat(x["name_snap"], F.lit("\n"), each, F.lit(" -> "), _money(x["amount"], currency))

    rule = F.lit("=" * 36)
    in_cash = F.col("payment_method") == "CASH"
    parts = F.array(
        F.lit(business_name),
        F.concat_ws(" / ", "invoice_no", "payment_method"),
        F.col("seller_name"),
        rule,
        F.when(F.size("lines") > 0, F.array_join(F.transform("lines", item), "\n")),
        rule,
        amount("Suma", F.col("subtotal")),
        amount("Rebaja", F.col("discount")),
        amount("A pagar", F.col("total")),
        F.when(in_cash, amount("Entregado", F.col("cash_received"))),
        F.when(in_cash, amount("Vuelto", F.col("change_due"))),
        F.lit(message),
    )
    # Absent parts are null, which array_join leaves out.
    return documents.select("id", "invoice_no", F.array_join(parts, "\n").alias("receipt"))
