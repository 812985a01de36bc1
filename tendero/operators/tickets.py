"""Receipts: ticket headers, print-ordered lines, whole documents and row-level access."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_STRUCT = "struct<line_no:int,name_snap:string,barcode_snap:string,qty:decimal(12,3)," \
              "price_snap:decimal(12,2),amount:decimal(25,5)>"


def viewer_is_admin(staff: DataFrame, viewer_id: int | None) -> bool:
    """Whether ``viewer_id`` names a staff row with role ``admin`` (one-row lookup)."""
    if viewer_id is None:
        return False
    hit = staff.filter((F.col("id") == F.lit(viewer_id)) & (F.col("role") == "admin")).limit(1)
    return len(hit.collect()) > 0


def visible_sales(tickets: DataFrame, staff: DataFrame, viewer_id: int) -> DataFrame:
    """An admin sees every ticket; anyone else only the tickets they created."""
    rows = tickets if viewer_is_admin(staff, viewer_id) else tickets.filter(
        F.col("created_by") == F.lit(viewer_id)
    )
    return rows.select("id", "invoice_no", "created_by", "created_at", "status", "total")


def ticket_headers(tickets: DataFrame, staff: DataFrame, payment_meta: DataFrame) -> DataFrame:
    """Tickets of known sellers with seller_name and, where recorded, payment amounts."""
    sellers = staff.select(F.col("id").alias("created_by"),
                           F.col("display_name").alias("seller_name"))
    meta = payment_meta.select(F.col("sale_id").alias("id"), "cash_received", "change_due",
                               "paid_amount")
    return tickets.join(sellers, "created_by", "inner").join(meta, "id", "left").select(
        "id", "invoice_no", "created_at", "status", "payment_method", "subtotal", "discount",
        "total", "seller_name", "cash_received", "change_due", "paid_amount",
    )


def ticket_line_amounts(lines: DataFrame, sale_ids: DataFrame | None = None) -> DataFrame:
    """Lines with exact amount and print position (by name_snap, then id) per sale."""
    if sale_ids is not None:
        lines = lines.join(sale_ids.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
    w = Window.partitionBy("sale_id").orderBy(F.col("name_snap").asc(), F.col("id").asc())
    return lines.select(
        "id", "sale_id", F.row_number().over(w).cast("int").alias("line_no"), "name_snap",
        "barcode_snap", "qty", "price_snap",
        (F.col("qty") * F.col("price_snap")).cast("decimal(25,5)").alias("amount"),
    )


def ticket_documents(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One document per header with its lines as a print-ordered list and their total.

    Lines are grouped per sale before the join, so each header meets one row; a ticket's
    line list is bounded by its cart, never by the size of the table.
    """
    grouped = ticket_line_amounts(lines).groupBy(F.col("sale_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct(
            "line_no", "name_snap", "barcode_snap", "qty", "price_snap", "amount"
        ))).alias("lines"),
        F.sum("amount").alias("items_total"),
    )
    empty = F.array().cast(f"array<{LINE_STRUCT}>")
    return headers.join(grouped, "id", "left").select(
        *headers.columns,
        F.coalesce(F.col("lines"), empty).alias("lines"),
        F.coalesce(F.col("items_total"), F.lit(0)).cast("decimal(35,5)").alias("items_total"),
    )
