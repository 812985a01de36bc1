"""Till, session and receipt jobs over a data folder.

Jobs whose results rest on scan normalisation have no SQL twin; they are tested against
a plain-Python replay of the same rules instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import tickets as K
from tendero.operators import tills as P
from tendero.plans.common import DEFAULT_TZ, LATEST_DAY_SQL, day_or_latest, store, write_tables

# Default viewer of the row-level access job: the staff member with id 2.
DEFAULT_VIEWER = 2


def ingest_scan_requests(spark: SparkSession, root: str) -> DataFrame:
    return P.ingest_scan_requests(store(spark, root)["scan_requests"])


def normalize_scans(spark: SparkSession, root: str) -> DataFrame:
    return P.normalize_scans(store(spark, root)["scan_requests"])


def ingest_checkout_requests(spark: SparkSession, root: str) -> DataFrame:
    return P.ingest_checkout_requests(store(spark, root)["checkout_requests"])


def admit_requests(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    return P.admit_requests(s["scan_requests"], s["checkout_requests"], s["pos_sessions"],
                            s["staff"])


ADMIT_REQUESTS_SQL = """
WITH r AS (
  SELECT DISTINCT 'scan' AS kind, id, pos_id, actor_id FROM scan_requests
  UNION ALL
  SELECT DISTINCT 'checkout', id, pos_id, actor_id FROM checkout_requests)
SELECT r.kind, r.id,
  CASE WHEN s.id IS NULL OR NOT s.active THEN 'invalid_session'
       WHEN r.actor_id IS NOT NULL AND r.actor_id <> s.employee_id
            AND NOT EXISTS (SELECT 1 FROM staff a WHERE a.id = r.actor_id AND a.role = 'admin')
       THEN 'not_owner' END AS reason
FROM r LEFT JOIN pos_sessions s ON s.id = r.pos_id
"""


def resolve_scans(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    return P.resolve_scans_report(P.ingest_scan_requests(s["scan_requests"]), s["products"])


def admit_scans(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    candidates = P.accepted_scans(s["scan_requests"], s["pos_sessions"], s["staff"],
                                  s["products"])
    return P.admit_scans(candidates, s["products"])


def scan_to_cart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay every scan; write the cart table and the rejected scans, return the carts."""
    s = store(spark, root)
    carts, rejected = P.scan_to_cart(s["scan_requests"], s["pos_sessions"], s["staff"],
                                     s["products"])
    folder = write_tables(spark, "scan-to-cart", {"cart_items": carts, "rejected_scans": rejected},
                          out)
    return spark.read.parquet(f"{folder}/cart_items")


def scan_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Scans that added nothing to a cart, with the first reason that applies."""
    s = store(spark, root)
    _, rejected = P.scan_to_cart(s["scan_requests"], s["pos_sessions"], s["staff"],
                                 s["products"])
    return rejected


def cart_snapshot(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    carts, _ = P.scan_to_cart(s["scan_requests"], s["pos_sessions"], s["staff"], s["products"])
    return P.cart_snapshot(carts, s["products"])


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    carts, _ = P.scan_to_cart(s["scan_requests"], s["pos_sessions"], s["staff"], s["products"])
    tenders = P.ingest_checkout_requests(s["checkout_requests"])
    return P.cart_totals(P.cart_snapshot(carts, s["products"]), tenders)


def current_session(spark: SparkSession, root: str) -> DataFrame:
    return P.current_session(store(spark, root)["pos_sessions"])


CURRENT_SESSION_SQL = """
SELECT employee_id, arg_max(id, (created_at, id)) AS pos_id, max(created_at) AS created_at
FROM pos_sessions WHERE active GROUP BY employee_id
"""


def supersede_sessions(spark: SparkSession, root: str) -> DataFrame:
    return P.supersede_sessions(store(spark, root)["pos_sessions"])


SUPERSEDE_SESSIONS_SQL = """
WITH l AS (
  SELECT employee_id, max(created_at) AS mc FROM pos_sessions GROUP BY employee_id),
n AS (
  SELECT s.employee_id, max(s.id) AS mid FROM pos_sessions s
  JOIN l ON l.employee_id = s.employee_id AND s.created_at = l.mc GROUP BY s.employee_id),
j AS (
  SELECT s.*, (s.id = n.mid) AS newest FROM pos_sessions s JOIN n USING (employee_id))
SELECT id, employee_id, created_at, (active AND newest) AS active,
       ((active AND newest) <> active) AS changed
FROM j
"""


def open_sessions(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    return P.open_sessions(s["pos_sessions"], s["staff"])


OPEN_SESSIONS_SQL = """
SELECT p.id, p.employee_id, p.created_at, s.display_name, s.email
FROM pos_sessions p JOIN staff s ON s.id = p.employee_id WHERE p.active
"""


def employee_dashboard(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                       tz: str = DEFAULT_TZ, out: str | None = None) -> DataFrame:
    """Session and sales of the day per employee; writes this and everyone's latest tickets."""
    s = store(spark, root)
    day = day_or_latest(s["tickets"], as_of, tz)
    board, recent = P.employee_dashboard(s["pos_sessions"], s["tickets"], s["staff"], day, tz)
    write_tables(spark, "employee-dashboard", {"board": board, "recent_sales": recent}, out)
    return board


EMPLOYEE_DASHBOARD_SQL = f"""
WITH cur AS ({CURRENT_SESSION_SQL}),
day AS (
  SELECT s.id AS employee_id, CAST(count(t.id) AS BIGINT) AS sales_count,
         CAST(coalesce(sum(t.total), 0) AS DECIMAL(18,2)) AS amount
  FROM staff s LEFT JOIN tickets t
    ON t.created_by = s.id AND t.status = 'PAID'
   AND CAST(t.created_at AT TIME ZONE 'UTC' AS DATE) = {LATEST_DAY_SQL}
  GROUP BY s.id)
SELECT d.employee_id, c.pos_id, c.created_at AS pos_created_at, d.sales_count, d.amount
FROM day d LEFT JOIN cur c USING (employee_id)
"""


def visible_sales(spark: SparkSession, root: str, viewer_id: int = DEFAULT_VIEWER) -> DataFrame:
    s = store(spark, root)
    return K.visible_sales(s["tickets"], s["staff"], viewer_id)


VISIBLE_SALES_SQL = f"""
SELECT id, invoice_no, created_by, created_at, status, total FROM tickets
WHERE created_by = {DEFAULT_VIEWER}
   OR EXISTS (SELECT 1 FROM staff WHERE id = {DEFAULT_VIEWER} AND role = 'admin')
"""


def ticket_headers(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    return K.ticket_headers(s["tickets"], s["staff"], s["payment_meta"])


TICKET_HEADERS_SQL = """
SELECT t.id, t.invoice_no, t.created_at, t.status, t.payment_method, t.subtotal, t.discount,
       t.total, s.display_name AS seller_name, m.cash_received, m.change_due, m.paid_amount
FROM tickets t JOIN staff s ON s.id = t.created_by
LEFT JOIN payment_meta m ON m.sale_id = t.id
"""


def ticket_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    return K.ticket_line_amounts(store(spark, root)["ticket_lines"])


TICKET_LINE_AMOUNTS_SQL = """
SELECT id, sale_id,
       CAST(row_number() OVER (PARTITION BY sale_id ORDER BY name_snap, id) AS INTEGER)
         AS line_no,
       name_snap, barcode_snap, qty, price_snap,
       CAST(qty * price_snap AS DECIMAL(25,5)) AS amount
FROM ticket_lines
"""


def ticket_documents(spark: SparkSession, root: str, viewer_id: int | None = None) -> DataFrame:
    s = store(spark, root)
    headers = K.ticket_headers(s["tickets"], s["staff"], s["payment_meta"])
    if viewer_id is not None:
        visible = K.visible_sales(s["tickets"], s["staff"], viewer_id).select("id")
        headers = headers.join(visible, "id", "left_semi")
    return K.ticket_documents(headers, s["ticket_lines"])


TICKET_DOCUMENTS_SQL = f"""
WITH h AS ({TICKET_HEADERS_SQL}),
l AS ({TICKET_LINE_AMOUNTS_SQL}),
g AS (
  SELECT sale_id,
         list({{'line_no': line_no, 'name_snap': name_snap, 'barcode_snap': barcode_snap,
                'qty': qty, 'price_snap': price_snap, 'amount': amount}} ORDER BY line_no)
           AS lines,
         sum(amount) AS items_total
  FROM l GROUP BY sale_id)
SELECT h.*, coalesce(g.lines, []) AS lines,
       CAST(coalesce(g.items_total, 0) AS DECIMAL(35,5)) AS items_total
FROM h LEFT JOIN g ON g.sale_id = h.id
"""
