"""Report jobs over a data folder, each with the DuckDB SQL that states its result.

Every job takes ``(spark, root)`` and optional business parameters. Without a month a
report covers all time; without ``as_of`` a dashboard shows the business day of the
newest ticket. The SQL constants compute the same rows with the default parameters over
views named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import inventory, reports
from tendero.plans.common import DEFAULT_TZ, LATEST_DAY_SQL, day_or_latest, store


def sales_summary(spark: SparkSession, root: str, month: str | None = None,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    s = store(spark, root)
    return reports.sales_summary(s["tickets"], s["ticket_lines"], month, tz)


SALES_SUMMARY_SQL = """
WITH scope AS (SELECT id, total FROM tickets WHERE status = 'PAID'),
agg AS (
  SELECT count(*) AS n, coalesce(sum(total), 0) AS amount,
         CAST(round(coalesce(sum(total), 0) * 100) AS HUGEINT) AS cents FROM scope),
cost AS (
  SELECT coalesce(sum(qty * cost_snap), 0) AS cost FROM ticket_lines
  WHERE sale_id IN (SELECT id FROM scope))
SELECT CAST(n AS BIGINT) AS total_sales,
       CAST(amount AS DECIMAL(18,2)) AS total_amount,
       CAST(CASE WHEN n = 0 THEN 0
            ELSE CAST((cents * 2 + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 END
            AS DECIMAL(18,2)) AS average_ticket,
       CAST(amount - cost AS DECIMAL(38,5)) AS gross_profit
FROM agg, cost
"""


def sales_in_month(spark: SparkSession, root: str, month: str | None = None,
                   tz: str = DEFAULT_TZ) -> DataFrame:
    return reports.sales_in_month(store(spark, root)["tickets"], month, tz)


SALES_IN_MONTH_SQL = "SELECT * FROM tickets WHERE status = 'PAID'"


def sales_on_day(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                 tz: str = DEFAULT_TZ) -> DataFrame:
    tickets = store(spark, root)["tickets"]
    return reports.sales_on_day(tickets, day_or_latest(tickets, as_of, tz), tz)


SALES_ON_DAY_SQL = f"""
SELECT * FROM tickets
WHERE status = 'PAID' AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) = {LATEST_DAY_SQL}
"""


def payment_mix(spark: SparkSession, root: str, month: str | None = None,
                tz: str = DEFAULT_TZ) -> DataFrame:
    return reports.payment_mix(store(spark, root)["tickets"], month, tz)


PAYMENT_MIX_SQL = """
SELECT payment_method, CAST(count(*) AS BIGINT) AS total,
       CAST(sum(total) AS DECIMAL(18,2)) AS amount,
       CAST(row_number() OVER (ORDER BY sum(total) DESC, payment_method) AS INTEGER) AS rank
FROM tickets WHERE status = 'PAID' GROUP BY payment_method
"""


def top_products_by_qty(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    s = store(spark, root)
    return reports.top_products_by_qty(s["tickets"], s["ticket_lines"], k)


_PAID_LINES = """
  SELECT l.* FROM ticket_lines l
  WHERE l.sale_id IN (SELECT id FROM tickets WHERE status = 'PAID')
"""

TOP_PRODUCTS_BY_QTY_SQL = f"""
WITH g AS (
  SELECT name_snap, barcode_snap, sum(qty) AS qty_sold FROM ({_PAID_LINES})
  GROUP BY name_snap, barcode_snap),
r AS (
  SELECT *, row_number() OVER (ORDER BY qty_sold DESC, name_snap,
                               barcode_snap) AS rank FROM g)
SELECT name_snap, barcode_snap, CAST(qty_sold AS DECIMAL(38,3)) AS qty_sold,
       CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 5
"""


def top_seller_share(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    s = store(spark, root)
    return reports.top_seller_share(s["tickets"], s["ticket_lines"], k)


TOP_SELLER_SHARE_SQL = f"""
WITH t AS ({TOP_PRODUCTS_BY_QTY_SQL})
SELECT name_snap, barcode_snap, qty_sold,
       100.0 * CAST(qty_sold AS DOUBLE) / greatest(max(CAST(qty_sold AS DOUBLE)) OVER (), 1.0)
         AS share,
       rank
FROM t
"""


def top_products_by_revenue(spark: SparkSession, root: str, month: str | None = None,
                            tz: str = DEFAULT_TZ, k: int = 10) -> DataFrame:
    s = store(spark, root)
    return reports.top_products_by_revenue(s["tickets"], s["ticket_lines"], month, tz, k)


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH g AS (
  SELECT name_snap, barcode_snap, sum(qty) AS qty_sold, sum(qty * price_snap) AS amount,
         sum(qty * (price_snap - cost_snap)) AS profit
  FROM ({_PAID_LINES}) GROUP BY name_snap, barcode_snap),
r AS (
  SELECT *, row_number() OVER (ORDER BY amount DESC, name_snap,
                               barcode_snap) AS rank FROM g)
SELECT name_snap, barcode_snap, CAST(qty_sold AS DECIMAL(38,3)) AS qty_sold,
       CAST(amount AS DECIMAL(38,5)) AS amount, CAST(profit AS DECIMAL(38,5)) AS profit,
       CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10
"""


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    return reports.approx_top_sellers(s["tickets"], s["ticket_lines"])


def dashboard_cards(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                    tz: str = DEFAULT_TZ) -> DataFrame:
    s = store(spark, root)
    day = day_or_latest(s["tickets"], as_of, tz)
    return reports.dashboard_cards(s["products"], s["tickets"], s["staff"], day, tz)


DASHBOARD_CARDS_SQL = f"""
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM products WHERE active) AS active_products,
  (SELECT CAST(count(*) AS BIGINT) FROM products WHERE active AND stock <= stock_min)
    AS low_stock,
  (SELECT CAST(count(*) AS BIGINT) FROM products
   WHERE active AND expires_at IS NOT NULL AND expires_at <= {LATEST_DAY_SQL} + 7) AS expiring,
  (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) FROM tickets
   WHERE status = 'PAID' AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) = {LATEST_DAY_SQL})
    AS sales_today,
  (SELECT CAST(count(*) AS BIGINT) FROM staff WHERE active) AS active_users
"""


def employee_day_summary(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                         tz: str = DEFAULT_TZ) -> DataFrame:
    s = store(spark, root)
    day = day_or_latest(s["tickets"], as_of, tz)
    return reports.employee_day_summary(s["tickets"], s["staff"], day, tz)


EMPLOYEE_DAY_SUMMARY_SQL = f"""
SELECT s.id AS employee_id, CAST(count(t.id) AS BIGINT) AS sales_count,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(18,2)) AS amount
FROM staff s LEFT JOIN tickets t
  ON t.created_by = s.id AND t.status = 'PAID'
 AND CAST(t.created_at AT TIME ZONE 'UTC' AS DATE) = {LATEST_DAY_SQL}
GROUP BY s.id
"""


def recent_sales_per_employee(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.recent_sales_per_employee(store(spark, root)["tickets"], k)


RECENT_SALES_PER_EMPLOYEE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY created_by ORDER BY created_at DESC, id DESC) AS rn
  FROM tickets)
SELECT created_by AS employee_id, CAST(rn AS INTEGER) AS rank, id, invoice_no, total,
       payment_method, created_at
FROM r WHERE rn <= 10
"""


def sales_ledger(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    s = store(spark, root)
    return reports.sales_ledger(s["tickets"], s["ticket_lines"], s["staff"], k)


SALES_LEDGER_SQL = """
WITH named AS (
  SELECT t.*, s.display_name AS seller_name,
         row_number() OVER (ORDER BY t.created_at DESC, t.id DESC) AS rn
  FROM tickets t JOIN staff s ON s.id = t.created_by),
top AS (SELECT * FROM named WHERE rn <= 100)
SELECT id, invoice_no, created_at, status, payment_method, subtotal, discount, total,
       seller_name,
       CAST((SELECT count(*) FROM ticket_lines l WHERE l.sale_id = top.id) AS BIGINT)
         AS items_count,
       CAST(rn AS INTEGER) AS rank
FROM top
"""


def movement_ledger(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    s = store(spark, root)
    movements, items = inventory.post_movements(s["tickets"], s["ticket_lines"])
    return reports.movement_ledger(movements, items, s["staff"], k)


MOVEMENT_LEDGER_SQL = """
WITH named AS (
  SELECT t.id AS ref_id, t.created_at, t.invoice_no, s.display_name AS author,
         row_number() OVER (ORDER BY t.created_at DESC, t.id DESC) AS rn
  FROM tickets t JOIN staff s ON s.id = t.created_by),
top AS (SELECT * FROM named WHERE rn <= 100)
SELECT ref_id, 'EGRESO' AS type, created_at, 'Venta POS ' || invoice_no AS note, author,
       CAST((SELECT count(*) FROM ticket_lines l WHERE l.sale_id = top.ref_id) AS BIGINT)
         AS items_count,
       CAST((SELECT coalesce(sum(qty), 0) FROM ticket_lines l WHERE l.sale_id = top.ref_id)
            AS DECIMAL(22,3)) AS total_qty,
       CAST(rn AS INTEGER) AS rank
FROM top
"""


def monthly_payment_mix(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return reports.monthly_payment_mix(store(spark, root)["tickets"], tz)


_PAID_MONTHS = """
  SELECT *, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM tickets WHERE status = 'PAID'
"""

MONTHLY_PAYMENT_MIX_SQL = f"""
WITH m AS ({_PAID_MONTHS}),
g AS (
  SELECT month, payment_method, count(*) AS total, sum(total) AS amount
  FROM m GROUP BY month, payment_method
  UNION ALL
  SELECT 'general', payment_method, count(*), sum(total) FROM m GROUP BY payment_method)
SELECT month, payment_method, CAST(total AS BIGINT) AS total,
       CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(row_number() OVER (PARTITION BY month ORDER BY amount DESC, payment_method)
            AS INTEGER) AS rank
FROM g
"""


def monthly_top_products(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                         k: int = 10) -> DataFrame:
    s = store(spark, root)
    return reports.monthly_top_products(s["tickets"], s["ticket_lines"], tz, k)


MONTHLY_TOP_PRODUCTS_SQL = f"""
WITH m AS ({_PAID_MONTHS}),
l AS (SELECT l.*, m.month FROM ticket_lines l JOIN m ON m.id = l.sale_id),
g AS (
  SELECT month, name_snap, barcode_snap, sum(qty) AS qty_sold,
         sum(qty * price_snap) AS amount, sum(qty * (price_snap - cost_snap)) AS profit
  FROM l GROUP BY month, name_snap, barcode_snap
  UNION ALL
  SELECT 'general', name_snap, barcode_snap, sum(qty), sum(qty * price_snap),
         sum(qty * (price_snap - cost_snap))
  FROM l GROUP BY name_snap, barcode_snap),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY amount DESC,
           name_snap, barcode_snap) AS rank FROM g)
SELECT month, CAST(rank AS INTEGER) AS rank, name_snap, barcode_snap,
       CAST(qty_sold AS DECIMAL(38,3)) AS qty_sold, CAST(amount AS DECIMAL(38,5)) AS amount,
       CAST(profit AS DECIMAL(38,5)) AS profit
FROM r WHERE rank <= 10
"""

MONTHLY_SUMMARY_SQL = f"""
WITH m AS ({_PAID_MONTHS}),
c AS (
  SELECT m.month, sum(l.qty * l.cost_snap) AS cost
  FROM ticket_lines l JOIN m ON m.id = l.sale_id GROUP BY m.month),
g AS (
  SELECT month, count(*) AS n, sum(total) AS amount FROM m GROUP BY month
  UNION ALL SELECT 'general', count(*), sum(total) FROM m),
gc AS (
  SELECT month, cost FROM c UNION ALL SELECT 'general', sum(cost) FROM c),
j AS (
  SELECT g.month, g.n, g.amount, CAST(round(g.amount * 100) AS HUGEINT) AS cents,
         coalesce(gc.cost, 0) AS cost
  FROM g LEFT JOIN gc ON gc.month = g.month)
SELECT month, CAST(n AS BIGINT) AS total_sales, CAST(amount AS DECIMAL(18,2)) AS total_amount,
       CAST(CAST((cents * 2 + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
         AS average_ticket,
       CAST(amount - cost AS DECIMAL(38,5)) AS gross_profit
FROM j
"""
