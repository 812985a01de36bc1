"""Stock-journal jobs over a data folder, with the SQL of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import inventory
from tendero.plans.common import DEFAULT_TZ, LATEST_MONTH_SQL, latest_month, store, write_tables


def post_movements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The journal of all tickets: one outgoing entry per ticket with its line summary.
    Writes the entries and their lines."""
    s = store(spark, root)
    movements, items = inventory.post_movements(s["tickets"], s["ticket_lines"])
    write_tables(spark, "post-movements", {"movements": movements, "movement_items": items}, out)
    return inventory.journal_summary(movements, items)


POST_MOVEMENTS_SQL = """
SELECT t.id AS ref_id, 'EGRESO' AS type, 'sales' AS ref_table, t.created_by, t.created_at,
       'Venta POS ' || t.invoice_no AS note,
       CAST(count(l.id) AS BIGINT) AS items_count,
       CAST(coalesce(sum(l.qty), 0) AS DECIMAL(22,3)) AS total_qty
FROM tickets t LEFT JOIN ticket_lines l ON l.sale_id = t.id
GROUP BY t.id, t.created_by, t.created_at, t.invoice_no
"""


def purge_movements(spark: SparkSession, root: str, month: str | None = None,
                    tz: str = DEFAULT_TZ, out: str | None = None) -> DataFrame:
    """Counts of journal entries and lines removed for one month (default: the month of
    the newest ticket); writes the reduced journal and journal lines."""
    s = store(spark, root)
    movements, items = inventory.post_movements(s["tickets"], s["ticket_lines"])
    chosen = latest_month(s["tickets"], tz) if month is None else month
    kept, kept_items, counts = inventory.purge_movements(movements, items, chosen, tz)
    write_tables(spark, "purge-movements", {"movements": kept, "movement_items": kept_items},
                 out)
    return counts


PURGE_MOVEMENTS_SQL = f"""
WITH gone AS (
  SELECT id FROM tickets
  WHERE strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') = {LATEST_MONTH_SQL})
SELECT CAST((SELECT count(*) FROM gone) AS BIGINT) AS movements_deleted,
       CAST((SELECT count(*) FROM ticket_lines WHERE sale_id IN (SELECT id FROM gone))
            AS BIGINT) AS items_deleted
"""
