"""Till sessions, scan requests and carts.

A scan request goes through: de-duplication by id, admission against its till session,
barcode normalisation, resolution to one active product, and the stock cap. Because
scanning reserves nothing and stock does not fall while scanning, the n-th accepted
scan of a product in a cart passes exactly when ``n <= stock``. So the cart itself is a
plain count per (pos_id, product_id) capped at ``floor(stock)``; only the list of
rejected scans needs each scan's position, which ``sequence_numbers`` computes without
sorting a hot cart in one task.

Batch contract: every scan is checked against the stored stock, and checkouts are not
applied between scans (see ``checkout`` for the stock authority at checkout time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions.numbers import to_decimal_strict
from tendero.functions.scan import normalized_barcode, stripped_text
from tendero.functions.text import strip_ws
from tendero.operators import reports
from tendero.operators.sequence import sequence_numbers
from tendero.session import cut_lineage

INVALID_SESSION = "invalid_session"
NOT_OWNER = "not_owner"
NOT_FOUND = "not_found"
NO_STOCK = "no_stock"
INVALID_AMOUNT = "invalid_amount"


# ---------------------------------------------------------------- requests

def distinct_requests(requests: DataFrame, key: str = "id") -> DataFrame:
    """One row per request id; redelivered copies are identical, so any copy is kept."""
    return requests.dropDuplicates([key])


def ingest_scan_requests(scans: DataFrame) -> DataFrame:
    """Typed scans: stored columns plus ``stripped`` (what the till receives) and
    ``barcode`` (the normalised code, null for blank text)."""
    ing = distinct_requests(scans).withColumn("stripped", stripped_text(F.col("qr_text")))
    return ing.select(
        "id", "ts", "received_at", "pos_id", "actor_id", "stripped",
        normalized_barcode(F.col("stripped")).alias("barcode"),
    )


def normalize_scans(scans: DataFrame) -> DataFrame:
    """Scan id and the barcode its text names."""
    return ingest_scan_requests(scans).select("id", "barcode")


def ingest_checkout_requests(checkouts: DataFrame) -> DataFrame:
    """Typed tenders: method (``CASH`` when missing), exact amounts, strict confirmation.

    Amount texts that are not numbers become null and the row carries
    ``invalid_amount``; blank amounts are 0.00.
    """
    ing = distinct_requests(checkouts)
    method = F.when(
        F.col("payment_method").isNull() | (F.col("payment_method") == ""), F.lit("CASH")
    ).otherwise(strip_ws(F.col("payment_method")))
    discount = to_decimal_strict(F.col("discount"), 2)
    cash = to_decimal_strict(F.col("cash_received"), 2)
    out = ing.select(
        "id", "ts", "received_at", "pos_id", "actor_id",
        method.alias("method"),
        discount.alias("discount"),
        cash.alias("cash_received"),
        F.coalesce(F.col("qr_confirmed") == "1", F.lit(False)).alias("qr_confirmed"),
    )
    return out.withColumn(
        "reason",
        F.when(F.col("discount").isNull() | F.col("cash_received").isNull(),
               F.lit(INVALID_AMOUNT)),
    )


# ---------------------------------------------------------------- admission

def admission_reason(requests: DataFrame, sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """Add ``reason``: ``invalid_session``, ``not_owner`` or null (admitted).

    The session must exist and be active; a non-null actor must own it or be an admin.
    A null actor (a phone) skips the owner rule; the actor's own active flag is ignored.
    """
    sess = sessions.select(
        F.col("id").alias("_sid"), F.col("employee_id").alias("_owner"),
        F.col("active").alias("_sactive"),
    )
    admins = staff.filter(F.col("role") == "admin").select(
        F.col("id").alias("_admin_id"), F.lit(True).alias("_is_admin")
    )
    joined = requests.join(sess, requests.pos_id == sess._sid, "left").join(
        admins, F.col("actor_id") == F.col("_admin_id"), "left"
    )
    reason = (
        F.when(F.col("_sid").isNull() | ~F.coalesce(F.col("_sactive"), F.lit(False)),
               F.lit(INVALID_SESSION))
        .when(F.col("actor_id").isNotNull() & (F.col("actor_id") != F.col("_owner"))
              & F.col("_is_admin").isNull(), F.lit(NOT_OWNER))
    )
    return joined.withColumn("reason", reason).drop(
        "_sid", "_owner", "_sactive", "_admin_id", "_is_admin"
    )


def admit_requests(scans: DataFrame, checkouts: DataFrame, sessions: DataFrame,
                   staff: DataFrame) -> DataFrame:
    """kind, id, reason for every distinct scan and checkout request."""
    reqs = (
        distinct_requests(scans).select(F.lit("scan").alias("kind"), "id", "pos_id", "actor_id")
        .unionByName(distinct_requests(checkouts).select(
            F.lit("checkout").alias("kind"), "id", "pos_id", "actor_id"))
    )
    return admission_reason(reqs, sessions, staff).select("kind", "id", "reason")


# ---------------------------------------------------------------- resolution

def resolve_scans(ingested: DataFrame, products: DataFrame) -> DataFrame:
    """Add product_id and matched_by: a barcode match wins, else the payload match with
    the lowest product id. Only active products match; comparisons are exact.

    Two equi-joins replace the ``barcode = x OR qr_payload = y`` lookup, which would
    otherwise be a nested-loop join. The payload side is de-duplicated first.
    """
    active = products.filter(F.col("active"))
    by_barcode = active.select(F.col("barcode").alias("_b"), F.col("id").alias("_bid"))
    by_payload = (
        active.filter(F.col("qr_payload").isNotNull())
        .groupBy(F.col("qr_payload").alias("_p"))
        .agg(F.min("id").alias("_pid"))
    )
    t = ingested.withColumn("_t", strip_ws(F.col("stripped")))
    joined = t.join(by_barcode, t.barcode == by_barcode._b, "left").join(
        by_payload, F.col("_t") == by_payload._p, "left"
    )
    return joined.withColumn(
        "product_id", F.coalesce(F.col("_bid"), F.col("_pid"))
    ).withColumn(
        "matched_by",
        F.when(F.col("_bid").isNotNull(), F.lit("barcode"))
        .when(F.col("_pid").isNotNull(), F.lit("payload")),
    ).drop("_t", "_b", "_bid", "_p", "_pid")


def resolve_scans_report(ingested: DataFrame, products: DataFrame) -> DataFrame:
    resolved = resolve_scans(ingested, products)
    return resolved.select(
        "id", "product_id", "matched_by",
        F.when(F.col("product_id").isNull(), F.lit(NOT_FOUND)).alias("reason"),
    )


def judged_scans(scans: DataFrame, sessions: DataFrame, staff: DataFrame,
                 products: DataFrame) -> DataFrame:
    """Distinct scans with admission reason, product_id and the reason so far."""
    ingested = ingest_scan_requests(scans)
    admitted = admission_reason(ingested, sessions, staff)
    resolved = resolve_scans(admitted, products)
    return resolved.withColumn(
        "reason",
        F.coalesce(F.col("reason"), F.when(F.col("product_id").isNull(), F.lit(NOT_FOUND))),
    )


def _with_stock(df: DataFrame, products: DataFrame) -> DataFrame:
    stock = products.select(F.col("id").alias("product_id"), F.col("stock").alias("_stock"))
    return df.join(stock, "product_id", "inner")


def admit_scans(candidates: DataFrame, products: DataFrame) -> DataFrame:
    """Number admitted, resolved scans per (pos_id, product_id) in (ts, id) order and
    pass the n-th one while ``n <= stock``; late scans take their place by ts."""
    numbered = sequence_numbers(
        _with_stock(candidates, products), ["pos_id", "product_id"], "ts", "id"
    )
    passed = F.col("n") <= F.col("_stock")
    return numbered.select(
        "id", "pos_id", "product_id", "n", passed.alias("passed"),
        F.when(~passed, F.lit(NO_STOCK)).alias("reason"),
    )


def _capped_counts(candidates: DataFrame, products: DataFrame) -> DataFrame:
    counts = candidates.groupBy("pos_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    capped = _with_stock(counts, products).select(
        "pos_id", "product_id",
        F.least(F.col("_n"), F.floor(F.col("_stock")).cast("bigint")).alias("qty"),
    )
    return capped.filter(F.col("qty") > 0).select(
        "pos_id", "product_id", F.col("qty").cast("int")
    )


def scan_to_cart(scans: DataFrame, sessions: DataFrame, staff: DataFrame,
                 products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay all scans into carts. Returns ``(carts, rejected)``.

    carts: pos_id, product_id, qty for every line with at least one unit.
    rejected: id, pos_id, product_id, reason for each scan that added nothing, with the
    first reason of ``invalid_session``, ``not_owner``, ``not_found``, ``no_stock``.
    """
    # Both outputs read the judged scans; materialise them once in the shared checkpoint
    # folder instead of normalising every scan twice.
    judged = cut_lineage(judged_scans(scans, sessions, staff, products))
    candidates = judged.filter(F.col("reason").isNull()).select("id", "ts", "pos_id", "product_id")
    carts = _capped_counts(candidates, products)
    early = judged.filter(F.col("reason").isNotNull()).select(
        "id", "pos_id", "product_id", "reason"
    )
    capped = admit_scans(candidates, products).filter(~F.col("passed")).select(
        "id", "pos_id", "product_id", "reason"
    )
    return carts, early.unionByName(capped)


def accepted_scans(scans: DataFrame, sessions: DataFrame, staff: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Distinct scans that are admitted and resolved: id, ts, pos_id, product_id."""
    judged = judged_scans(scans, sessions, staff, products)
    return judged.filter(F.col("reason").isNull()).select("id", "ts", "pos_id", "product_id")


def merge_cart(base: DataFrame, new_scans: DataFrame, products: DataFrame) -> DataFrame:
    """Add newly admitted, resolved scans to an existing cart table.

    A new scan passes when the cart's units (base plus earlier passing new scans) plus
    one stay within stock, so a line gains ``max(0, min(new, floor(stock) - base))``
    units. Lines with no units do not exist.
    """
    counts = new_scans.groupBy("pos_id", "product_id").agg(F.count(F.lit(1)).alias("_new"))
    both = base.select("pos_id", "product_id", F.col("qty").cast("bigint").alias("_base")).join(
        counts, ["pos_id", "product_id"], "full"
    )
    with_stock = _with_stock(both, products)
    b = F.coalesce(F.col("_base"), F.lit(0))
    room = F.greatest(F.floor(F.col("_stock")).cast("bigint") - b, F.lit(0))
    added = F.least(F.coalesce(F.col("_new"), F.lit(0)), room)
    merged = with_stock.select("pos_id", "product_id", (b + added).alias("qty"))
    return merged.filter(F.col("qty") > 0).select("pos_id", "product_id", F.col("qty").cast("int"))


# ---------------------------------------------------------------- cart views

def cart_snapshot(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines at today's price, inactive products included, numbered by name."""
    from pyspark.sql import Window

    prod = products.select(
        F.col("id").alias("product_id"), "name", "barcode", "price", "active"
    )
    lines = carts.join(prod, "product_id", "inner")
    w = Window.partitionBy("pos_id").orderBy(F.col("name").asc(), F.col("product_id").asc())
    return lines.select(
        "pos_id", "product_id", F.row_number().over(w).cast("int").alias("line_no"), "name",
        "barcode", "price", "active", F.col("qty").cast("int"),
        (F.col("price") * F.col("qty").cast("int")).cast("decimal(23,2)").alias("subtotal"),
    )


def latest_tender(tenders: DataFrame) -> DataFrame:
    """Per pos_id, the checkout with the latest (ts, id)."""
    best = tenders.groupBy("pos_id").agg(
        F.max(F.struct("ts", "id", "method", "discount", "cash_received")).alias("_t")
    )
    return best.select(
        "pos_id", F.col("_t.method").alias("method"), F.col("_t.discount").alias("discount"),
        F.col("_t.cash_received").alias("cash_received"),
    )


def cart_totals(snapshot: DataFrame, tenders: DataFrame) -> DataFrame:
    """Per cart: subtotal, payable after discount (floored at 0) and cash change."""
    sub = snapshot.groupBy("pos_id").agg(F.sum("subtotal").alias("subtotal"))
    joined = sub.join(latest_tender(tenders), "pos_id", "left")
    payable = F.greatest(
        F.col("subtotal") - F.coalesce(F.col("discount"), F.lit(0)), F.lit(0)
    ).cast("decimal(23,2)")
    change = F.when(
        F.col("method") == "CASH", F.greatest(F.col("cash_received") - payable, F.lit(0))
    ).otherwise(F.lit(0))
    return joined.select(
        "pos_id", F.col("subtotal").cast("decimal(23,2)").alias("subtotal"),
        payable.alias("payable"), change.cast("decimal(23,2)").alias("change"),
    )


# ---------------------------------------------------------------- sessions

def current_session(sessions: DataFrame) -> DataFrame:
    """Each employee's newest active session (ties: larger id)."""
    best = sessions.filter(F.col("active")).groupBy("employee_id").agg(
        F.max(F.struct("created_at", "id")).alias("_s")
    )
    return best.select("employee_id", F.col("_s.id").alias("pos_id"),
                       F.col("_s.created_at").alias("created_at"))


def supersede_sessions(sessions: DataFrame) -> DataFrame:
    """Close every session that has a later opening by the same employee.

    The newest session keeps its stored flag, so nothing is reopened; ``changed`` marks
    the rows whose flag moved. Applying it twice gives the same result.
    """
    latest = sessions.groupBy("employee_id").agg(
        F.max(F.struct("created_at", "id")).alias("_s")
    )
    joined = sessions.join(latest, "employee_id", "inner")
    newest = (F.col("created_at") == F.col("_s.created_at")) & (F.col("id") == F.col("_s.id"))
    active = F.col("active") & newest
    return joined.select(
        "id", "employee_id", "created_at", active.alias("active"),
        (active != F.col("active")).alias("changed"),
    )


def open_sessions(sessions: DataFrame, staff: DataFrame) -> DataFrame:
    """Active sessions whose owner is a staff row, with the owner's name and email."""
    people = staff.select(F.col("id").alias("employee_id"), "display_name", "email")
    return sessions.filter(F.col("active")).join(people, "employee_id", "inner").select(
        "id", "employee_id", "created_at", "display_name", "email"
    )


def employee_dashboard(sessions: DataFrame, tickets: DataFrame, staff: DataFrame,
                       as_of: dt.date | str, tz: str = "UTC",
                       k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Home screen for all staff: current session and today's paid count and amount.

    Returns ``(dashboard, recent)`` where recent holds each employee's k latest tickets.
    """
    current = current_session(sessions).select(
        "employee_id", "pos_id", F.col("created_at").alias("pos_created_at")
    )
    day = reports.employee_day_summary(tickets, staff, as_of, tz)
    board = day.join(current, "employee_id", "left").select(
        "employee_id", "pos_id", "pos_created_at", "sales_count", "amount"
    )
    return board, reports.recent_sales_per_employee(tickets, k)
