"""Sales, payment and profit reports, best-seller rankings and dashboard figures.

Design rules used throughout:

* Month and day scopes are half-open ranges of literal instants on ``created_at``, so
  they reach the Parquet scan as pushed filters.
* Line costs and amounts are summed before anything is joined to ticket headers, so a
  ticket's lines never multiply its total. Where headers and lines both feed one
  aggregate, they are unioned into one narrow frame and aggregated once instead of
  joined.
* Rankings are ``row_number`` over a total order with a unique final key; Catalyst turns
  a ``rank <= k`` filter into a partial top-k before the shuffle.
* "All time" reports are re-aggregated from the per-month aggregates, never from the
  raw lines a second time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.dates import (
    as_date,
    day_bounds,
    in_range,
    local_month,
    month_bounds,
    parse_month,
)
from tendero.session import cut_lineage

GENERAL = "general"


# ---------------------------------------------------------------- scopes

def paid(tickets: DataFrame) -> DataFrame:
    return tickets.filter(F.col("status") == "PAID")


def sales_in_month(tickets: DataFrame, month: str | None = None, tz: str = "UTC") -> DataFrame:
    """``PAID`` tickets of a calendar month in ``tz``; all of them without a valid month.

    A value shaped like ``YYYY-MM`` that names no month raises ValueError.
    """
    scope = paid(tickets)
    parsed = parse_month(month)
    if parsed is not None:
        scope = scope.filter(in_range(F.col("created_at"), month_bounds(*parsed, tz)))
    return scope


def sales_on_day(tickets: DataFrame, as_of: dt.date | str, tz: str = "UTC") -> DataFrame:
    """``PAID`` tickets whose created_at falls on the calendar day ``as_of`` in ``tz``."""
    bounds = day_bounds(as_date(as_of), tz)
    return paid(tickets).filter(in_range(F.col("created_at"), bounds))


def _lines_of(lines: DataFrame, scope: DataFrame) -> DataFrame:
    """Lines whose ticket is in ``scope`` (a semi join: lines are never multiplied)."""
    ids = scope.select(F.col("id").alias("sale_id"))
    return lines.join(ids, "sale_id", "left_semi")


def _rank_by(df: DataFrame, order: list[Column], k: int | None = None,
             partition: list[str] | None = None, name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        out = out.filter(F.col(name) <= k)
    return out


# ---------------------------------------------------------------- summaries

def _summary_frame(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate unioned (n, amount, cost) contributions into the summary columns."""
    agg = parts.groupBy(*keys).agg(
        F.sum("n").alias("total_sales"),
        F.sum("amount").alias("total_amount"),
        F.sum("cost").alias("cost"),
    )
    return _finish_summary(agg, keys)


def _finish_summary(agg: DataFrame, keys: list[str]) -> DataFrame:
    n = F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint")
    amount = F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(18,2)")
    cost = F.coalesce(F.col("cost"), F.lit(0))
    average = F.when(n > 0, F.round(amount / n, 2)).otherwise(F.lit(0))
    return agg.select(
        *keys,
        n.alias("total_sales"),
        amount.alias("total_amount"),
        average.cast("decimal(18,2)").alias("average_ticket"),
        (amount - cost).cast("decimal(38,5)").alias("gross_profit"),
    )


def _summary_parts(scope: DataFrame, scoped_lines: DataFrame, keys: list[str]) -> DataFrame:
    heads = scope.select(
        *keys,
        F.lit(1).cast("bigint").alias("n"),
        F.col("total").cast("decimal(12,2)").alias("amount"),
        F.lit(0).cast("decimal(25,5)").alias("cost"),
    )
    costs = scoped_lines.select(
        *keys,
        F.lit(0).cast("bigint").alias("n"),
        F.lit(0).cast("decimal(12,2)").alias("amount"),
        (F.col("qty") * F.col("cost_snap")).cast("decimal(25,5)").alias("cost"),
    )
    return heads.unionByName(costs)


def sales_summary(tickets: DataFrame, lines: DataFrame, month: str | None = None,
                  tz: str = "UTC") -> DataFrame:
    """One row: total_sales, total_amount, average_ticket, gross_profit.

    gross_profit is after ticket discounts: the sum of totals minus the cost of the
    lines of those tickets. A ticket without lines costs 0; empty scope gives zeros.
    """
    scope = sales_in_month(tickets, month, tz)
    parts = _summary_parts(scope, _lines_of(lines, scope), [])
    agg = parts.agg(
        F.sum("n").alias("total_sales"),
        F.sum("amount").alias("total_amount"),
        F.sum("cost").alias("cost"),
    )
    return _finish_summary(agg, [])


def payment_mix(tickets: DataFrame, month: str | None = None, tz: str = "UTC") -> DataFrame:
    """Count (``total``) and amount of paid tickets per payment method, largest first."""
    scope = sales_in_month(tickets, month, tz)
    agg = scope.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total"), F.sum("total").cast("decimal(18,2)").alias("amount")
    )
    ranked = _rank_by(agg, [F.col("amount").desc(), F.col("payment_method").asc()])
    return ranked.select("payment_method", "total", "amount", F.col("rank").cast("int"))


# ---------------------------------------------------------------- best sellers

def _product_sums(scoped_lines: DataFrame, keys: list[str]) -> DataFrame:
    return scoped_lines.groupBy(*keys, "name_snap", "barcode_snap").agg(
        F.sum("qty").alias("qty_sold"),
        F.sum(F.col("qty") * F.col("price_snap")).alias("amount"),
        F.sum(F.col("qty") * (F.col("price_snap") - F.col("cost_snap"))).alias("profit"),
    )


def top_products_by_qty(tickets: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """All-time paid units per (name_snap, barcode_snap), the k largest, ranked."""
    scoped = _lines_of(lines, paid(tickets))
    sums = scoped.groupBy("name_snap", "barcode_snap").agg(F.sum("qty").alias("qty_sold"))
    ranked = _rank_by(
        sums,
        [F.col("qty_sold").desc(), F.col("name_snap").asc(), F.col("barcode_snap").asc()],
        k,
    )
    return ranked.select(
        "name_snap", "barcode_snap", F.col("qty_sold").cast("decimal(38,3)").alias("qty_sold"),
        F.col("rank").cast("int"),
    )


def top_seller_share(tickets: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    """The top sellers with ``share`` = 100 × qty_sold / max(largest qty_sold, 1)."""
    top = top_products_by_qty(tickets, lines, k)
    largest = F.max("qty_sold").over(Window.partitionBy())
    denom = F.greatest(largest.cast("double"), F.lit(1.0))
    return top.select(
        "name_snap", "barcode_snap", "qty_sold",
        (F.lit(100.0) * F.col("qty_sold").cast("double") / denom).alias("share"),
        "rank",
    )


def _revenue_columns() -> list[Column]:
    return [
        "name_snap", "barcode_snap",
        F.col("qty_sold").cast("decimal(38,3)").alias("qty_sold"),
        F.col("amount").cast("decimal(38,5)").alias("amount"),
        F.col("profit").cast("decimal(38,5)").alias("profit"),
        F.col("rank").cast("int").alias("rank"),
    ]


def _revenue_order() -> list[Column]:
    return [F.col("amount").desc(), F.col("name_snap").asc(), F.col("barcode_snap").asc()]


def top_products_by_revenue(tickets: DataFrame, lines: DataFrame, month: str | None = None,
                            tz: str = "UTC", k: int = 10) -> DataFrame:
    """Best sellers by revenue before discounts, with units and profit, ranked 1..k."""
    scope = sales_in_month(tickets, month, tz)
    sums = _product_sums(_lines_of(lines, scope), [])
    return _rank_by(sums, _revenue_order(), k).select(*_revenue_columns())


def approx_top_sellers(tickets: DataFrame, lines: DataFrame, support: float = 0.0075) -> DataFrame:
    """Heavy hitters by paid units: groups holding at least ``support`` of all units.

    The per-group sums come from a partial (map-side) aggregate, so the only rows that
    cross the network are one partial sum per group and task; the estimate is exact,
    which satisfies any error bound. Groups below ``support`` of the total are dropped,
    and the total comes from the grouped frame, not from a second pass over the lines.
    """
    scoped = _lines_of(lines, paid(tickets))
    sums = cut_lineage(
        scoped.groupBy("name_snap", "barcode_snap").agg(F.sum("qty").alias("est")))
    total = sums.agg(F.sum("est")).first()[0] or 0
    kept = sums.filter(F.col("est") >= F.lit(total) * F.lit(support))
    ranked = _rank_by(
        kept, [F.col("est").desc(), F.col("name_snap").asc(), F.col("barcode_snap").asc()]
    )
    return ranked.select(
        "name_snap", "barcode_snap", F.col("est").cast("decimal(38,3)").alias("est"),
        F.col("rank").cast("int"),
    )


# ---------------------------------------------------------------- per month, one job

def _paid_with_month(tickets: DataFrame, tz: str) -> DataFrame:
    return paid(tickets).withColumn("month", local_month(F.col("created_at"), tz))


def _lines_with_month(lines: DataFrame, months: DataFrame) -> DataFrame:
    heads = months.select(F.col("id").alias("sale_id"), "month")
    return lines.join(heads, "sale_id", "inner")


def monthly_summary(tickets: DataFrame, lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """sales_summary for every month with paid tickets plus the ``general`` row."""
    months = _paid_with_month(tickets, tz)
    parts = _summary_parts(months, _lines_with_month(lines, months), ["month"])
    per_month = parts.groupBy("month").agg(
        F.sum("n").alias("total_sales"),
        F.sum("amount").alias("total_amount"),
        F.sum("cost").alias("cost"),
    )
    overall = per_month.agg(
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("cost").alias("cost"),
    ).select(F.lit(GENERAL).alias("month"), "*")
    return _finish_summary(per_month.unionByName(overall), ["month"])


def monthly_payment_mix(tickets: DataFrame, tz: str = "UTC") -> DataFrame:
    """payment_mix for every month and for ``general``, ranked within each month."""
    months = _paid_with_month(tickets, tz)
    per_month = months.groupBy("month", "payment_method").agg(
        F.count(F.lit(1)).alias("total"), F.sum("total").alias("amount")
    )
    overall = per_month.groupBy("payment_method").agg(
        F.sum("total").alias("total"), F.sum("amount").alias("amount")
    ).select(F.lit(GENERAL).alias("month"), "payment_method", "total", "amount")
    both = per_month.unionByName(overall)
    ranked = _rank_by(both, [F.col("amount").desc(), F.col("payment_method").asc()],
                      partition=["month"])
    return ranked.select(
        "month", "payment_method", F.col("total").cast("bigint"),
        F.col("amount").cast("decimal(18,2)"), F.col("rank").cast("int"),
    )


def monthly_top_products(tickets: DataFrame, lines: DataFrame, tz: str = "UTC",
                         k: int = 10) -> DataFrame:
    """top_products_by_revenue for every month and for ``general`` in one job."""
    months = _paid_with_month(tickets, tz)
    per_month = _product_sums(_lines_with_month(lines, months), ["month"])
    overall = per_month.groupBy("name_snap", "barcode_snap").agg(
        F.sum("qty_sold").alias("qty_sold"), F.sum("amount").alias("amount"),
        F.sum("profit").alias("profit"),
    ).select(F.lit(GENERAL).alias("month"), "*")
    both = per_month.unionByName(overall)
    ranked = _rank_by(both, _revenue_order(), k, partition=["month"])
    cols = _revenue_columns()
    return ranked.select("month", cols[-1], *cols[:-1])


# ---------------------------------------------------------------- dashboards

def dashboard_cards(products: DataFrame, tickets: DataFrame, staff: DataFrame,
                    as_of: dt.date | str, tz: str = "UTC", horizon_days: int = 7) -> DataFrame:
    """The five admin figures in one row, from one aggregate over three narrow inputs.

    Only active products count in the product figures; stock equal to the minimum is
    low; expired goods count as expiring; the horizon is ``as_of + horizon_days``.
    """
    day = as_date(as_of)
    horizon = day + dt.timedelta(days=horizon_days)
    zero_money = F.lit(0).cast("decimal(12,2)")
    active = F.col("active")
    prod = products.select(
        F.when(active, 1).otherwise(0).cast("bigint").alias("a"),
        F.when(active & (F.col("stock") <= F.col("stock_min")), 1).otherwise(0).cast("bigint")
        .alias("b"),
        F.when(active & F.col("expires_at").isNotNull() & (F.col("expires_at") <= F.lit(horizon)),
               1).otherwise(0).cast("bigint").alias("c"),
        zero_money.alias("d"),
        F.lit(0).cast("bigint").alias("e"),
    )
    today = sales_on_day(tickets, day, tz).select(
        *[F.lit(0).cast("bigint").alias(x) for x in "abc"],
        F.col("total").cast("decimal(12,2)").alias("d"),
        F.lit(0).cast("bigint").alias("e"),
    )
    users = staff.select(
        *[F.lit(0).cast("bigint").alias(x) for x in "abc"],
        zero_money.alias("d"),
        F.when(F.col("active"), 1).otherwise(0).cast("bigint").alias("e"),
    )
    agg = prod.unionByName(today).unionByName(users).agg(
        *[F.sum(x).alias(x) for x in "abcde"]
    )
    return agg.select(
        F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("active_products"),
        F.coalesce(F.col("b"), F.lit(0)).cast("bigint").alias("low_stock"),
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("expiring"),
        F.coalesce(F.col("d"), F.lit(0)).cast("decimal(18,2)").alias("sales_today"),
        F.coalesce(F.col("e"), F.lit(0)).cast("bigint").alias("active_users"),
    )


def employee_day_summary(tickets: DataFrame, staff: DataFrame, as_of: dt.date | str,
                         tz: str = "UTC") -> DataFrame:
    """Every staff row with the count and amount of their paid tickets on ``as_of``."""
    per_seller = sales_on_day(tickets, as_of, tz).groupBy("created_by").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("total").alias("amount")
    )
    people = staff.select(F.col("id").alias("employee_id"))
    joined = people.join(per_seller, people.employee_id == per_seller.created_by, "left")
    return joined.select(
        "employee_id",
        F.coalesce(F.col("sales_count"), F.lit(0)).cast("bigint").alias("sales_count"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )


def recent_sales_per_employee(tickets: DataFrame, k: int = 10) -> DataFrame:
    """Each seller's k latest tickets of any status, newest first (ties: larger id)."""
    ranked = _rank_by(
        tickets, [F.col("created_at").desc(), F.col("id").desc()], k, partition=["created_by"]
    )
    return ranked.select(
        F.col("created_by").alias("employee_id"), F.col("rank").cast("int"), "id", "invoice_no",
        "total", "payment_method", "created_at",
    )


# ---------------------------------------------------------------- ledgers

def _count_lines(items: DataFrame, key: str, heads: DataFrame, head_key: str) -> DataFrame:
    """Line count and quantity per head, for a small (top-k) set of heads only."""
    ids = F.broadcast(heads.select(F.col(head_key).alias(key)))
    return items.join(ids, key, "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("items_count"), F.sum("qty").alias("total_qty")
    )


def sales_ledger(tickets: DataFrame, lines: DataFrame, staff: DataFrame,
                 k: int = 100) -> DataFrame:
    """The k latest tickets of any status with seller name and line count.

    The top k is taken before any line is touched; only the lines of those k tickets
    are counted, through a broadcast of at most k ids.
    """
    sellers = staff.select(F.col("id").alias("created_by"),
                           F.col("display_name").alias("seller_name"))
    named = tickets.join(sellers, "created_by", "inner")
    top = _rank_by(named, [F.col("created_at").desc(), F.col("id").desc()], k)
    counts = _count_lines(lines, "sale_id", top, "id")
    out = top.join(counts, top.id == counts.sale_id, "left")
    return out.select(
        "id", "invoice_no", "created_at", "status", "payment_method", "subtotal", "discount",
        "total", "seller_name",
        F.coalesce(F.col("items_count"), F.lit(0)).cast("bigint").alias("items_count"),
        F.col("rank").cast("int"),
    )


def movement_ledger(movements: DataFrame, items: DataFrame, staff: DataFrame,
                    k: int = 100) -> DataFrame:
    """The k latest journal entries with author, line count and total quantity."""
    authors = staff.select(F.col("id").alias("created_by"), F.col("display_name").alias("author"))
    named = movements.join(authors, "created_by", "inner")
    top = _rank_by(named, [F.col("created_at").desc(), F.col("ref_id").desc()], k)
    counts = _count_lines(items, "movement_id", top, "id")
    out = top.join(counts, top.id == counts.movement_id, "left")
    return out.select(
        "ref_id", "type", "created_at", "note", "author",
        F.coalesce(F.col("items_count"), F.lit(0)).cast("bigint").alias("items_count"),
        F.coalesce(F.col("total_qty"), F.lit(0)).cast("decimal(22,3)").alias("total_qty"),
        F.col("rank").cast("int"),
    )
