"""Checkout on each micro-batch of checkout requests, carrying stock, carts and daily
invoice counts forward.

State lives in versioned folders keyed by batch id under ``out``: ``products``,
``cart_items``, ``sales``, ``sale_lines``, ``payment_meta`` and ``outcome``. Batch n
reads the newest versions from batches before n (or the opening tables) and writes its
own versions with overwrite, so a replay of batch n after a failure gives the same
result and never counts twice. Requests already judged in an earlier batch are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tendero.operators import checkout, inventory, tills
from tendero.session import cut_lineage
from tendero.streaming.sources import BATCH_COL, finished_batches

STATE_TABLES = ("products", "cart_items", "sales", "sale_lines", "payment_meta", "movements",
                "movement_items", "outcome")


def _version(spark: SparkSession, out: str, table: str, before: int) -> DataFrame | None:
    older = [b for b in finished_batches(spark, f"{out}/{table}") if b < before]
    if not older:
        return None
    return spark.read.parquet(f"{out}/{table}/{BATCH_COL}={older[-1]}")


def _all_before(spark: SparkSession, out: str, table: str, before: int) -> DataFrame | None:
    if not any(b < before for b in finished_batches(spark, f"{out}/{table}")):
        return None
    rows = spark.read.parquet(f"{out}/{table}")
    return rows.filter(F.col(BATCH_COL) < before).drop(BATCH_COL)


def start_checkout_stream(requests: DataFrame, carts: DataFrame, sessions: DataFrame,
                          staff: DataFrame, products: DataFrame, tickets: DataFrame,
                          lines: DataFrame, out: str, checkpoint: str, tz: str = "UTC",
                          qr_configured: bool = True) -> StreamingQuery:
    """Run the checkout flow on every micro-batch of ``requests`` (raw checkout rows)."""
    out = out.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stock = _version(spark, out, "products", batch_id) or products
        cart_now = _version(spark, out, "cart_items", batch_id) or carts
        posted = _all_before(spark, out, "sales", batch_id)
        posted_lines = _all_before(spark, out, "sale_lines", batch_id)
        judged = _all_before(spark, out, "outcome", batch_id)
        tenders = tills.ingest_checkout_requests(batch)
        if judged is not None:
            tenders = tenders.join(judged.select("id"), "id", "left_anti")
        tenders = cut_lineage(tenders)
        existing = tickets.select("id", "created_at")
        existing_lines = lines.select("id")
        if posted is not None:
            existing = existing.unionByName(posted.select("id", "created_at"))
            existing_lines = existing_lines.unionByName(posted_lines.select("id"))
        priced = cut_lineage(checkout.price_checkouts(tenders, cart_now, stock))
        validated = checkout.validate_checkouts(priced, sessions, staff, qr_configured)
        outcome, _ = checkout.allocate_stock(validated, cart_now, stock)
        outcome = cut_lineage(outcome)
        result = checkout.post_sales(outcome, priced, cart_now, stock, existing,
                                     existing_lines, tz)
        movements, items = inventory.post_movements(
            result["sales"].drop("checkout_id"), result["sale_lines"])
        tables = {
            "movements": movements,
            "movement_items": items,
            "sales": result["sales"],
            "sale_lines": result["sale_lines"],
            "payment_meta": result["payments"],
            "products": result["products"],
            "cart_items": checkout.clear_carts(cart_now, outcome, priced),
            "outcome": outcome,
        }
        # State first, outcome last: a batch counts as judged only once it is complete.
        for name in STATE_TABLES:
            tables[name].write.mode("overwrite").parquet(f"{out}/{name}/{BATCH_COL}={batch_id}")

    return (requests.writeStream.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(process).start())


def checkout_results(spark: SparkSession, out: str) -> DataFrame:
    """Outcome of every request judged so far: id, accepted, reason, batch_id, seq."""
    return spark.read.parquet(f"{out.rstrip('/')}/outcome")
