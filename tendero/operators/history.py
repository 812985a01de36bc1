"""What past sales and edits did: prices that were due, and how stock moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.operators.masterdata import versions_at
from tendero.operators.sequence import prefix_before
from tendero.session import cut_lineage


def price_audit(tickets: DataFrame, lines: DataFrame, history: DataFrame) -> DataFrame:
    """Sold lines whose price was not the one in force at that moment.

    Covers lines of every ticket that exists, whatever its status. ``price_due`` is null if the
    product is missing or was created later. ``overcharged`` is negative if too little was
    charged, and null without a price due.
    """
    sold = lines.join(tickets.select(F.col("id").alias("_ticket"), F.col("created_at").alias("at")),
                      F.col("sale_id") == F.col("_ticket"))
    priced = versions_at(sold.select(F.col("id").alias("line_id"), "sale_id", "product_id", "at", "qty", "price_snap"),
                         history, ["price"])
    due = F.col("version.price")
    return priced.filter(~due.eqNullSafe(F.col("price_snap"))).select(
        "line_id", "sale_id", "product_id", F.col("at").alias("sold_at"), F.col("version.seq").alias("seq"),
        due.alias("price_due"), "price_snap",
        (F.col("qty") * (F.col("price_snap") - due)).cast("decimal(38,5)").alias("overcharged"))


def stock_card(products: DataFrame, tickets: DataFrame, lines: DataFrame, history: DataFrame) -> DataFrame:
    """Each sale and edit that moved a product's stock, in order, with the balance after it.

    A product opens with its stored stock. A sale takes its quantity, an edit sets the stock. At
    equal times edits come first, by seq, then sales by line id. The balance before an entry is
    what the last edit before it set, less everything sold in between, so two running sums
    per product give it without a task that goes through a whole product.
    """
    stored = products.select(F.col("id").alias("product_id"), F.col("stock").alias("_opening"))
    when = tickets.select(F.col("id").alias("_ticket"), F.col("created_at").alias("at"))
    zero = F.lit(0).cast("decimal(38,3)")
    none = F.lit(None).cast("decimal(38,3)")
    sales = lines.join(when, F.col("sale_id") == F.col("_ticket")).select(
        F.lit("sale").alias("kind"), F.col("id").alias("ref_id"), "product_id", "at",
        F.col("qty").cast("decimal(38,3)").alias("_sold"), none.alias("_set"))
    edits = history.filter(F.col("id").isNotNull() & F.col("seq").isNotNull()).select(
        F.lit("edit").alias("kind"), F.col("seq").alias("ref_id"), F.col("id").alias("product_id"),
        F.col("valid_from").alias("at"), zero.alias("_sold"), F.col("stock").cast("decimal(38,3)").alias("_set"))
    entries = sales.unionByName(edits).join(stored, "product_id").withColumn("_one", F.lit(1).cast("bigint"))
    numbered = cut_lineage(prefix_before(entries, ["product_id"], ["at", "kind", "ref_id"], F.date_trunc("day", "at"),
                                         {"_before": ("sum", "_one"), "_sold_before": ("sum", "_sold")}))
    marked = numbered.withColumn("_edit", F.when(F.col("kind") == "edit", F.struct("_before", "_set", "_sold_before")))
    based = prefix_before(marked, ["product_id"], ["_before"], F.floor(F.col("_before") / 4096), {"_last": ("max", "_edit")})
    balance = F.when(F.col("_last").isNull(), F.col("_opening") - F.col("_sold_before")).otherwise(
        F.col("_last._set") - (F.col("_sold_before") - F.col("_last._sold_before")))
    after = F.coalesce(F.col("_set"), F.col("_was") - F.col("_sold"))
    return based.withColumn("_was", balance).select(
        "kind", "ref_id", "product_id", (F.col("_before") + 1).alias("entry_no"), "at",
        (after - F.col("_was")).cast("decimal(38,3)").alias("change"), after.cast("decimal(38,3)").alias("balance"))
