"""Master-data merge jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import cleaning, history, masterdata
from tendero.plans.common import store, write_tables
from tendero.sources.store import Store


def insert_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome of every create request (id null); writes the appended products table and
    the rejected requests."""
    s = store(spark, root)
    cleaned = cleaning.clean_products(s["product_changes"])
    result = masterdata.insert_products(s["products"], cleaned, s["categories"], s["brands"],
                                        s["providers"])
    folder = write_tables(spark, "insert-products", {
        "outcome": result["outcome"], "products": result["products"],
        "rejected": result["rejected"]}, out)
    return spark.read.parquet(f"{folder}/outcome")


def _edit_inputs(spark: SparkSession, root: str):
    s = store(spark, root)
    cleaned = cleaning.clean_products(s["product_changes"])
    return s, cleaned


def update_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome of every edit request (id set), applied in seq order; writes the updated
    products table and the rejected requests."""
    s, cleaned = _edit_inputs(spark, root)
    result = masterdata.update_products(s["products"], cleaned, s["categories"], s["brands"],
                                        s["providers"])
    folder = write_tables(spark, "update-products", result, out)
    return spark.read.parquet(f"{folder}/outcome")


def product_master_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The product table after applying every change request in seq order; writes the
    merged table and the rejected requests."""
    s, cleaned = _edit_inputs(spark, root)
    result = masterdata.product_master_merge(s["products"], cleaned, s["categories"],
                                             s["brands"], s["providers"])
    folder = write_tables(spark, "product-master-merge", result, out)
    return spark.read.parquet(f"{folder}/products").select(
        "id", "barcode", "name", "price", "stock", "active", "updated_at")


def _history(s: Store) -> DataFrame:
    cleaned = cleaning.clean_products(s["product_changes"])
    return masterdata.product_history(s["products"], cleaned, s["categories"], s["brands"], s["providers"])


def product_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of every product; writes the history table with all product fields."""
    folder = write_tables(spark, "product-history", {"history": _history(store(spark, root))}, out)
    return spark.read.parquet(f"{folder}/history").select(
        "id", "seq", "valid_from", "valid_to", "barcode", "name", "cost", "price", "active")


def price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sold lines that were charged another price than the one in force."""
    s = store(spark, root)
    return history.price_audit(s["tickets"], s["ticket_lines"], _history(s))


def stock_card(spark: SparkSession, root: str) -> DataFrame:
    """Every sale and edit that moved a product's stock, with the balance after it."""
    s = store(spark, root)
    return history.stock_card(s["products"], s["tickets"], s["ticket_lines"], _history(s))
