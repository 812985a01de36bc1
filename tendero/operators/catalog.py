"""Product catalog views: the joined catalog, search, filters, alerts and master lists.

The catalog joins products to three small dimension tables on their unique ids with
left joins, so a product is never dropped or repeated. The dimensions are bounded by the
size of the catalog; Spark picks a broadcast join when their measured size is under the
broadcast threshold and a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.text import label_payload, like_pattern, strip_text

NO_CATEGORY = "Sin categoria"
NO_BRAND = "Sin marca"
NO_SUPPLIER = "Sin proveedor"
IN_STOCK = "Disponible"
OUT_OF_STOCK = "Agotado"
ACTIVE_LABEL = "Activo"
INACTIVE_LABEL = "Inactivo"


def product_catalog_frame(products: DataFrame, categories: DataFrame, brands: DataFrame,
                          providers: DataFrame) -> DataFrame:
    """Products with category_name, brand_name and supplier_name (null when unmatched)."""
    cat = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    brand = brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name"))
    sup = providers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return (
        products.join(cat, "category_id", "left")
        .join(brand, "brand_id", "left")
        .join(sup, "supplier_id", "left")
    )


_SEARCH_FIELDS = ("name", "barcode", "category_name", "brand_name", "supplier_name")


def product_catalog(catalog: DataFrame) -> DataFrame:
    """All products, newest first, then by name and id; every active flag is ignored."""
    w = Window.orderBy(F.col("created_at").desc(), F.col("name").asc(), F.col("id").asc())
    return catalog.select(
        "id", "barcode", "name", "price", "stock", "active", "category_name", "brand_name",
        "supplier_name", F.row_number().over(w).cast("bigint").alias("rank"),
    )


def search_products(catalog: DataFrame, q: str | None, limit: int = 24) -> DataFrame:
    """Till search: active products whose five text fields match ``%q%``, ignoring case.

    Inside q, ``%`` and ``_`` are wildcards and every other character matches itself.
    Blank q gives no rows. Ordered by stock descending, then name, then id.
    """
    text = strip_text(q)
    if text == "":
        return catalog.limit(0).select(
            "id", "name", "barcode", "stock", "price", F.lit(0).cast("int").alias("rank")
        )
    pattern = like_pattern(text)
    hit = None
    for name in _SEARCH_FIELDS:
        cond = F.coalesce(F.col(name), F.lit("")).ilike(pattern)
        hit = cond if hit is None else (hit | cond)
    matches = catalog.filter(F.col("active") & hit)
    w = Window.orderBy(F.col("stock").desc(), F.col("name").asc(), F.col("id").asc())
    ranked = matches.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return ranked.select("id", "name", "barcode", "stock", "price", F.col("rank").cast("int"))


def filter_catalog(catalog: DataFrame, q: str | None) -> DataFrame:
    """Admin filter: literal, case-insensitive substring over the five fields.

    Inactive products are included and a blank q keeps every product. ``%`` and ``_``
    are ordinary characters here.
    """
    needle = strip_text(q).lower()
    kept = catalog
    if needle:
        hit = None
        for name in _SEARCH_FIELDS:
            cond = F.lower(F.coalesce(F.col(name), F.lit(""))).contains(F.lit(needle))
            hit = cond if hit is None else (hit | cond)
        kept = catalog.filter(hit)
    return kept.select("id", "name", "barcode", "active")


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def product_availability(catalog: DataFrame) -> DataFrame:
    """Staff catalog cards: availability, active label and dimension names with fallbacks."""
    def fallback(c: str, label: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(label)).otherwise(F.col(c))

    return catalog.select(
        "id",
        F.when(F.col("stock") > 0, IN_STOCK).otherwise(OUT_OF_STOCK).alias("availability"),
        F.when(F.col("active"), ACTIVE_LABEL).otherwise(INACTIVE_LABEL).alias("status"),
        fallback("category_name", NO_CATEGORY).alias("category_name"),
        fallback("brand_name", NO_BRAND).alias("brand_name"),
        fallback("supplier_name", NO_SUPPLIER).alias("supplier_name"),
    )


def low_stock_products(products: DataFrame) -> DataFrame:
    """Every product at or below its minimum stock, inactive ones included."""
    return products.filter(F.col("stock") <= F.col("stock_min")).select(
        "id", "name", "barcode", "stock", "stock_min", "active"
    )


def next_expiring(products: DataFrame, k: int = 8) -> DataFrame:
    """The k earliest expiry dates, expired and inactive products included."""
    w = Window.orderBy(F.col("expires_at").asc(), F.col("id").asc())
    ranked = (
        products.filter(F.col("expires_at").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )
    return ranked.select(F.col("rank").cast("int"), "id", "name", "barcode", "expires_at")


def list_catalogs(categories: DataFrame, brands: DataFrame, providers: DataFrame) -> DataFrame:
    """The three master lists by name (ties by id), inactive entries included."""
    parts = [
        categories.select(F.lit("category").alias("kind"), "id", "name", "active"),
        brands.select(F.lit("brand").alias("kind"), "id", "name", "active"),
        providers.select(F.lit("supplier").alias("kind"), "id", "name", "active"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("kind").orderBy(F.col("name").asc(), F.col("id").asc())
    return union.withColumn("rank", F.row_number().over(w).cast("int"))


def list_users(staff: DataFrame) -> DataFrame:
    """Staff newest first, then by name and id; no password data exists in the table."""
    w = Window.orderBy(F.col("created_at").desc(), F.col("display_name").asc(), F.col("id").asc())
    return staff.select(
        "id", "display_name", "email", "role", "active", "created_at",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def product_labels(products: DataFrame) -> DataFrame:
    """Label feed: name, barcode and the QR text (stored payload or ``PROD:<barcode>``)."""
    return products.select(
        "id", "name", "barcode", label_payload(F.col("qr_payload"), F.col("barcode")).alias("payload")
    )
