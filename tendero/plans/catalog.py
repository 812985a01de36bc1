"""Catalog jobs over a data folder, with the DuckDB SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import catalog as C
from tendero.plans.common import store, write_tables

# Default search text of the jobs: a word common in a liquor store's catalog.
DEFAULT_QUERY = "ron"


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    return C.product_catalog_frame(s["products"], s["categories"], s["brands"], s["providers"])


_CATALOG_SQL = """
  SELECT p.*, c.name AS category_name, b.name AS brand_name, v.name AS supplier_name
  FROM products p
  LEFT JOIN categories c ON c.id = p.category_id
  LEFT JOIN brands b ON b.id = p.brand_id
  LEFT JOIN providers v ON v.id = p.supplier_id
"""


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.product_catalog(_catalog(spark, root))


PRODUCT_CATALOG_SQL = f"""
SELECT id, barcode, name, price, stock, active, category_name, brand_name, supplier_name,
       CAST(row_number() OVER (ORDER BY created_at DESC, name, id) AS BIGINT) AS rank
FROM ({_CATALOG_SQL})
"""


def search_products(spark: SparkSession, root: str, q: str = DEFAULT_QUERY,
                    limit: int = 24) -> DataFrame:
    return C.search_products(_catalog(spark, root), q, limit)


SEARCH_PRODUCTS_SQL = f"""
WITH m AS (
  SELECT * FROM ({_CATALOG_SQL})
  WHERE active AND (coalesce(name, '') ILIKE '%{DEFAULT_QUERY}%'
    OR coalesce(barcode, '') ILIKE '%{DEFAULT_QUERY}%'
    OR coalesce(category_name, '') ILIKE '%{DEFAULT_QUERY}%'
    OR coalesce(brand_name, '') ILIKE '%{DEFAULT_QUERY}%'
    OR coalesce(supplier_name, '') ILIKE '%{DEFAULT_QUERY}%')),
r AS (SELECT *, row_number() OVER (ORDER BY stock DESC, name, id) AS rank FROM m)
SELECT id, name, barcode, stock, price, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 24
"""


def filter_catalog(spark: SparkSession, root: str, q: str = DEFAULT_QUERY,
                   out: str | None = None) -> DataFrame:
    """Products the admin filter keeps; writes them and their number."""
    kept = C.filter_catalog(_catalog(spark, root), q)
    folder = write_tables(spark, "filter-catalog",
                          {"products": kept, "kept": C.count_rows(kept, "kept")}, out)
    return spark.read.parquet(f"{folder}/products")


FILTER_CATALOG_SQL = f"""
SELECT id, name, barcode, active FROM ({_CATALOG_SQL})
WHERE contains(lower(coalesce(name, '')), '{DEFAULT_QUERY}')
   OR contains(lower(coalesce(barcode, '')), '{DEFAULT_QUERY}')
   OR contains(lower(coalesce(category_name, '')), '{DEFAULT_QUERY}')
   OR contains(lower(coalesce(brand_name, '')), '{DEFAULT_QUERY}')
   OR contains(lower(coalesce(supplier_name, '')), '{DEFAULT_QUERY}')
"""


def product_availability(spark: SparkSession, root: str) -> DataFrame:
    return C.product_availability(_catalog(spark, root))


PRODUCT_AVAILABILITY_SQL = f"""
SELECT id,
  CASE WHEN stock > 0 THEN 'Disponible' ELSE 'Agotado' END AS availability,
  CASE WHEN active THEN 'Activo' ELSE 'Inactivo' END AS status,
  CASE WHEN coalesce(category_name, '') = '' THEN 'Sin categoria' ELSE category_name END
    AS category_name,
  CASE WHEN coalesce(brand_name, '') = '' THEN 'Sin marca' ELSE brand_name END AS brand_name,
  CASE WHEN coalesce(supplier_name, '') = '' THEN 'Sin proveedor' ELSE supplier_name END
    AS supplier_name
FROM ({_CATALOG_SQL})
"""


def low_stock_products(spark: SparkSession, root: str) -> DataFrame:
    return C.low_stock_products(store(spark, root)["products"])


LOW_STOCK_PRODUCTS_SQL = """
SELECT id, name, barcode, stock, stock_min, active FROM products WHERE stock <= stock_min
"""


def next_expiring(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    return C.next_expiring(store(spark, root)["products"], k)


NEXT_EXPIRING_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY expires_at, id) AS rn
  FROM products WHERE expires_at IS NOT NULL)
SELECT CAST(rn AS INTEGER) AS rank, id, name, barcode, expires_at FROM r WHERE rn <= 8
"""


def list_catalogs(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    return C.list_catalogs(s["categories"], s["brands"], s["providers"])


LIST_CATALOGS_SQL = """
WITH u AS (
  SELECT 'category' AS kind, id, name, active FROM categories
  UNION ALL SELECT 'brand', id, name, active FROM brands
  UNION ALL SELECT 'supplier', id, name, active FROM providers)
SELECT kind, id, name, active,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY name, id) AS INTEGER) AS rank
FROM u
"""


def list_users(spark: SparkSession, root: str) -> DataFrame:
    return C.list_users(store(spark, root)["staff"])


LIST_USERS_SQL = """
SELECT id, display_name, email, role, active, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC, display_name, id) AS INTEGER) AS rank
FROM staff
"""


def product_labels(spark: SparkSession, root: str) -> DataFrame:
    return C.product_labels(store(spark, root)["products"])


PRODUCT_LABELS_SQL = """
SELECT id, name, barcode,
       CASE WHEN qr_payload IS NULL OR qr_payload = '' THEN 'PROD:' || barcode
            ELSE qr_payload END AS payload
FROM products
"""
