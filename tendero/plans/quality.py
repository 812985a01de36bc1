"""Data-quality and cleaning jobs over a data folder, with the SQL of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import cleaning, quality
from tendero.plans.common import store
from tendero.sources.schemas import TABLES


def load_store(spark: SparkSession, root: str) -> DataFrame:
    """Read all twelve tables with their declared schema and report rule breaks."""
    return quality.load_report(store(spark, root).tables())


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(store(spark, root).tables())


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(store(spark, root).tables())


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(store(spark, root).tables())


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    cleaned = cleaning.clean_products(store(spark, root)["product_changes"])
    return cleaned.select(*cleaning.PRODUCT_OUTPUT)


def _constraint_sql() -> str:
    parts = []
    for name in quality.CONSTRAINT_TABLES:
        spec = TABLES[name]
        for col in spec.required:
            parts.append(f"SELECT '{name}' AS \"table\", {spec.key} AS row_id, "
                         f"'not_null:{col}' AS rule FROM {name} WHERE {col} IS NULL")
        for col, domain in quality.DOMAINS.get(name, {}).items():
            values = ", ".join(f"'{v}'" for v in domain)
            parts.append(f"SELECT '{name}', {spec.key}, 'domain:{col}' FROM {name} "
                         f"WHERE {col} IS NOT NULL AND {col} NOT IN ({values})")
        for fld in spec.schema.fields:
            if hasattr(fld.dataType, "scale"):
                limit = 10 ** (12 - fld.dataType.scale)
                parts.append(f"SELECT '{name}', {spec.key}, 'precision:{fld.name}' FROM {name} "
                             f"WHERE abs({fld.name}) >= {limit}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _orphan_sql() -> str:
    parts = []
    for child, col, parent in quality.ORPHAN_REFERENCES:
        key, pkey = TABLES[child].key, TABLES[parent].key
        parts.append(
            f"SELECT DISTINCT '{child}' AS child_table, '{col}' AS fk_column, c.{key} AS row_id, "
            f"c.{col} AS missing_id FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{col})"
        )
    return "\nUNION ALL\n".join(parts)


def _duplicate_sql() -> str:
    keys = list(quality.UNIQUE_KEYS) + [(n, s.key) for n, s in TABLES.items()]
    parts = [
        f"SELECT '{t}' AS \"table\", '{c}' AS key_column, CAST({c} AS VARCHAR) AS key_value, "
        f"count(*) AS copies FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t, c in keys
    ]
    return "\nUNION ALL\n".join(parts)


def _load_sql() -> str:
    parts = []
    for name, spec in TABLES.items():
        nulls = " OR ".join(f"{c} IS NULL" for c in spec.required)
        dup = (f"count(*) FILTER (WHERE (SELECT count(*) FROM {name} d "
               f"WHERE d.{spec.key} = t.{spec.key}) > 1)" if spec.unique_first else "0")
        bad_terms = [
            f"(t.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
            f"WHERE p.{TABLES[parent].key} = t.{col}))"
            for col, parent in spec.references.items()
        ]
        bad = f"count(*) FILTER (WHERE {' OR '.join(bad_terms)})" if bad_terms else "0"
        parts.append(
            f"SELECT '{name}' AS \"table\", CAST(count(*) AS BIGINT) AS rows_read, "
            f"CAST(count(*) FILTER (WHERE {nulls}) AS BIGINT) AS null_violations, "
            f"CAST({dup} AS BIGINT) AS duplicate_keys, CAST({bad} AS BIGINT) AS bad_references "
            f"FROM {name} t"
        )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()
ORPHAN_ROWS_SQL = _orphan_sql()
DUPLICATE_KEYS_SQL = _duplicate_sql()
LOAD_STORE_SQL = _load_sql()
