"""Typed scans of the business tables.

``read_table`` checks the file schema against the declared one before reading, so a
missing or mistyped column fails the job instead of silently reading as null. A
``Store`` bundles the tables of one data folder by name and reads each lazily once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tendero.sources.schemas import TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Timestamps without zone are accepted as instants in UTC sessions.
    return isinstance(found, T.TimestampNTZType) and isinstance(declared, T.TimestampType)


def check_schema(spec: TableSpec, found: T.StructType) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for fld in spec.schema.fields:
        if fld.name not in by_name:
            problems.append(f"missing column {fld.name}")
        elif not _compatible(by_name[fld.name], fld.dataType):
            problems.append(
                f"column {fld.name} is {by_name[fld.name].simpleString()}, "
                f"declared {fld.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{spec.name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one business table with its declared column names and types."""
    spec = TABLES[name]
    path = table_path(root, name)
    found = spark.read.parquet(path).schema
    check_schema(spec, found)
    df = spark.read.schema(spec.schema).parquet(path)
    return df.select(*[f.name for f in spec.schema.fields])


class Store:
    """The business tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in TABLES}


def load_store(spark: SparkSession, root: str) -> Store:
    return Store(spark, root)
