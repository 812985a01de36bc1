"""Shared pieces of the jobs: reading a folder and data-derived default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.dates import as_date, local_day, local_month
from tendero.sources.store import Store

DEFAULT_TZ = "UTC"


def store(spark: SparkSession, root: str) -> Store:
    return Store(spark, root)


def latest_business_day(tickets: DataFrame, tz: str = DEFAULT_TZ) -> dt.date:
    """The business day of the newest ticket: "today" for dashboards over a data folder."""
    value = tickets.agg(F.max(local_day(F.col("created_at"), tz)).alias("d")).first()["d"]
    if value is None:
        raise ValueError("no tickets to take a business day from")
    return value


def latest_month(tickets: DataFrame, tz: str = DEFAULT_TZ) -> str:
    """``YYYY-MM`` of the newest ticket."""
    value = tickets.agg(F.max(local_month(F.col("created_at"), tz)).alias("m")).first()["m"]
    if value is None:
        raise ValueError("no tickets to take a month from")
    return value


def day_or_latest(tickets: DataFrame, as_of: dt.date | str | None, tz: str) -> dt.date:
    return latest_business_day(tickets, tz) if as_of is None else as_date(as_of)


# DuckDB expression of the same default, for the reference SQL of the jobs.
LATEST_DAY_SQL = "(SELECT CAST(max(created_at AT TIME ZONE 'UTC') AS DATE) FROM tickets)"
LATEST_MONTH_SQL = "(SELECT strftime(max(created_at AT TIME ZONE 'UTC'), '%Y-%m') FROM tickets)"


def write_tables(spark, name: str, tables: dict, out: str | None = None) -> str:
    """Write each frame to ``<folder>/<table>`` (a fresh shared folder unless ``out``
    is given) and return the folder. Existing tables under ``out`` are replaced."""
    from tendero.session import fresh_folder

    folder = (out or fresh_folder(spark, name)).rstrip("/")
    for table, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{table}")
    return folder
