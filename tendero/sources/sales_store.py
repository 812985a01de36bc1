"""The month-partitioned sales store, and adding sales to it while others read it.

``write_sales_store`` lays out one folder per table and month. Later additions never touch
those files: a month that gains rows is written anew, old rows included, in a folder of its own.
Then one small list, which names the folder of every month of every table, is put in place by a
rename. Readers take the newest list, so they find every month as it was before or complete; an
addition that fails half-way leaves folders that no list names.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.functions.dates import local_month
from tendero.session import cut_lineage
from tendero.sources.schemas import PAYMENT_META, TICKET_LINES, TICKETS

UNKNOWN_MONTH = "unknown"
STORE_TABLES = {"tickets": TICKETS, "ticket_lines": TICKET_LINES, "payment_meta": PAYMENT_META}

#: Holds the lists, numbered from 1; the underscore hides it from Spark's readers.
LISTS = "_months"

Months = dict[str, dict[str, str]]


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def _list_numbers(spark: SparkSession, out: str) -> list[int]:
    fs, path = _file_system(spark, out)
    folder = path(f"{out}/{LISTS}")
    names = [one.getPath().getName() for one in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())


def written_months(spark: SparkSession, out: str, table: str) -> dict[str, str]:
    """The month folders of a table as ``write_sales_store`` laid them out, relative to ``out``."""
    fs, path = _file_system(spark, out)
    folder = path(f"{out}/{table}")
    names = [one.getPath().getName() for one in fs.listStatus(folder)] if fs.exists(folder) else []
    return {name[6:]: f"{table}/{name}" for name in names if name.startswith("month=")}


def listed_months(spark: SparkSession, out: str) -> Months | None:
    """The newest list: folder per table and month, or None if nothing was added yet."""
    numbers = _list_numbers(spark, out)
    if not numbers:
        return None
    text = spark.read.text(f"{out}/{LISTS}/{numbers[-1]}.json", wholetext=True).first().value
    return json.loads(text)


def put_list(spark: SparkSession, out: str, months: Months, after: int | None = None) -> None:
    """Make ``months`` what readers see from now on.

    ``after`` is the number of the list that it builds on. If another addition came first, this
    one ends with an error, and readers keep seeing the other.
    """
    fs, path = _file_system(spark, out)
    number = (max(_list_numbers(spark, out), default=0) if after is None else after) + 1
    draft = path(f"{out}/{LISTS}/_{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(months, sort_keys=True).encode()))
    stream.close()
    target = path(f"{out}/{LISTS}/{number}.json")
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another addition to {out} came first; add the rows again")


def rows_by_month(tickets: DataFrame, lines: DataFrame, meta: DataFrame) -> dict[str, DataFrame]:
    """The store's tables with ``month``, the UTC month of each row's ticket."""
    month = local_month(F.col("created_at"), "UTC")
    heads = tickets.withColumn("month", month)
    months = tickets.select(F.col("id").alias("_sid"), month.alias("_m")).dropDuplicates(["_sid"])

    def child(df: DataFrame) -> DataFrame:
        j = df.join(months, df.sale_id == months._sid, "left")
        return j.withColumn("month", F.coalesce(F.col("_m"), F.lit(UNKNOWN_MONTH))).drop(
            "_sid", "_m")

    return {"tickets": heads, "ticket_lines": child(lines), "payment_meta": child(meta)}


def write_sales_store(tickets: DataFrame, lines: DataFrame, meta: DataFrame, out: str
                      ) -> DataFrame:
    """Write the three tables under ``out``, each partitioned by the UTC month of its
    ticket (``unknown`` for lines or payments whose ticket is missing).

    Rows are gathered by month first, so a month has few files; large months are split
    over several tasks. Rerunning replaces the folders. Returns table, month, rows as read back from the written files.
    """
    spark, out = tickets.sparkSession, out.rstrip("/")
    for name, df in rows_by_month(tickets, lines, meta).items():
        df.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{out}/{name}")
    if listed_months(spark, out) is not None:  # readers follow the list of later additions
        put_list(spark, out, {name: written_months(spark, out, name) for name in STORE_TABLES})
    counts = [
        read_store_table(spark, out, name, keep_month=True).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "month", "rows")
        for name in STORE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def read_store_table(spark: SparkSession, out: str, name: str, keep_month: bool = False,
                     months: list[str] | None = None) -> DataFrame:
    """Read one table of a written sales store with its declared schema, all months or some."""
    out = out.rstrip("/")
    listed = listed_months(spark, out)
    found = written_months(spark, out, name) if listed is None else listed[name]
    rows = read_months(spark, out, name, {m: at for m, at in found.items() if months is None or m in months})
    return rows if keep_month else rows.drop("month")


def read_months(spark: SparkSession, out: str, name: str, folders: dict[str, str]) -> DataFrame:
    """Rows of a table from the folders of some months, with their ``month``."""
    schema = STORE_TABLES[name].schema
    if not folders:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("month", T.StringType())]))
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    month = F.regexp_extract(F.col("_metadata.file_path"), "/month=([^/]+)/", 1)
    return reader.parquet(*[f"{out}/{at}" for at in folders.values()]).select("*", month.alias("month"))


def add_sales(tickets: DataFrame, lines: DataFrame, meta: DataFrame, out: str) -> DataFrame:
    """Add tickets with their lines and payments to the store under ``out``.

    Only months that gain rows are rewritten. Tickets that the store holds already are left out
    with everything that belongs to them, so adding the same rows again changes nothing; so are
    lines and payments whose ticket isn't among ``tickets``. Returns table, month, rows_before and
    rows_added for every month in the store.
    """
    spark, out = tickets.sparkSession, out.rstrip("/")
    number = max(_list_numbers(spark, out), default=0)
    months = listed_months(spark, out) or {name: written_months(spark, out, name) for name in STORE_TABLES}
    counts = cut_lineage(_row_counts(spark, out, months))

    touched = [r.month for r in rows_by_month(tickets, lines, meta)["tickets"].select("month").distinct().collect()]
    held = read_store_table(spark, out, "tickets", months=touched).select(F.col("id").alias("_held"))
    fresh = cut_lineage(tickets.join(held, F.col("id") == F.col("_held"), "left_anti"))
    own = fresh.select(F.col("id").alias("_own"))
    lines, meta = (df.join(own, F.col("sale_id") == F.col("_own"), "left_semi") for df in (lines, meta))

    revision, changed = f"_revisions/{uuid.uuid4().hex}", {name: dict(found) for name, found in months.items()}
    for name, rows in rows_by_month(fresh, lines, meta).items():
        gaining = [r.month for r in rows.select("month").distinct().collect()]
        if gaining:
            whole = read_store_table(spark, out, name, keep_month=True, months=gaining).unionByName(rows)
            whole.hint("rebalance", "month").write.partitionBy("month").parquet(f"{out}/{revision}/{name}")
            changed[name].update({month: f"{revision}/{name}/month={month}" for month in gaining})
    if changed != months:
        put_list(spark, out, changed, number)
    after = _row_counts(spark, out, changed).withColumnRenamed("rows", "_after")
    rows_before = F.coalesce("rows", F.lit(0))
    return after.join(counts, ["table", "month"], "left").select(
        "table", "month", rows_before.alias("rows_before"), (F.col("_after") - rows_before).alias("rows_added"))


def _row_counts(spark: SparkSession, out: str, months: Months) -> DataFrame:
    counts = spark.createDataFrame([], "table string, month string, rows long")
    for name, found in months.items():
        if found:
            rows = read_months(spark, out, name, found).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
            counts = counts.unionByName(rows.select(F.lit(name).alias("table"), "month", "rows"))
    return counts
