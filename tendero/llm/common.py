"""Helpers shared by the text operators: stored intermediate tables and batch sizes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.session import fresh_folder

#: Rows handed to a Python worker at once; texts can be long, so batches stay short.
BATCH_ROWS = "1000"


def short_batches(spark: SparkSession) -> None:
    """Keep Arrow batches short in this session, so that a batch of long texts fits in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can read, whichever executors
    are lost meanwhile, and the plan above is computed once.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int = 7) -> DataFrame:
    """About ``size`` rows, never more, chosen by a hash of ``key`` (the same on each run).

    The share to keep follows from the row count, so no task ever sorts the whole table.
    """
    total = max(rows.count(), 1)
    share = min(1.0, 0.9 * size / total)
    place = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return rows.where(place < F.lit(int(share * 1_000_000) + 1)).limit(size)


def with_other_columns(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on ``docs``, returned with the columns of ``docs``.

    Columns that aren't ``used`` get plain names meanwhile, so none clashes with a name in ``work``.
    """
    names = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in used}
    renamed = docs.select(*used, *[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    return work(renamed).select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])
