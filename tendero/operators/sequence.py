"""Skew-safe numbering of rows in time order within a key.

``row_number().over(partitionBy(key).orderBy(ts))`` sorts a whole key in one task, so a
key holding a third of all rows becomes one huge task. ``sequence_numbers`` splits every
key into time buckets instead:

1. count rows per (key, bucket) with a partial aggregate;
2. prefix-sum those counts over the buckets of each key (one row per bucket, small);
3. number rows within each (key, bucket) and add the bucket's offset.

The result equals the plain window, but no task sorts more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_COL = "_bucket"


def sequence_numbers(df: DataFrame, keys: list[str], ts_col: str, tie_col: str,
                     name: str = "n", bucket: str = "hour") -> DataFrame:
    """Add ``name``: 1, 2, ... within ``keys`` in (ts_col, tie_col) order."""
    with_bucket = df.withColumn(BUCKET_COL, F.date_trunc(bucket, F.col(ts_col)))
    bucket_keys = [*keys, BUCKET_COL]
    counts = with_bucket.groupBy(*bucket_keys).agg(F.count(F.lit(1)).alias("_cnt"))
    w_prev = (
        Window.partitionBy(*keys).orderBy(BUCKET_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *bucket_keys, F.coalesce(F.sum("_cnt").over(w_prev), F.lit(0)).alias("_off")
    )
    w_local = Window.partitionBy(*bucket_keys).orderBy(F.col(ts_col), F.col(tie_col))
    local = with_bucket.withColumn("_local", F.row_number().over(w_local))
    joined = local.join(offsets, bucket_keys, "inner")
    return joined.withColumn(name, (F.col("_local") + F.col("_off")).cast("bigint")).drop(
        BUCKET_COL, "_local", "_off"
    )


def range_bucket(df: DataFrame, col: str, buckets: int = 4096) -> Column:
    """``col`` rounded down to one of about ``buckets`` values evenly spread over its range."""
    low, high = df.agg(F.min(col), F.max(col)).first()
    if low is None:
        return F.col(col)
    width = (high - low) // buckets + 1
    return F.col(col) - F.pmod(F.col(col) - F.lit(low), F.lit(width))


def dense_numbers(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... over all rows in ``order_cols`` order, the first a whole number.

    Rows are numbered within value ranges; only one count per range meets in one task.
    """
    rows = df.withColumn(BUCKET_COL, range_bucket(df, order_cols[0]))
    before = Window.orderBy(BUCKET_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(BUCKET_COL).agg(F.count(F.lit(1)).alias("_cnt")).select(
        BUCKET_COL, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    own = Window.partitionBy(BUCKET_COL).orderBy(*order_cols)
    numbered = rows.withColumn("_local", F.row_number().over(own)).join(offsets, BUCKET_COL)
    return numbered.withColumn(name, (F.col("_local") + F.col("_off")).cast("bigint")).drop(
        BUCKET_COL, "_local", "_off")


def running_totals(df: DataFrame, keys: list[str], order_cols: list[str], ts_col: str,
                   values: dict[str, str], bucket: str = "hour") -> DataFrame:
    """Add, for each ``values`` entry ``out: src``, the sum of ``src`` over the earlier
    rows of the same key in ``order_cols`` order (exclusive prefix sum), skew-safe.

    ``ts_col`` must be the first of ``order_cols``; buckets are taken from it.
    """
    return prefix_before(df, keys, order_cols, F.date_trunc(bucket, F.col(ts_col)),
                         {out: ("sum", src) for out, src in values.items()})


def prefix_before(df: DataFrame, keys: list[str], order_cols: list[str], bucket: Column,
                  values: dict[str, tuple[str, str]]) -> DataFrame:
    """Add, for each ``values`` entry ``out: (fn, src)`` with fn ``sum`` or ``max``, the
    aggregate of ``src`` over the rows of the same key that come strictly earlier in
    ``order_cols`` order.

    ``bucket`` must not decrease along ``order_cols`` within a key. Rows are aggregated
    per (key, bucket) first; earlier buckets contribute through a prefix over those
    small aggregates and the current bucket through a window over its own rows only, so
    a hot key is spread over many tasks.
    """
    agg = {"sum": F.sum, "max": F.max}
    with_bucket = df.withColumn(BUCKET_COL, bucket)
    bucket_keys = [*keys, BUCKET_COL]
    per_bucket = with_bucket.groupBy(*bucket_keys).agg(
        *[agg[fn](src).alias(f"_b_{out}") for out, (fn, src) in values.items()]
    )
    w_prev_bucket = (
        Window.partitionBy(*keys).orderBy(BUCKET_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_bucket.select(
        *bucket_keys,
        *[agg[fn](f"_b_{out}").over(w_prev_bucket).alias(f"_o_{out}")
          for out, (fn, _) in values.items()],
    )
    w_prev_row = (
        Window.partitionBy(*bucket_keys).orderBy(*[F.col(c) for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = with_bucket.select(
        "*", *[agg[fn](src).over(w_prev_row).alias(f"_l_{out}")
               for out, (fn, src) in values.items()]
    )
    joined = local.join(offsets, bucket_keys, "inner")
    for out, (fn, src) in values.items():
        o, loc = F.col(f"_o_{out}"), F.col(f"_l_{out}")
        if fn == "sum":
            zero = F.lit(0).cast(df.schema[src].dataType)
            value = F.coalesce(o, zero) + F.coalesce(loc, zero)
        else:
            value = F.greatest(o, loc)
        joined = joined.withColumn(out, value)
    drop = [BUCKET_COL] + [f"_o_{o}" for o in values] + [f"_l_{o}" for o in values]
    return joined.drop(*drop)
