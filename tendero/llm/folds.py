"""Splits documents into learning and held-out ones, and fetches small samples to learn from."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tendero.llm.common import bounded_sample


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept for testing: the CRC-32 of its id as text leaves 2 modulo 4."""
    place = F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4))
    return F.coalesce(place == 2, F.lit(False))


def learning_rows(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows that are not held out, the same on every run."""
    return bounded_sample(rows.where(~held_out()), "doc_id", size)


def fetched(rows: DataFrame) -> Iterator[Row]:
    """A bounded sample, row by row, so that its texts are never all in memory."""
    return rows.repartition(4).toLocalIterator()
