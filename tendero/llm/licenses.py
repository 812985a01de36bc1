"""Finds license notices in texts, also slightly altered ones.

Notices and texts are cut into shingles of five words. Each notice is looked for in overlapping
windows of the text that are a quarter longer than itself. MinHash bands decide which notices a
window is compared with; the comparison itself is exact: the share of the notice's shingles that
the window holds. ``bands_needed`` sets the number of bands so that a window with a sufficient
share is missed with a probability below one in a million.

A text that holds no shingle of any notice can't share a band with one, so it is passed over
before any MinHash is computed. Null texts, and texts under five words, hold no notice. Repeated
rows each get their own result. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
LEAST_SHARE = 0.8

#: Wording by which texts name their license.
NOTICES: dict[str, str] = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def bands_needed(least_share: float = LEAST_SHARE, missed: float = 1e-6) -> int:
    """Bands of one MinHash each, so that a matching window shares one almost surely.

    A window a quarter longer than the notice that holds ``least_share`` of it has a Jaccard
    similarity of at least ``least_share / (2.25 - least_share)``; short notices, whose window
    is longer by a whole shingle, stay above half of that.
    """
    similarity = least_share / (2.25 - least_share) / 1.25
    return math.ceil(math.log(missed) / math.log(1 - similarity))


def _with_shingles(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``text`` replaced by ``shingles``, hashed in text order."""
    cut = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    starts = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(0), F.size("words") - SHINGLE))
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(SHINGLE)]))
    # The words get a column of their own, or each shingle would cut the text again.
    return (
        rows.withColumn("words", cut)
        .withColumn("shingles", F.coalesce(hashed, F.array().cast("array<long>")))
        .drop("text", "words")
    )


def _bands(shingles: Column, bands: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(bands)),
        lambda band: F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, band))),
    )


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per document: ``doc_id``, ``licenses``, ``n_licenses``, ``matches``.

    ``licenses`` are the names found, sorted and comma-joined, empty if there are none. A match
    has the ``name``, the ``word`` at which its window starts (from 0) and the ``share``.
    ``notices`` are a fixed, short list; each must have five words or more.
    """
    bands = bands_needed(least_share)
    given = docs.sparkSession.createDataFrame(list(notices.items()), "name string, text string")
    known = _with_shingles(given).select("name", F.col("shingles").alias("s"))
    known = known.select("name", "s", _bands(F.col("s"), bands).alias("b")).collect()
    if any(not row.s for row in known):
        raise ValueError(f"a notice has fewer than {SHINGLE} words")

    def longs(values: list[int]) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values])

    templates = F.array(
        *[
            F.struct(
                F.lit(row.name).alias("name"), longs(row.s).alias("s"), longs(row.b).alias("b"),
                F.lit(len(row.s) + max(1, len(row.s) // 4)).alias("width"),
                F.lit(max(1, len(row.s) // 4)).alias("step"),
            )
            for row in known
        ]
    )
    every = longs(sorted({x for row in known for x in row.s}))
    own = F.col("shingles")

    def windows(t: Column) -> Column:
        """Matches of one notice, window by window."""
        starts = F.sequence(F.lit(1), F.size(own), t["step"])
        parts = F.transform(starts, lambda i: F.struct(i.alias("i"), F.slice(own, i, t["width"]).alias("s")))
        near = F.filter(parts, lambda w: F.arrays_overlap(w["s"], t["s"]))
        banded = F.filter(near, lambda w: F.exists(
            F.zip_with(_bands(w["s"], bands), t["b"], lambda a, b: a == b), lambda same: same))
        found = F.transform(
            banded,
            lambda w: F.struct(
                t["name"].alias("name"), (w["i"] - 1).alias("word"),
                (F.size(F.array_intersect(t["s"], w["s"])) / F.size(F.array_distinct(t["s"]))).alias("share"),
            ),
        )
        return F.filter(found, lambda m: m["share"] >= least_share)

    none = F.array().cast("array<struct<name:string,word:int,share:double>>")
    return (
        _with_shingles(docs.select("doc_id", "text"))
        .select("doc_id", F.when(F.arrays_overlap(own, every), F.flatten(F.transform(templates, windows)))
                .otherwise(none).alias("matches"))
        .select("doc_id", F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["name"]))).alias("names"), "matches")
        .select("doc_id", F.array_join("names", ",").alias("licenses"), F.size("names").alias("n_licenses"), "matches")
    )
