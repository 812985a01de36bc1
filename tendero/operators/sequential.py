"""Unique keys under a sequence of edits: which requests find their key taken?

Each request (seq, ent, key) asks entity ``ent`` to take ``key`` (a barcode, an email).
It is a duplicate when, at that point of the sequence, another entity holds the key. An
*eligible* request that is not a duplicate is applied, so later requests see the new
holder and the key its entity left. The answer equals applying requests one by one in
seq order.

Only keys that several entities hold or ask for can be taken; requests for all others
are settled at once. The rest starts from a guess of what is applied. Each pass judges every
request by what the guess applies before it, with two skew-safe prefix aggregates
(``sequence.prefix_before``):

* the key that the request's own entity holds just before it;
* how many entities hold the asked key just before it, from acquisitions and releases.

The answers are the next guess. An answer depends on earlier ones only, so each pass makes at
least the earliest wrong one right, and a guess that a pass confirms is the serial outcome.
The number of passes follows the longest chain of answers that overturn each other, not the
number of requests. No pairs of requests are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.operators.sequence import prefix_before, range_bucket
from tendero.session import cut_lineage

#: Place of the opening holders, before all requests.
OPENING = -(2**62)


def _contested(rows: DataFrame) -> DataFrame:
    """All rows of the entities that meet another one on some key, with ``shared`` for such keys."""
    shared = rows.groupBy("key").agg((F.min("ent") < F.max("ent")).alias("shared")).filter("shared")
    marked = rows.join(shared, "key", "left").withColumn("shared", F.coalesce("shared", F.lit(False)))
    return marked.join(marked.filter("shared").select("ent").distinct(), "ent", "left_semi")


def _judged(rows: DataFrame, bucket: Column) -> DataFrame:
    """Rows with ``dup``, given which of them are ``applied``."""
    taken = F.when(F.col("applied"), F.struct("seq", "key"))
    own = prefix_before(rows.withColumn("_taken", taken), ["ent"], ["seq"], bucket, {"_last": ("max", "_taken")})
    held = F.col("_last.key")
    moves = F.col("applied") & ~held.eqNullSafe(F.col("key"))
    mine = F.coalesce(held == F.col("key"), F.lit(False)).cast("bigint")
    asks = F.struct("key", moves.cast("bigint").alias("change"), mine.alias("mine"), F.lit(True).alias("asks"))
    leaves = F.struct(held.alias("key"), F.lit(-1).cast("bigint").alias("change"), F.lit(0).cast("bigint").alias("mine"),
                      F.lit(False).alias("asks"))
    events = own.select("seq", "ent", "eligible", "shared", "applied", F.explode(
        F.when(moves & held.isNotNull(), F.array(asks, leaves)).otherwise(F.array(asks))).alias("_e")).select(
        "seq", "ent", "eligible", "shared", "applied", "_e.*")
    counted = prefix_before(events.filter(F.col("key").isNotNull()), ["key"], ["seq"], bucket, {"_holders": ("sum", "change")})
    return counted.filter("asks").select("seq", "ent", "key", "eligible", "shared", "applied",
                                         (F.col("_holders") > F.col("mine")).alias("dup"))


def claim_keys(opening: DataFrame, requests: DataFrame) -> DataFrame:
    """Decide ``dup`` for every request.

    opening: (ent, key), one row per entity that exists before the sequence.
    requests: (seq, ent, key, eligible) with unique seq; only eligible requests that
    are not duplicates are applied. Returns requests with ``dup`` added.
    """
    requests = cut_lineage(requests)
    bucket = F.when(F.col("seq") == OPENING, F.lit(OPENING)).otherwise(range_bucket(requests, "seq"))
    held = opening.select(F.lit(OPENING).alias("seq"), "ent", "key", F.lit(True).alias("eligible"))
    rows = _contested(held.unionByName(requests.select("seq", "ent", "key", "eligible")))
    is_held = F.col("seq") == OPENING
    rows = cut_lineage(rows.withColumn("applied", is_held | (F.col("eligible") & ~F.col("shared"))))
    while True:
        judged = cut_lineage(_judged(rows, bucket))
        applied = is_held | (F.col("eligible") & ~F.col("dup"))
        if judged.filter(F.col("applied") != applied).isEmpty():
            break
        rows = judged.withColumn("applied", applied).drop("dup")
    decided = judged.filter(~is_held).select("seq", "dup")
    return requests.join(decided, "seq", "left").withColumn("dup", F.coalesce("dup", F.lit(False)))
