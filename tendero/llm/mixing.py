"""Mixes sources to target weights, with exact shares for every output shard.

Each source's documents are dealt into blocks by a hash, so a run of blocks is a random sample of
the source. A source's target says how many blocks the mix draws: whole passes over the source
first, then a run of blocks, then single documents of one last block, chosen so that the words
taken come as near the target as they can. A splitting tree deals these draws out: at each node a
multivariate hypergeometric draw decides how many blocks of every source go to the left half of
the shards. No two shards share a draw, every shard is a fair sample of the mix, and each can be
shuffled by itself.

The tree needs one number per source and shard; only those pass through the driver. Null texts
have no words and are never drawn. A null ``source`` is a source of its own, the last. Identical
rows are taken or left together. Runs with the same ``seed`` agree. Further columns are kept, and
an empty table gives an empty mix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tendero.llm.common import stored, with_other_columns

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Times a document may be taken.
MOST_REPEATS = 3
#: Documents in a block, on average, and words in an output shard.
BLOCK_DOCUMENTS = 4096
SHARD_WORDS = 8_000_000


def source_targets(sizes: list[int], weights: list[float], most: int = MOST_REPEATS) -> list[float]:
    """Words to take from each source, ``sum(sizes)`` in all.

    No source gives more than ``most`` times its size; what it can't give goes to the others by
    their weights, until none is above.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        over = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        if not over:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in over:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in over)
        open_ -= set(over)
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas[source]`` draws out to ``shards`` rows whose sums differ by one at most."""
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, np.asarray(quotas, np.int64))]
    while nodes:
        first, last, own = nodes.pop()
        if last - first == 1:
            out[first] = own
            continue
        middle = (first + last) // 2
        total = int(own.sum())
        size = total * (middle - first) // (last - first)
        left = rng.multivariate_hypergeometric(own, size, method="marginals") if size else np.zeros_like(own)
        nodes += [(first, middle, left), (middle, last, own - left)]
    return out


def _choose(units: pd.DataFrame) -> pd.DataFrame:
    """Units of one source's last block whose sizes come nearest to ``room`` in all."""
    units = units.sort_values("mix_unit")
    room, chosen = float(units["room"].iloc[0]), []
    sizes = units["mix_size"].to_numpy()
    for i, size in enumerate(sizes):
        if 0 < size <= room:
            chosen.append(i)
            room -= size
    others = [i for i in np.argsort(sizes, kind="stable") if sizes[i] > 0 and i not in set(chosen)]
    nearest = min(others, key=lambda i: abs(sizes[i] - room), default=None)
    if nearest is not None and abs(sizes[nearest] - room) < room:
        chosen.append(nearest)
    return units.iloc[chosen][["mix_source", "mix_unit"]]


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target``, ``mix_shards``, ``mix_unit``.

    ``mix_shards`` lists the output shard of every time that the document is taken.
    """
    spark = docs.sparkSession
    counts = docs.groupBy("source").agg(F.count("*").alias("n")).collect()
    counts.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    numbered = spark.createDataFrame(
        [(i, row["source"], math.ceil(row["n"] / BLOCK_DOCUMENTS)) for i, row in enumerate(counts)],
        "mix_source int, mix_name string, mix_blocks long",
    )
    unit = F.xxhash64("doc_id", "text", F.lit(seed))
    measured = (
        docs.withColumn("mix_size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
        .withColumn("mix_unit", unit)
        .join(numbered, F.col("source").eqNullSafe(F.col("mix_name")))
        .withColumn("mix_block", F.pmod("mix_unit", "mix_blocks"))
        .drop("mix_name")
    )
    blocks = stored(
        measured.groupBy("mix_source", "mix_block").agg(F.sum("mix_size").alias("words")), "mix-blocks"
    )
    sizes = dict(blocks.groupBy("mix_source").agg(F.sum("words")).collect())
    sizes = [int(sizes.get(i) or 0) for i in range(len(counts))]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    passes = [min(int(target // size), MOST_REPEATS) if size else 0 for target, size in zip(targets, sizes)]
    rests = [target - times * size for target, times, size in zip(targets, passes, sizes)]

    # The block in which each source's last pass ends, and the words still missing there.
    goals = spark.createDataFrame(
        [(i, passes[i], float(rests[i]), sizes[i], float(targets[i])) for i in range(len(sizes))],
        "mix_source int, mix_passes int, rest double, mix_source_size long, mix_target double",
    )
    before = Window.partitionBy("mix_source").orderBy("mix_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        blocks.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(goals, "mix_source")
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select("mix_source", "mix_block", (F.col("rest") - F.col("before")).alias("room"))
        .collect()
    )
    last = {row["mix_source"]: (row["mix_block"], row["room"]) for row in ends}
    n_blocks = [math.ceil(row["n"] / BLOCK_DOCUMENTS) for row in counts]
    quotas = [passes[i] * n_blocks[i] + (last[i][0] + 1 if i in last and rests[i] > 0 else 0) for i in range(len(sizes))]

    shards = max(1, math.ceil(sum(targets) / SHARD_WORDS))
    dealt = split_quotas(np.array(quotas, np.int64), shards, np.random.default_rng(seed)) if quotas else np.zeros((1, 0))
    upto = np.cumsum(dealt, axis=0)
    ranges = [
        (i, shard, int(upto[shard, i] - dealt[shard, i]), int(upto[shard, i]) - 1)
        for i in range(len(sizes))
        for shard in range(shards)
        if dealt[shard, i]
    ]
    draws = (
        spark.createDataFrame(ranges, "mix_source int, shard int, first long, last long")
        .withColumn("draw", F.explode(F.sequence("first", "last")))
        .join(numbered.drop("mix_name"), "mix_source")
        .groupBy("mix_source", F.pmod("draw", "mix_blocks").alias("mix_block"))
        .agg(F.array_sort(F.collect_list(F.struct("draw", "shard"))).alias("mix_draws"))
    )
    partly = spark.createDataFrame(
        [(i, int(block), float(room)) for i, (block, room) in last.items()],
        "mix_source int, mix_block long, room double",
    )
    chosen = stored(
        measured.join(F.broadcast(partly), ["mix_source", "mix_block"])
        .groupBy("mix_source", "mix_unit")
        .agg(F.sum("mix_size").alias("mix_size"), F.first("room").alias("room"))
        .groupBy("mix_source")
        .applyInPandas(_choose, "mix_source int, mix_unit long"),
        "mix-chosen",
    ).withColumn("mix_chosen", F.lit(True))

    # In the last block of a source's last pass, only chosen documents are drawn.
    partial = partly.select("mix_source", F.col("mix_block").alias("mix_last"))
    draw = F.col("mix_draws")
    partial_draw = (F.col("mix_block") == F.col("mix_last")) & F.col("mix_chosen").isNull()
    kept = F.when(
        F.coalesce(partial_draw, F.lit(False)),
        F.slice(draw, 1, F.least(F.size(draw), F.col("mix_passes"))),
    ).otherwise(draw)
    shard_list = F.coalesce(F.transform(kept, lambda x: x["shard"]), F.array().cast("array<int>"))
    return (
        measured.join(goals.drop("rest"), "mix_source")
        .join(partial, "mix_source", "left")
        .join(draws, ["mix_source", "mix_block"], "left")
        .join(chosen, ["mix_source", "mix_unit"], "left")
        .withColumn("mix_shards", F.when(F.col("mix_size") > 0, shard_list).otherwise(F.array().cast("array<int>")))
        .select(*docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_shards", "mix_unit")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """The mix itself: each document as often as it is taken, shard by shard in random order."""

    def drawn(rows: DataFrame) -> DataFrame:
        return (
            plan_mix(rows, weights, seed)
            .withColumn("mix_shard", F.explode("mix_shards"))
            .repartition("mix_shard")
            .sortWithinPartitions("mix_shard", F.xxhash64("mix_unit", F.lit(seed + 1)))
        )

    return with_other_columns(docs, ["doc_id", "text", "source"], drawn)


def mix_report(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target."""
    return plan_mix(docs.select("doc_id", "text", "source"), weights).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.size("mix_shards")).alias("taken"),
    )
