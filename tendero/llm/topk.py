"""Exact nearest vectors by inner product, found through histograms of all scores.

Every query is scored against every vector. The first histograms have wide bins; the bin that
holds a query's k-th best score is then cut into finer ones, until that score is known exactly.
A last run keeps what reaches it and settles ties by the smaller id. Tasks only report the top
bins that hold k of their own scores, and at most k rows for a query, which loses nothing: the
k-th best of all is never below the k-th best of some.

Queries are handled in blocks of a fixed size, so that one block fits in every task. Vectors that
are null or hold a null, NaN or infinite component take no part, nor do null ids. A query is not
compared with rows of its own id. Vectors of different length are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 2048
BINS = 512
FOUND = "query_id long, vec_id long, score long"


#: Products of 1,024 components up to this size still add up to less than 2^63.
LARGEST = float(1 << 26)


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: components as ``floor(scale * x)``; unusable rows are left out.

    Components beyond ``LARGEST`` in size count as that, so that no score exceeds a long.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists("v", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        rows.select("vec_id", x.alias("v"))
        .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~F.coalesce(bad, F.lit(False)))
        .select("vec_id", F.transform("v", lambda v: F.floor(F.least(F.greatest(v * scale, F.lit(-LARGEST)), F.lit(LARGEST))).cast("long")).alias("vector"))
    )


class _Block:
    """Queries of one length with the range in which each one's k-th best score lies."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.ids, self.vectors, self.low, self.high = ids, vectors, low, high

    def scores(self, batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Candidate ids, scores by query and candidate, and which of them count."""
        own = batch[batch["vector"].map(len) == self.vectors.shape[1]]
        ids = own["vec_id"].to_numpy(np.int64)
        if not len(ids):
            return ids, np.zeros((len(self.ids), 0), np.int64), np.zeros((len(self.ids), 0), bool)
        vectors = np.stack(own["vector"].to_numpy()).astype(np.int64)
        size = max(1, self.vectors.shape[1]) * float(np.abs(self.vectors).max(initial=0)) * float(np.abs(vectors).max(initial=0))
        kind = np.float64 if size < 2**53 else np.int64  # floats are faster, and exact up to there
        scores = (self.vectors.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
        return ids, scores, self.ids[:, None] != ids[None, :]


def _kth_scores(block: _Block, vectors: DataFrame, k: int) -> np.ndarray:
    """The k-th best score of each query, or a bound below all scores if there are fewer."""
    spark = vectors.sparkSession
    bottom = block.low.copy()
    above = np.zeros(len(block.ids), np.int64)  # scores known to lie over the range
    while (block.high - block.low).max(initial=0) > 1:
        width = np.maximum(1, -(-(block.high - block.low) // BINS))
        missing = k - above

        def count(batches: Iterator[pd.DataFrame], block=block, width=width, missing=missing) -> Iterator[pd.DataFrame]:
            n = len(block.ids)
            counts = np.zeros(n * BINS, np.int64)
            for batch in batches:
                _, scores, valid = block.scores(batch)
                valid &= (scores >= block.low[:, None]) & (scores < block.high[:, None])
                place = (scores - block.low[:, None]) // width[:, None] + np.arange(n)[:, None] * BINS
                counts += np.bincount(place[valid], minlength=n * BINS)
            counts = counts.reshape(n, BINS)
            over = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            query, bin_ = np.nonzero((counts > 0) & (over < missing[:, None]))
            yield pd.DataFrame({"query": query, "bin": bin_, "n": counts[query, bin_]})

        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        upto = F.sum("n").over(down)
        need = spark.createDataFrame([(i, int(m)) for i, m in enumerate(missing)], "query long, missing long")
        rows = (
            vectors.mapInPandas(count, "query long, bin long, n long")
            .groupBy("query", "bin").agg(F.sum("n").alias("n"))
            .withColumn("upto", upto)
            .join(need, "query")
            .where((F.col("upto") >= F.col("missing")) & (F.col("upto") - F.col("n") < F.col("missing")))
            .select("query", "bin", (F.col("upto") - F.col("n")).alias("over"))
            .collect()
        )
        low, high = block.low.copy(), block.low.copy()
        for query, bin_, over in rows:
            low[query] = block.low[query] + bin_ * width[query]
            high[query] = min(block.high[query], low[query] + width[query])
            above[query] += over
        few = high == low  # fewer than k vectors in all: everything stays
        low[few], high[few] = bottom[few], bottom[few] + 1
        block = _Block(block.ids, block.vectors, low, high)
    return block.low


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest scores, best first.

    Both tables have ``vec_id`` and whole-numbered ``vector``s, as ``whole_vectors`` returns.
    A query that occurs more than once counts once. If one id has different query vectors, their
    matches are ranked together.
    """
    spark = vectors.sparkSession
    queries = queries.select("vec_id", "vector").dropDuplicates()
    none = spark.createDataFrame([], FOUND)
    total = queries.count()
    n_blocks = -(-total // QUERY_BLOCK)
    # Blocks by hash may exceed the size somewhat; each is cut again below.
    number = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n_blocks)))
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()[0] or 0.0
    parts = []
    for at in range(n_blocks):
        rows = queries.where(number == at).orderBy("vec_id").collect()
        for size in sorted({len(row.vector) for row in rows}):
            same = [row for row in rows if len(row.vector) == size]
            ids = np.array([row.vec_id for row in same], np.int64)
            own = np.array([row.vector for row in same], np.int64).reshape(len(same), size)
            reach = np.ceil(np.sqrt((own.astype(float) ** 2).sum(1) * longest) * (1 + 1e-9)).astype(np.int64) + 1
            block = _Block(ids, own, -reach, reach + 1)
            least = _kth_scores(block, vectors, k)

            def best(batches: Iterator[pd.DataFrame], block=block, least=least) -> Iterator[pd.DataFrame]:
                held = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
                for batch in batches:
                    candidates, scores, valid = block.scores(batch)
                    query, place = np.nonzero(valid & (scores >= least[:, None]))
                    new = pd.DataFrame({"query_id": block.ids[query], "vec_id": candidates[place], "score": scores[query, place]})
                    held = pd.concat([held, new]).sort_values(["score", "vec_id"], ascending=[False, True])
                    held = held.groupby("query_id").head(k)
                yield held

            parts.append(vectors.mapInPandas(best, FOUND))
    found = reduce(DataFrame.unionByName, parts, none)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
