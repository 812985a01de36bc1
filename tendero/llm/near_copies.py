"""Groups near copies with Order MinHash and a banded alignment.

A text is a row of overlapping shingles of five words, each numbered by how often it has occurred.
Under every one of ``SKETCHES`` hash orders the smallest ``SKETCH_SHINGLES`` are taken, kept in the
order of the text, and hashed to one value. Two texts that share such a value become candidates;
rearranged texts share far fewer than edited ones. At a similarity of 0.8 a pair shares none
with a probability of 4 in a million.

Texts are compared by the share of common shingles (at least 0.8), and an alignment within a band
around the diagonal must find at least half of them in the same order. Exact copies are one text
from the start. Comparing all texts that share a value would take the square of a group's size.
Instead each is first compared with the one in the middle. Then some texts of each group found so
far are compared with some of the others' at every value, with new ones each turn, until a turn
finds no further link. Groups that have met at a value are done there, so the tables shrink.

What is left are texts that share values with other groups, often only those of a template. Among
them every pair of different groups is settled: each text's shingles are put in one order, rare
ones first, and a pair that is alike must have its first common shingle early in both. Pairs
without such a shingle can't be alike; all others are compared.

Texts without a word, null ones included, are copies of each other only if they are equal; null
counts as empty. Texts under five words are one shingle. Repeated rows are copies. Other columns
don't matter, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import stored, with_other_columns
from tendero.llm.components import components

SHINGLE = 5
SIMILARITY = 0.8
IN_ORDER = 0.5
SKETCHES = 24
SKETCH_SHINGLES = 4
#: Share of the longer text by which the alignment may leave the diagonal.
BAND = 0.25
#: Texts that a group sends to each comparison with another.
DRAWS = 4
KEPT_WORDS = 300_000
#: Share of two texts' shingles, taken together, that both must hold to be alike.
OVERLAP = SIMILARITY / (1 + SIMILARITY)
#: Counters that shingles are hashed to when rare ones are told from common ones.
COUNTERS = 1 << 18

_WORD = re.compile(r"\w+")
_SEEDS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_known: dict[str, int] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's shingles, in order; repeated ones differ by their number."""
    if len(_known) > KEPT_WORDS:
        _known.clear()
    words = _WORD.findall(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    for word in set(words):
        if word not in _known:
            _known[word] = xxhash.xxh3_64_intdigest(word)
    own = np.array([_known[word] for word in words], np.uint64)
    width = min(SHINGLE, len(own))
    out = np.zeros(len(own) - width + 1, np.uint64)
    for i in range(width):
        out = _mixed(out + own[i : len(own) - width + 1 + i])
    order = np.argsort(out, kind="stable")
    ranked = out[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not first.all():
        place = np.arange(len(out))
        number = np.empty(len(out), np.uint64)
        number[order] = place - np.maximum.accumulate(np.where(first, place, 0))
        out = np.where(number > 0, _mixed(out + number * _MIX), out)
    return out


def sketch(own: np.ndarray) -> np.ndarray:
    """One value per hash order: its smallest shingles, hashed in the order of the text."""
    size = min(SKETCH_SHINGLES, len(own))
    at_once = max(1, 2_000_000 // len(own))
    places = []
    for first in range(0, SKETCHES, at_once):
        keys = _mixed(own[None, :] ^ _SEEDS[first : first + at_once, None])
        places.append(np.sort(np.argpartition(keys, size - 1, axis=1)[:, :size], axis=1))
    chosen = own[np.concatenate(places)]
    out = _SEEDS.copy()
    for i in range(size):
        out = _mixed(out + chosen[:, i])
    return out


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts share enough shingles, and enough of them in one order."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    common, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(common) < SIMILARITY * (len(a) + len(b) - len(common)):
        return False
    order = np.argsort(in_a)
    in_a, in_b = in_a[order], in_b[order]
    ahead = in_b[np.abs(in_a - in_b) <= max(SHINGLE, BAND * max(len(a), len(b)))]
    if (np.diff(ahead) > 0).all():
        return len(ahead) >= IN_ORDER * len(common)
    ends: list[int] = []  # smallest end of a rising row of each length
    for place in ahead.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends) >= IN_ORDER * len(common)


def _node(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _sketches(texts: DataFrame) -> DataFrame:
    """``value, node, n``: the sketch values of each text and its number of shingles."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("node")
            nodes, counts, values = [], [], []
            for node, text in zip(batch["node"], batch["text"]):
                own = shingles(text)
                if len(own):
                    nodes.append(node)
                    counts.append(len(own))
                    values.append(sketch(own).view(np.int64))
            if nodes:
                yield pd.DataFrame(
                    {"value": np.concatenate(values), "node": np.repeat(np.array(nodes, object), SKETCHES),
                     "n": np.repeat(counts, SKETCHES)}
                )

    return texts.mapInPandas(rows, "value long, node binary, n int")


def _near_size(a: Column, b: Column) -> Column:
    return F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def _verified(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Links between the groups of those pairs whose texts are alike; ``known`` has ``node, shingles``."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            same = [
                alike(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in zip(batch["x"], batch["y"])
            ]
            yield batch.loc[np.array(same, bool), ["a_root", "b_root"]].set_axis(["a", "b"], axis=1)

    left = known.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = known.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a_root", "b_root", "x", "y")
    return both.mapInPandas(check, "a binary, b binary").distinct()


def near_links(docs: DataFrame) -> DataFrame:
    """Links ``a, b`` between hashes of different texts; their components are the groups."""
    texts = docs.select(_node(F.col("text")).alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    entries = stored(_sketches(texts), "sketches")
    ends = entries.groupBy("value").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    shared = ends.where("least != most").select("value")
    # Only texts that share a value with another go on.
    members = stored(entries.join(shared, "value").distinct(), "members")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [shingles(text).astype(np.uint32).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "shingles": own})

    known = (
        texts.join(members.select("node").distinct(), "node", "left_semi")
        .dropDuplicates(["node"])
        .mapInPandas(cut, "node binary, shingles binary")
    )
    known = stored(known, "shingles")
    members = members.withColumn("root", F.col("node"))
    tested, turn = stored(_with_middle(members), "near-pairs"), 0
    links = new = stored(_verified(tested, known), "near-links")
    while not new.isEmpty():
        joined = components(new).select(F.col("node").alias("root"), F.col("root").alias("later"))
        members = members.join(joined, "root", "left").withColumn("root", F.coalesce("later", "root")).drop("later")
        apart = members.groupBy("value").agg(F.min("root").alias("least"), F.max("root").alias("most"))
        members = stored(members.join(apart.where("least != most").select("value"), "value"), "members")
        pairs = stored(_between_groups(members, turn).join(tested, ["a", "b"], "left_anti"), "near-pairs")
        new = stored(_verified(pairs, known), "near-links")
        links, tested, turn = links.unionByName(new), tested.unionByName(pairs), turn + 1
    rest = members.select("node", "root").distinct().join(known, "node")
    pairs = stored(_by_rare_shingles(stored(rest, "unsettled")).join(tested, ["a", "b"], "left_anti"), "near-pairs")
    return links.unionByName(stored(_verified(pairs, known), "near-links"))


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs of the texts ``p`` and ``q`` that may be alike by their lengths."""
    return (
        rows.where((F.col("p.root") != F.col("q.root")) & _near_size(F.col("p.n"), F.col("q.n")))
        .select(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q"))
        .select(
            F.col("p.node").alias("a"), F.col("q.node").alias("b"),
            F.col("p.root").alias("a_root"), F.col("q.root").alias("b_root"),
        )
        .distinct()
    )


def _with_middle(members: DataFrame) -> DataFrame:
    """At every value, each text with the one in the middle of them.

    What others were copied from shares most of its values, and with most texts; a copy has
    values of its own wherever it was edited.
    """
    sizes = members.groupBy("value").agg(F.log(F.count("*")).alias("size"))
    weights = members.join(sizes, "value").groupBy("node").agg(F.round(F.sum("size"), 6).alias("weight"))
    one = F.struct("node", "n", "root")
    middle = members.join(weights, "node").groupBy("value").agg(F.max_by(one, F.struct("weight", "node")).alias("q"))
    return _pairs(members.select("value", one.alias("p")).join(middle, "value"))


def _between_groups(members: DataFrame, turn: int) -> DataFrame:
    """At every value, some texts of each group with some of the largest one and of a drawn one.

    Other texts are drawn each turn. A group sends ``DRAWS`` texts however large it is.
    """
    one = F.struct("node", "n", "root")
    draws = [F.max_by(one, F.xxhash64("node", "value", F.lit(turn * DRAWS + i))) for i in range(DRAWS)]
    groups = members.groupBy("value", "root").agg(F.count("*").alias("size"), F.array(*draws).alias("texts"))
    partners = groups.groupBy("value").agg(
        F.max_by("texts", F.struct("size", "root")).alias("largest"),
        F.max_by("texts", F.xxhash64("root", F.lit(turn))).alias("drawn"),
    )
    together = groups.join(partners, "value").select(
        F.explode(F.concat(F.arrays_zip("texts", F.col("largest").alias("other")), F.arrays_zip("texts", F.col("drawn").alias("other")))).alias("x")
    )
    return _pairs(together.select(F.col("x.texts").alias("p"), F.col("x.other").alias("q")))


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles fall to each counter; a bounded table, whatever the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for own in batch["shingles"]:
                np.add.at(total, np.frombuffer(own, np.uint32) % COUNTERS, 1)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"counter": held, "n": total[held]})

    rows = texts.select("shingles").mapInPandas(count, "counter int, n long")
    found = rows.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def _by_rare_shingles(texts: DataFrame) -> DataFrame:
    """All pairs of ``texts`` from different groups that can be alike; has ``node, root, shingles``.

    With ``at`` shingles before the first common one, a text of ``n`` shares ``n - at`` at most.
    The order may be any, as long as all texts use the same; rare ones first leaves few pairs.
    """
    counts = _shingle_counts(texts)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, at, found, sizes = [], [], [], []
            for own in batch["shingles"]:
                own = np.frombuffer(own, np.uint32)
                often = counts[own % COUNTERS]
                order = np.lexsort((own, often))[: int((1 - SIMILARITY) * len(own) + 1e-6) + 1]
                place = np.flatnonzero(often[order] > 1)  # others stand in this text only
                kept.append(len(place))
                at.append(place)
                found.append(own[order[place]])
                sizes.append(len(own))
            if kept:
                yield pd.DataFrame(
                    {"shingle": np.concatenate(found).astype(np.int64), "at": np.concatenate(at),
                     "n": np.repeat(sizes, kept), "node": np.repeat(batch["node"].to_numpy(object), kept),
                     "root": np.repeat(batch["root"].to_numpy(object), kept)}
                )

    entries = stored(texts.mapInPandas(first, "shingle long, at int, n int, node binary, root binary"), "rare-shingles")
    # The shorter text of a pair has its first common shingle among these.
    early = F.col("n") - F.col("at") >= 2 * OVERLAP * F.col("n") - 1e-6
    groups = entries.groupBy("shingle", "root").agg(F.count("*").alias("size"), F.max(early).alias("early"))
    crowds = (
        groups.groupBy("shingle")
        .agg(F.max_by("root", F.struct("size", "root")).alias("largest"), F.count("*").alias("groups"), F.max("early").alias("early"))
        .where((F.col("groups") > 1) & F.col("early"))
        .select("shingle", "largest")
    )
    # Two texts of the largest group never meet: its texts only meet those of other groups.
    one = F.struct("node", "n", "root", "at")
    placed = entries.join(crowds, "shingle").withColumn("in_largest", F.col("root") == F.col("largest"))
    shorter = placed.where(early).select("shingle", F.col("in_largest").alias("side"), one.alias("p"))
    sides = F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    longer = placed.select("shingle", F.explode(sides).alias("side"), one.alias("q"))
    common = F.least(F.col("p.n") - F.col("p.at"), F.col("q.n") - F.col("q.at"))
    fits = (
        (F.col("p.n") <= F.col("q.n")) & (F.col("p.root") != F.col("q.root"))
        & (common >= OVERLAP * (F.col("p.n") + F.col("q.n")) - 1e-6)
    )
    together = shorter.alias("s").join(
        longer.alias("l"), (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.side") == F.col("l.side")) & fits
    )
    bare = [F.struct(*[F.col(f"{x}.{c}").alias(c) for c in ("node", "n", "root")]).alias(x) for x in ("p", "q")]
    return _pairs(together.select(*bare))


def _groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents as ``doc_id, node, root``, and per root its smallest id and size."""
    roots = components(near_links(docs))
    placed = (
        docs.select("doc_id", _node(F.col("text")).alias("node"))
        .join(roots, "node", "left")
        .select("doc_id", "node", F.coalesce("root", "node").alias("root"))
    )
    placed = stored(placed, "grouped")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("best")
    return placed, placed.groupBy("root").agg(best, F.count("*").alias("n"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id, group_size`` per row; a group's id is its smallest ``doc_id``."""
    placed, groups = _groups(docs)
    return placed.join(groups, "root").select(
        "doc_id", F.col("best.doc_id").alias("group_id"), F.col("n").alias("group_size")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of every group, the one with the smallest ``doc_id``; columns stay."""
    _, groups = _groups(docs)
    kept = groups.select(F.col("best.node").alias("near_node"), F.coalesce("best.doc_id", F.lit(-1)).alias("near_id"))

    def one_each(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("near_node", _node(F.col("text")))
            .withColumn("near_id", F.coalesce("doc_id", F.lit(-1)))
            .join(kept, ["near_node", "near_id"], "left_semi")
            .dropDuplicates(["near_node", "near_id"])
        )

    return with_other_columns(docs, ["doc_id", "text"], one_each)
