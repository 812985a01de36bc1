"""Vectors as four one-byte codes, with codebooks fitted to every vector.

Each vector is cut into four parts, and each part is replaced by the number of the nearest of up
to 256 codebook entries. The codebooks start as the parts of the vectors with the smallest ids and
move to the means of the parts they own, round by round.

**Metric trees.** Blocks of vectors are stored once, with a tree of balls over each part. Trees are
built middle-out: about sqrt(n) anchors each take the points nearest to them, these groups are
joined pairwise into ever larger balls above, and split by anchors of their own below. Every ball
keeps the sum and the number of its points. A round hands each tree the list of all entries; a
ball passes on to its children only entries that can still be nearest to one of its points. As
soon as one entry is left, the ball is wholly owned, and its sum is added without a look at its
points. Only sums per entry leave the tasks; the codebooks (at most 4 x 256 entries) are all that
the driver ever holds.

All components are whole numbers, floor(1024 x), so results are exact and the same on each run;
components beyond about half a million in size count as that. Vectors that are null, hold null or
non-finite components, or have another length than the one with the smallest id are left out, as
are all if the length isn't a multiple of four. Repeated rows are coded each. An empty table gives
an empty one.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE, LARGEST = 1024, (1 << 29) - 1
#: Vectors per block, and points at which a ball is no longer split.
BLOCK_ROWS, LEAF_POINTS = 8192, 24


# ---------------------------------------------------------------- trees of balls

@dataclass
class Balls:
    """A tree over points, which are stored so that each ball holds a run of them.

    Row i of every array is ball i; ball 0 holds all points; ``children`` are -1 for a leaf.
    """

    points: np.ndarray
    places: np.ndarray  # where each point stood in the block
    children: np.ndarray
    runs: np.ndarray  # first point, and the one after the last
    centers: np.ndarray
    radii: np.ndarray
    sums: np.ndarray


def _anchored(points: np.ndarray) -> list[np.ndarray]:
    """Groups of the points nearest to each of about sqrt(n) anchors.

    Each new anchor is the point farthest from its own. It can only win points that are more than
    half as far from their anchor as the two anchors are from each other.
    """
    count = int(np.ceil(np.sqrt(len(points))))
    anchors = [0]
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(anchors) < count:
        new = int(away.argmax())
        if away[new] == 0:
            break
        gaps = np.sqrt(((points[anchors] - points[new]) ** 2).sum(1))
        tested = np.flatnonzero(away > gaps[owner] / 2)
        closer = np.sqrt(((points[tested] - points[new]) ** 2).sum(1))
        won = closer < away[tested]
        owner[tested[won]], away[tested[won]] = len(anchors), closer[won]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return [x for x in np.split(order, np.cumsum(np.bincount(owner, minlength=len(anchors)))[:-1]) if len(x)]


class _Builder:
    def __init__(self, points: np.ndarray):
        self.points = points
        self.exact = points.astype(np.float64)
        self.balls: list[tuple[int, int, np.ndarray | None, np.ndarray, float, np.ndarray, int]] = []

    def _add(self, left: int, right: int, own: np.ndarray | None, center: np.ndarray, radius: float,
             total: np.ndarray, count: int) -> int:
        self.balls.append((left, right, own, center, radius, total, count))
        return len(self.balls) - 1

    def grow(self, own: np.ndarray) -> int:
        """The ball over the points ``own``, with everything below it."""
        points = self.exact[own]
        total = self.points[own].sum(0)
        center = total / len(own)
        radius = float(np.sqrt(((points - center) ** 2).sum(1)).max())
        groups = _anchored(points) if len(own) > LEAF_POINTS and radius > 0 else []
        if len(groups) < 2:
            return self._add(-1, -1, own, center, radius, total, len(own))
        return self._join([self.grow(own[group]) for group in groups])

    def _join(self, tops: list[int]) -> int:
        """One ball above all ``tops``: the two that fit the smallest ball are joined first."""
        centers = np.array([self.balls[i][3] for i in tops])
        radii = np.array([self.balls[i][4] for i in tops])
        size = np.sqrt(((centers[:, None] - centers[None]) ** 2).sum(2)) + radii[:, None] + radii[None]
        np.fill_diagonal(size, np.inf)
        for _ in range(len(tops) - 1):
            i, j = divmod(int(size.argmin()), len(tops))
            (one, two) = (self.balls[tops[k]] for k in (i, j))
            total, count = one[5] + two[5], one[6] + two[6]
            center = total / count
            radius = max(float(np.sqrt(((ball[3] - center) ** 2).sum())) + ball[4] for ball in (one, two))
            tops[i] = self._add(tops[i], tops[j], None, center, radius, total, count)
            centers[i], radii[i] = center, radius
            size[j], size[:, j] = np.inf, np.inf
            open_ = np.isfinite(size[i])
            size[i, open_] = size[open_, i] = np.sqrt(((centers[open_] - center) ** 2).sum(1)) + radii[open_] + radius
        return tops[i]


def ball_tree(points: np.ndarray) -> Balls:
    """A tree of balls over the rows of ``points`` (whole numbers)."""
    made = _Builder(points)
    top = made.grow(np.arange(len(points)))
    # Number balls from the top down, and points in the order in which leaves hold them.
    order, places, children, runs, waiting = [], [], [], [], [(top, -1, 0)]
    size = 0
    while waiting:
        ball, above, side = waiting.pop()
        at = len(order)
        order.append(ball)
        if above >= 0:
            children[above][side] = at
        left, right, own, *_, count = made.balls[ball]
        children.append([-1, -1])
        runs.append((size, size + count))
        if own is None:
            waiting += [(right, at, 1), (left, at, 0)]
        else:
            places.append(own)
            size += count
    places = np.concatenate(places)
    picked = [made.balls[i] for i in order]
    return Balls(points[places], places, np.array(children), np.array(runs), np.array([b[3] for b in picked]),
                 np.array([b[4] for b in picked]), np.array([b[5] for b in picked]))


def nearest_entries(tree: Balls, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner of each point (in tree order), and each entry's sum and number of points.

    Of equally near entries the lower one owns a point. An entry leaves a ball's list only if
    another is surely nearer to everything in the ball.
    """
    spots = entries.astype(np.float64)
    apart = np.sqrt(((spots[:, None] - spots[None]) ** 2).sum(2))
    owner = np.zeros(len(tree.points), np.int64)
    sums = np.zeros(entries.shape, np.int64)
    counts = np.zeros(len(entries), np.int64)
    first = np.zeros(len(entries), bool)  # of equal entries only the lowest can own anything
    first[np.unique(entries, axis=0, return_index=True)[1]] = True
    balls, listed = np.array([0]), first[None]
    while len(balls):
        centers = tree.centers[balls]
        far = ((centers[:, None] - spots[None]) ** 2).sum(2)
        best = np.where(listed, far, np.inf).argmin(1)
        lead = far - far[np.arange(len(balls)), best][:, None]
        # A margin for rounding: entries that are nearly as near stay in the list.
        reach = 2 * tree.radii[balls][:, None] * apart[best] * (1 + 1e-9) + 1e-9 * far + 1e-6
        listed = listed & (lead <= reach)
        listed[np.arange(len(balls)), best] = True
        alone = listed.sum(1) == 1
        for ball, entry in zip(balls[alone], best[alone]):
            low, high = tree.runs[ball]
            owner[low:high] = entry
            sums[entry] += tree.sums[ball]
            counts[entry] += high - low
        leaf = ~alone & (tree.children[balls, 0] < 0)
        if leaf.any():
            runs = tree.runs[balls[leaf]]
            lengths = runs[:, 1] - runs[:, 0]
            at = np.arange(lengths.sum()) + np.repeat(runs[:, 0] - np.cumsum(lengths) + lengths, lengths)
            own = np.repeat(np.flatnonzero(leaf), lengths)
            for some in range(0, len(at), 4096):
                here = at[some : some + 4096]
                exact = np.where(listed[own[some : some + 4096]], distances(tree.points[here], entries), np.iinfo(np.int64).max)
                owner[here] = exact.argmin(1)
            np.add.at(sums, owner[at], tree.points[at])
            counts += np.bincount(owner[at], minlength=len(entries))
        inner = ~alone & ~leaf
        balls, listed = tree.children[balls[inner]].ravel(), np.repeat(listed[inner], 2, axis=0)
    return owner, sums, counts


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number points and entries."""
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Doubles hold these sums exactly while they stay below 2^53, and multiply much faster.
    kind = np.float64 if 4 * points.shape[1] * largest**2 < 1 << 53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)[None]).astype(np.int64)


# ---------------------------------------------------------------- the corpus

BLOCKS = "keys binary, trees array<binary>"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)


def whole_components(vector: Column) -> Column:
    """Components as whole numbers, floor(1024 x)."""
    return F.transform(vector, lambda x: F.least(F.greatest(
        F.floor(F.greatest(F.least(x.cast("double"), F.lit(1e15)), F.lit(-1e15)) * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)))


def _tree_blocks(vectors: DataFrame, kept: list[str]) -> DataFrame:
    """Blocks of vectors with a tree for each part; ``kept`` columns come along."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            flat = np.concatenate([chunk.flatten().to_numpy() for chunk in table.column("whole").chunks])
            parts = np.split(flat.reshape(table.num_rows, -1), PARTS, axis=1)
            trees = [pickle.dumps(ball_tree(np.ascontiguousarray(part))) for part in parts]
            keys = pickle.dumps(table.select(kept).combine_chunks())
            return pa.RecordBatch.from_pydict({"keys": [keys], "trees": [trees]},
                                              pa.schema([("keys", pa.binary()), ("trees", pa.list_(pa.binary()))]))

        waiting, size = [], 0
        for batch in batches:
            while batch.num_rows:
                waiting.append(batch.slice(0, BLOCK_ROWS - size))
                size += waiting[-1].num_rows
                batch = batch.slice(waiting[-1].num_rows)
                if size == BLOCK_ROWS:
                    yield block(waiting)
                    waiting, size = [], 0
        if waiting:
            yield block(waiting)

    return stored(vectors.mapInArrow(blocks, BLOCKS), "vector-trees")


def _moved(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the means of the parts they own; unused ones stay."""

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trees in batch.column("trees").to_pylist():
                for part, tree in enumerate(trees):
                    _, sums, counts = nearest_entries(pickle.loads(tree), books[part])
                    used = np.flatnonzero(counts)
                    width = sums.shape[1]
                    yield pa.RecordBatch.from_pydict({
                        "part": np.full(len(used) * width, part), "entry": np.repeat(used, width),
                        "place": np.tile(np.arange(width), len(used)), "total": sums[used].ravel(),
                        "points": np.repeat(counts[used], width)})

    sums = blocks.mapInArrow(owned, "part long, entry long, place long, total long, points long")
    new = [book.copy() for book in books]
    for row in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("t"), F.sum("points").alias("n")).collect():
        new[row.part][row.entry, row.place] = row.t // row.n
    return new


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "vec", kept: tuple[str, ...] = ()
                 ) -> tuple[DataFrame, list[np.ndarray]]:
    """``(codes, books)``: per vector its ``key``, the ``kept`` columns, ``code`` (two hex digits a part)
    and ``error`` (squared distance to the entries); and the four codebooks, one entry a row."""
    whole = vectors.where(usable(F.col(vector))).select(key, *kept, whole_components(F.col(vector)).alias("whole"))
    seeds = whole.orderBy(key, "whole").select("whole").limit(ENTRIES).collect()
    width = len(seeds[0].whole) if seeds else 0
    if width % PARTS or not width:
        books = [np.zeros((0, 0), np.int64)] * PARTS
        return whole.where(F.lit(False)).select(key, *kept, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books
    start = np.array([row.whole for row in seeds if len(row.whole) == width], np.int64)
    books = [np.ascontiguousarray(part) for part in np.split(start, PARTS, axis=1)]
    columns = [key, *kept]
    blocks = _tree_blocks(whole.where(F.size("whole") == width), columns)
    for _ in range(ROUNDS):
        books = _moved(blocks, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, trees in zip(batch.column("keys").to_pylist(), batch.column("trees").to_pylist()):
                table = pickle.loads(keys)
                codes = np.zeros((table.num_rows, PARTS), np.uint8)
                errors = np.zeros(table.num_rows, np.int64)
                for part, data in enumerate(trees):
                    tree = pickle.loads(data)
                    owner = nearest_entries(tree, books[part])[0]
                    codes[tree.places, part] = owner
                    errors[tree.places] += ((tree.points - books[part][owner]) ** 2).sum(1)
                table = table.append_column("code", pa.array([bytes(one).hex() for one in codes]))
                yield from table.append_column("error", pa.array(errors)).combine_chunks().to_batches()

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.select(columns).schema)
    return blocks.mapInArrow(coded, f"{kinds}, code string, error long"), books


def books_digest(books: list[np.ndarray]) -> str:
    """Hex SHA-256 of all entries' components in order, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
