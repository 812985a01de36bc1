"""Which tokens of two tokenizers cover the same text, and how often each two ids meet.

Both tokenizers cut the same bytes. Where a token of A and one of B end together, a group ends;
two tokens are linked if their byte ranges overlap. Knowledge held per id of one tokenizer
(embeddings, scores) can be carried to the other along the links seen most often.

**Fragments.** Any stretch of a text gives a fragment: an open head before its first common end,
closed groups, and an open tail after its last one. Two neighbouring fragments join into one,
and the way of bracketing doesn't matter. So a very long text is cut into parts that go to
separate tasks, and their fragments are joined in a tree. A word with its leading space starts
and ends with a common end; it is a fragment without open ends, worked out once per worker.

**Counts.** Documents are handled in blocks of bounded size. A block knows its distinct id pairs;
only these are summed over the corpus, and their totals return to the blocks, where they are
added up per document. A pair that occurs everywhere is thus one row per block.

Texts that are null or empty, or that a tokenizer doesn't keep byte for byte, have no tokens:
their numbers are 0 and their groups an empty text. Rows with equal or null ids are all kept.
An empty table gives an empty one. Other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tendero.llm.common import stored
from tendero.llm.kept_words import KeptWords
from tendero.llm.pieces import SPACE, piece_model

#: Characters after which a block of documents is closed.
BLOCK_CHARS = 600_000
#: Texts longer than this are cut into parts of about this many characters.
PART_CHARS = 100_000
#: Fragments joined in one task at each level of the tree.
FAN_IN = 16
#: Words kept per generation; their links take more room than ids alone.
KEPT_ALIGNED = 120_000

NO_LONGS = np.zeros(0, np.int64)

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S)(?= )")
#: Places where the byte-level tokenizer always begins anew: white space, or another kind of ASCII character.
_ALWAYS_CUT = re.compile(r"(?<=\S)(?=\s)|(?<=[A-Za-z])(?=[!-@\[-`{-~])|(?<=[0-9])(?=[!-/:-~])")


# ---------------------------------------------------------------- groups and fragments

@dataclass
class Tokens:
    """Ids of both tokenizers in text order, with the byte offsets where they end."""

    a: np.ndarray = field(default_factory=lambda: NO_LONGS)
    a_ends: np.ndarray = field(default_factory=lambda: NO_LONGS)
    b: np.ndarray = field(default_factory=lambda: NO_LONGS)
    b_ends: np.ndarray = field(default_factory=lambda: NO_LONGS)

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(x) for x in zip(self.parts(), other.parts())))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_ends, self.b, self.b_ends

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end after ``low`` and not after ``high``."""
        a = slice(*np.searchsorted(self.a_ends, [low, high], "right"))
        b = slice(*np.searchsorted(self.b_ends, [low, high], "right"))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def common_ends(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)


def group_texts(tokens: Tokens, ends: np.ndarray) -> list[str]:
    """``a1,a2|b1`` for each group that closes at one of the common ``ends``."""
    a, b = list(map(str, tokens.a.tolist())), list(map(str, tokens.b.tolist()))
    a_stops = np.searchsorted(tokens.a_ends, ends, "right").tolist()
    b_stops = np.searchsorted(tokens.b_ends, ends, "right").tolist()
    found, i, j = [], 0, 0
    for k, m in zip(a_stops, b_stops):
        found.append(f"{a[i]}|{b[j]}" if k - i == 1 == m - j else f"{','.join(a[i:k])}|{','.join(b[j:m])}")
        i, j = k, m
    return found


def linked(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The id pair of every link (A's id in the upper half), and the end of its A token.

    The tokens must cover one stretch of text between two common ends.
    """
    before = np.concatenate([[-1], tokens.a_ends[:-1]])
    first = np.searchsorted(tokens.b_ends, before, "right")
    times = np.searchsorted(tokens.b_ends, tokens.a_ends, "left") - first + 1
    stops = np.cumsum(times)
    at = np.arange(stops[-1] if len(stops) else 0) + np.repeat(first - (stops - times), times)
    return np.repeat(tokens.a, times) << 32 | tokens.b[at], np.repeat(tokens.a_ends, times)


@dataclass
class Fragment:
    """What is known of a stretch of text: open head, closed groups, open tail."""

    bounded: bool  # whether some common end lies in it; if not, all tokens are in the head
    head: Tokens
    tail: Tokens
    groups: list[str]
    pairs: np.ndarray  # distinct id pairs of the closed groups' links, and how often each occurs
    times: np.ndarray

    @staticmethod
    def of(tokens: Tokens) -> Fragment:
        ends = tokens.common_ends()
        if not len(ends):
            return Fragment(False, tokens, Tokens(), [], NO_LONGS, NO_LONGS)
        inner = tokens.between(ends[0], ends[-1])
        pairs, times = np.unique(linked(inner)[0], return_counts=True)
        return Fragment(True, tokens.between(-1, ends[0]), tokens.between(ends[-1], np.iinfo(np.int64).max),
                        group_texts(inner, ends[1:]), pairs, times)

    def __add__(self, other: Fragment) -> Fragment:
        """This fragment and the one right after it, as one."""
        meeting = Fragment.of((self.tail if self.bounded else self.head) + other.head)
        if self.bounded:
            meeting = meeting.closed_in_front()
        joined = Fragment(
            self.bounded or meeting.bounded,
            self.head if self.bounded else meeting.head,
            meeting.tail,
            self.groups + meeting.groups,
            *_summed([(self.pairs, self.times), (meeting.pairs, meeting.times)]),
        )
        if other.bounded:
            joined.tail = other.tail
            joined.groups += other.groups
            joined.pairs, joined.times = _summed([(joined.pairs, joined.times), (other.pairs, other.times)])
        return joined

    def closed_in_front(self) -> Fragment:
        """The same stretch, once a common end is known to lie right before it."""
        if not self.bounded:
            return Fragment(True, Tokens(), self.head, [], NO_LONGS, NO_LONGS)
        if not len(self.head.a):
            return self
        pairs, times = np.unique(linked(self.head)[0], return_counts=True)
        pairs, times = _summed([(pairs, times), (self.pairs, self.times)])
        return Fragment(True, Tokens(), self.tail, group_texts(self.head, self.head.a_ends[-1:]) + self.groups, pairs, times)


def _summed(counts: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in counts]), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, at, np.concatenate([n for _, n in counts]))
    return keys, total


# ---------------------------------------------------------------- both tokenizers

class Aligner:
    """Byte-level tokenizer A (its JSON text) beside SentencePiece model B (its file's content)."""

    def __init__(self, spec: str, model: bytes):
        self._a = Tokenizer.from_str(spec)
        self._a.encode_special_tokens = True  # a special token's name in a text is ordinary text
        size = self._a.get_vocab_size()
        self._a_widths = np.array([len(self._a.id_to_token(i)) for i in range(size)], np.int64)
        self._b = piece_model(model)
        self._b_widths = self._b.widths()
        self.words = KeptWords(self._align_words, KEPT_ALIGNED)

    def cut(self, text: str) -> list[str]:
        """Words behind their leading spaces; both tokenizers begin anew at each."""
        if text[0] == " " or _SPACE_AFTER_SPACE.search(text):
            return _WORD_START.split(" " + text)
        return [" " + word for word in text.split(" ")]

    def _align_words(self, words: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each word: tokens of A and B, groups, the groups' text, the links' id pairs."""
        for at in range(0, len(words), 5000):
            some = words[at : at + 5000]
            a = [one.ids for one in self._a.encode_batch_fast(some, add_special_tokens=False)]
            a_counts = np.fromiter(map(len, a), np.int64, len(a))
            a = np.fromiter(chain.from_iterable(a), np.int64, a_counts.sum())
            b, b_stops = self._piece_ids(some)
            tokens = Tokens(a, np.cumsum(self._a_widths[a]), b, np.cumsum(self._b_widths[b]))
            stops = tokens.a_ends[np.cumsum(a_counts) - 1]
            ends = tokens.common_ends()
            texts = group_texts(tokens, ends)
            pairs, places = linked(tokens)
            group_stops = np.searchsorted(ends, stops, "right").tolist()
            link_stops = (np.searchsorted(places, stops, "right") * 8).tolist()
            data, g, k = pairs.tobytes(), 0, 0
            for n_a, n_b, h, m in zip(a_counts.tolist(), np.diff(b_stops, prepend=0).tolist(), group_stops, link_stops):
                yield n_a, n_b, h - g, texts[g] if h - g == 1 else ";".join(texts[g:h]), data[k:m]
                g, k = h, m

    def _piece_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """B's ids of all words, and where each word's end."""
        parts = [self._b.split(word) if "  " in word else (word,) for word in words]
        ids, stops = self._b.encode_words(list(chain.from_iterable(parts)))
        return ids.astype(np.int64), stops[np.cumsum([len(one) for one in parts]) - 1]

    def parts(self, text: str, part_chars: int) -> Iterator[tuple[int, int, str, int, str]]:
        """A long text in parts: number, and for each tokenizer the byte where its share starts, and that share."""
        text = " " + text
        a = b = a_byte = b_byte = number = 0
        while a < len(text) or b < len(text):
            goal = (number + 1) * part_chars
            found = _ALWAYS_CUT.search(text, max(goal, a)) if goal < len(text) else None
            a_next = found.start() if found else len(text)
            b_next = self._b.safe_cut(text, max(goal, b)) if goal < len(text) else len(text)
            yield number, a_byte, text[a:a_next], b_byte, text[b:b_next]
            a_byte += len(text[a:a_next].encode())
            b_byte += len(text[b:b_next].encode())
            a, b, number = a_next, b_next, number + 1

    def fragment(self, a_byte: int, a_text: str, b_byte: int, b_text: str) -> Fragment:
        a = np.array(self._a.encode(a_text, add_special_tokens=False).ids, np.int64)
        b = np.frombuffer(self._b.encode_parts([b_text])[0], "<i4").astype(np.int64)
        return Fragment.of(Tokens(a, a_byte + np.cumsum(self._a_widths[a]), b, b_byte + np.cumsum(self._b_widths[b])))


@functools.lru_cache(maxsize=1)
def aligner(spec: str, model: bytes) -> Aligner:
    """The worker's aligner for two tokenizers."""
    return Aligner(spec, model)


# ---------------------------------------------------------------- blocks of documents

#: ``words`` holds each document's words one after another, as places in the block's word list;
#: word w has the pairs ``pair_at[pair_stops[w - 1] : pair_stops[w]]``, each ``times`` often.
BLOCKS = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
    "n_links array<long>, hashes array<string>, word_stops binary, words binary, pair_stops binary, "
    "pair_at binary, times binary, pairs array<long>, pair_counts array<long>"
)
FRAGMENTS = (
    "key long, doc_id long, part long, bounded boolean, head array<array<long>>, tail array<array<long>>, "
    "groups string, n_groups long, n_a long, n_b long, pairs array<long>, times array<long>"
)
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def _arrow(rows: dict[str, list], like: pa.Schema | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(rows, schema=like)


def _schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a simple DDL text."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}

    def kind(name: str) -> pa.DataType:
        return pa.list_(kind(name[6:-1])) if name.startswith("array<") else kinds[name]

    return pa.schema([(name, kind(what)) for name, what in (one.split(" ") for one in ddl.split(", "))])


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _sums(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sums of the runs of ``values`` that end at ``stops``; an empty run gives 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[stops] - total[np.concatenate([[0], stops[:-1]])] if len(stops) else NO_LONGS


def _block(own: Aligner, number: int, doc_ids: list[int | None], cut: list[list[str]]) -> dict[str, list]:
    known = own.words.of(cut)
    words = list(set().union(*cut))
    place = {word: at for at, word in enumerate(words)}
    facts = [known[word] for word in words]
    flat = np.fromiter(map(place.__getitem__, chain.from_iterable(cut)), np.int32)
    word_stops = np.cumsum([len(one) for one in cut], dtype=np.int64)
    links = np.frombuffer(b"".join([one[4] for one in facts]), np.int64)
    link_counts = np.array([len(one[4]) // 8 for one in facts], np.int64)
    pairs, pair_at = np.unique(links, return_inverse=True)
    pair_stops = np.cumsum(link_counts)
    uses = np.bincount(flat, minlength=len(words))
    counts = np.bincount(pair_at, np.repeat(uses, link_counts), len(pairs)).astype(np.int64)
    numbers = [np.array([one[k] for one in facts], np.int64)[flat] for k in range(3)] if words else [NO_LONGS] * 3
    texts = {word: one[3] for word, one in zip(words, facts)}.__getitem__
    hashes = [hashlib.sha256(";".join(map(texts, one)).encode()).hexdigest() if one else "" for one in cut]
    return {
        "block": [number], "doc_ids": [doc_ids],
        "n_a": [_sums(numbers[0], word_stops)], "n_b": [_sums(numbers[1], word_stops)],
        "n_groups": [_sums(numbers[2], word_stops)],
        "n_links": [_sums(link_counts[flat] if words else NO_LONGS, word_stops)], "hashes": [hashes],
        "word_stops": [_packed(word_stops)], "words": [_packed(flat)], "pair_stops": [_packed(pair_stops)],
        "pair_at": [_packed(pair_at.astype(np.int32))], "times": [None],
        "pairs": [pairs], "pair_counts": [counts],
    }


def _short_blocks(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, like = aligner(spec, model), _schema(BLOCKS)
        number = TaskContext.get().partitionId() << 32
        ids, cut, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                cut.append(own.cut(text) if text and SPACE not in text else [])
                size += len(text or "")
                if size >= BLOCK_CHARS:
                    yield _arrow(_block(own, number, ids, cut), like)
                    number, ids, cut, size = number + 1, [], [], 0
        if ids:
            yield _arrow(_block(own, number, ids, cut), like)
        own.words.forget()
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(blocks, BLOCKS)


def _fragment_row(key: int, doc_id: int | None, part: int, one: Fragment, groups: str, n_groups: int,
                  n_a: int, n_b: int) -> dict[str, list]:
    return {
        "key": [key], "doc_id": [doc_id], "part": [part], "bounded": [one.bounded],
        "head": [list(one.head.parts())], "tail": [list(one.tail.parts())], "groups": [groups],
        "n_groups": [n_groups], "n_a": [n_a], "n_b": [n_b], "pairs": [one.pairs], "times": [one.times],
    }


def _long_fragments(docs: DataFrame, spec: str, model: bytes, part_chars: int) -> DataFrame:
    """One fragment for each long document, joined from parts that were aligned apart."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(spec, model)
        for batch in batches:
            for key, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "text"))):
                for number, a_byte, a_text, b_byte, b_text in own.parts(text, part_chars):
                    yield _arrow({"key": [key], "doc_id": pa.array([doc_id], pa.int64()), "part": [number], "a_byte": [a_byte],
                                  "a_text": [a_text], "b_byte": [b_byte], "b_text": [b_text]})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, like = aligner(spec, model), _schema(FRAGMENTS)
        for batch in batches:
            for row in batch.to_pylist():
                one = own.fragment(row["a_byte"], row["a_text"], row["b_byte"], row["b_text"])
                n_a = sum(text.count(",") + 1 for text in (g.split("|")[0] for g in one.groups))
                n_b = sum(text.count(",") + 1 for text in (g.split("|")[1] for g in one.groups))
                yield _arrow(_fragment_row(row["key"], row["doc_id"], row["part"], one, ";".join(one.groups),
                                           len(one.groups), n_a, n_b), like)

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["part"])
        texts, n_groups, n_a, n_b, whole = [], 0, 0, 0, None
        for row in rows:
            head, tail = (Tokens(*(np.array(x, np.int64) for x in row[c])) for c in ("head", "tail"))
            pairs, times = np.array(row["pairs"], np.int64), np.array(row["times"], np.int64)
            one = Fragment(row["bounded"], head, tail, [], pairs, times)
            whole = one if whole is None else whole + one
            for text in whole.groups:  # groups that this joint closed
                a, b = text.split("|")
                n_a, n_b = n_a + a.count(",") + 1, n_b + b.count(",") + 1
            n_groups += len(whole.groups) + row["n_groups"]
            n_a, n_b = n_a + row["n_a"], n_b + row["n_b"]
            texts += [*whole.groups, *([row["groups"]] if row["groups"] else [])]
            whole.groups = []
        return pa.Table.from_pydict(
            _fragment_row(rows[0]["key"], rows[0]["doc_id"], rows[0]["part"] // FAN_IN, whole, ";".join(texts), n_groups, n_a, n_b),
            schema=_schema(FRAGMENTS))

    cut = docs.select("key", "doc_id", "text").mapInArrow(
        parts, "key long, doc_id long, part long, a_byte long, a_text string, b_byte long, b_text string")
    found = stored(cut.repartition("key", "part").mapInArrow(align, FRAGMENTS), "fragments")
    most = found.agg(F.max("part")).first()[0] or 0
    while True:
        found = found.groupBy("key", F.floor(F.col("part") / FAN_IN)).applyInArrow(join, FRAGMENTS)
        most //= FAN_IN
        if not most:
            return found


def _long_blocks(docs: DataFrame, spec: str, model: bytes, part_chars: int) -> DataFrame:
    """A block for each long document, whose links count as those of one long word."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        like = _schema(BLOCKS)
        for batch in batches:
            for row in batch.to_pylist():
                head = Tokens(*(np.array(x, np.int64) for x in row["head"]))
                one = Fragment(row["bounded"], head, Tokens(), [], np.array(row["pairs"], np.int64),
                               np.array(row["times"], np.int64)).closed_in_front()
                a, b = len(head.a), len(head.b)
                text = ";".join([*one.groups, *([row["groups"]] if row["groups"] else [])])
                yield _arrow({
                    "block": [-1 - row["key"]], "doc_ids": [[row["doc_id"]]], "n_a": [[row["n_a"] + a]],
                    "n_b": [[row["n_b"] + b]], "n_groups": [[row["n_groups"] + len(one.groups)]],
                    "n_links": [[int(one.times.sum())]], "hashes": [[hashlib.sha256(text.encode()).hexdigest()]],
                    "word_stops": [_packed(np.array([1]))], "words": [_packed(np.zeros(1, np.int32))],
                    "pair_stops": [_packed(np.array([len(one.pairs)]))],
                    "pair_at": [_packed(np.arange(len(one.pairs), dtype=np.int32))],
                    "times": [_packed(one.times)], "pairs": [one.pairs], "pair_counts": [one.times],
                }, like)

    return _long_fragments(docs, spec, model, part_chars).mapInArrow(blocks, BLOCKS)


# ---------------------------------------------------------------- the corpus

def align_blocks(docs: DataFrame, spec: str, model: bytes, part_chars: int = PART_CHARS) -> DataFrame:
    """All documents in aligned blocks, stored in the shared folder."""
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("key"))
    long = (F.length("text") > part_chars) & ~F.contains("text", F.lit(SPACE))
    short = _short_blocks(rows.where(~F.coalesce(long, F.lit(False))), spec, model)
    return stored(short.unionByName(_long_blocks(rows.where(long), spec, model, part_chars)), "aligned-blocks")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, a, b, links, best``: links of each id pair in the corpus, and whether B's id has no more with any other."""
    each = blocks.select(F.explode(F.arrays_zip("pairs", "pair_counts")).alias("x")).select("x.*")
    sums = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_counts").alias("links"))
    ids = sums.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "links")
    most = ids.groupBy("b").agg(F.max("links").alias("most"))
    return ids.join(most, "b").select("pair", "a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, spec: str, model: bytes, part_chars: int = PART_CHARS) -> DataFrame:
    """Per document: tokens of both, groups, links, and how its links rank in the corpus (``ALIGNED``)."""
    blocks = align_blocks(docs, spec, model, part_chars)
    counts = stored(pair_counts(blocks), "pair-counts")
    back = (
        blocks.select("block", F.explode("pairs").alias("pair")).join(counts, "pair")
        .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "links", "best"))).alias("known"))
        .select("block", "known.links", "known.best")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        like = _schema(ALIGNED)
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                raw = {c: _unpacked(row[c].as_py(), kind) for c, kind in (
                    ("word_stops", "i8"), ("words", "i4"), ("pair_stops", "i8"), ("pair_at", "i4"))}
                times = _unpacked(row["times"].as_py(), "i8") if row["times"].is_valid else 1
                totals = []
                for name in ("best", "links"):
                    known = np.array(row[name].as_py() or [], np.int64)
                    of_word = _sums(known[raw["pair_at"]] * times, raw["pair_stops"])
                    totals.append(_sums(of_word[raw["words"]] if len(of_word) else NO_LONGS, raw["word_stops"]))
                yield _arrow({
                    "doc_id": row["doc_ids"].values, "n_a": row["n_a"].values, "n_b": row["n_b"].values,
                    "n_groups": row["n_groups"].values, "n_links": row["n_links"].values,
                    "n_best": totals[0], "count_sum": totals[1], "groups_sha256": row["hashes"].values,
                }, like)

    kept = ("block", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "hashes", "word_stops", "words", "pair_stops", "pair_at", "times")
    return blocks.select(*kept).join(back, "block", "left").mapInArrow(documents, ALIGNED)
