"""SentencePiece byte-pair encoding and decoding over whole columns of texts.

A model's merges never join a character that isn't a space to a space after it, so a text is
cut into words there, and each distinct word is encoded once per worker. New words are encoded
together, as flat numpy arrays of symbols, in rounds: find the best pair of neighbours in every
word (a segmented minimum of the pairs' ranks), merge all its occurrences from the left, close
the gaps, and go on until no pair is left. Decoding joins the pieces' bytes.

Ids equal those of the sentencepiece library for byte-pair models with byte fallback, a leading
space and no other normalisation. A null text is an empty one: it has the end id only. Rows and
other columns are kept as they are; an empty table gives an empty one.
"""

from __future__ import annotations

import codecs
import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tendero.llm.kept_words import KeptWords

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
#: New words are encoded in slices of so many characters, which bounds the arrays.
SLICE_CHARS = 4_000_000


def _one_mark_each(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-mark-for-each-bad-byte", _one_mark_each)


class PieceModel:
    """Encodes and decodes with a SentencePiece model given as the content of its file."""

    def __init__(self, content: bytes):
        model = SentencePieceProcessor(model_proto=content)
        size = model.vocab_size()
        self._bytes = np.full(256, -1, np.int32)
        pieces: dict[str, int] = {}
        self._surface: list[bytes] = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._surface.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self._surface.append(b"")
            elif model.is_unknown(i):
                self._surface.append(model.decode([i]).encode())
            else:
                pieces[piece] = i
                self._surface.append(piece.replace(SPACE, " ").encode())
        if (self._bytes < 0).any():
            raise ValueError("the model has no byte pieces to fall back on")
        if any(a != SPACE and b == SPACE for p in pieces for a, b in zip(p, p[1:])):
            raise ValueError("the model merges across the start of a word")
        self.end_id = model.eos_id()
        self._leading = frozenset(i for p, i in pieces.items() if p[0] == SPACE)
        self._controls = frozenset(i for i in range(size) if model.is_control(i))
        self._learn_pairs(model, pieces, size)
        self._split = self._splitter(model, pieces)
        self.kept = KeptWords(self._encode_new)

    def _learn_pairs(self, model: SentencePieceProcessor, pieces: dict[str, int], size: int) -> None:
        """Which neighbours merge, into what, and in which order."""
        chars = sorted(set("".join(pieces)))
        symbols = dict(pieces)
        for char in chars:  # a character may occur in pieces without being one
            symbols.setdefault(char, len(symbols) + size)
        self._size = size
        self._symbol_of = np.full(0x110000, -1, np.int32)
        self._place_of = np.zeros(0x110000, np.int32)
        for at, char in enumerate(chars, 1):
            self._symbol_of[ord(char)] = symbols[char]
            self._place_of[ord(char)] = at
        self._meet = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        levels = {score: at for at, score in enumerate(sorted({model.get_score(i) for i in pieces.values()}, reverse=True))}
        self._stride = max(symbols.values()) + 2
        rows = []
        for piece, merged in pieces.items():
            codes = self._place_of[[ord(c) for c in piece]]
            self._meet[codes[:-1], codes[1:]] = True
            level = levels[model.get_score(merged)]
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    rows.append((left * self._stride + right, level, merged))
        rows.sort()
        table = np.array(rows or [(-1, 0, 0)], np.int64)
        self._keys, self._ranks, self._merged = table[:, 0].copy(), table[:, 1].astype(np.int32), table[:, 2].astype(np.int32)

    def _splitter(self, model: SentencePieceProcessor, pieces: dict[str, int]) -> re.Pattern[str]:
        """Words with the spaces before them.

        Where runs of spaces are merged last, from the left, up to a longest piece, a long run
        is cut into such pieces at once; otherwise it would take a round for every space.
        """
        spaces = {len(p): model.get_score(i) for p, i in pieces.items() if set(p) == {SPACE} and len(p) > 1}
        others = [model.get_score(i) for p, i in pieces.items() if set(p) != {SPACE}]
        longest = max(spaces, default=1)
        last = len(set(spaces.values())) == 1 and max(spaces.values()) < min(others)
        if last and set(spaces) == set(range(2, longest + 1)):
            return re.compile(rf"^[^ ]+| {{{longest}}}(?= )| {{1,{longest}}}[^ ]*")
        return re.compile(r"^[^ ]+| +[^ ]*")

    def words(self, text: str) -> list[str]:
        """The text behind its leading space, cut where no merge can reach across."""
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " ":
            return self._split.findall(" " + text)
        return [" " + word for word in text.split(" ")]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each left symbol with the right one."""
        keys = left.astype(np.int64) * self._stride + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        found = (self._keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self._ranks[at], NO_PAIR), self._merged[at]

    def _merge_rounds(self, symbol: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left: the symbols and the places where they start.

        ``last`` marks the last symbol of each word. Occurrences of a word's best pair merge in
        one round, unless merging one of them opens a pair that comes no later; then those
        behind it wait, as they would if merges were made one by one.
        """
        place = np.arange(len(symbol))
        rank, into = np.full(len(symbol), NO_PAIR), np.zeros(len(symbol), np.int32)
        rank[:-1], into[:-1] = self._pairs(symbol[:-1], symbol[1:])
        rank[last] = NO_PAIR
        done = []
        while len(symbol):
            ends = np.flatnonzero(last)
            starts = np.concatenate([[0], ends[:-1] + 1])
            word = np.repeat(np.arange(len(starts)), ends - starts + 1)
            best = np.minimum.reduceat(rank, starts)
            open_ = (best < NO_PAIR)[word]
            if not open_.all():  # finished words leave
                done.append((symbol[~open_], place[~open_]))
                symbol, place, rank, into, last = (x[open_] for x in (symbol, place, rank, into, last))
                continue
            hit = np.flatnonzero(rank == best[word])
            first = np.concatenate([[True], np.diff(hit) != 1])
            order = np.arange(len(hit))
            chosen = hit[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
            merged = into[chosen]
            # Symbols beside each merged pair, as they are once the pairs before it are merged.
            before, after = np.maximum(chosen - 1, 0), np.minimum(chosen + 2, len(symbol) - 1)
            beside = symbol[before]
            follows = np.concatenate([[False], np.diff(chosen) == 2])
            beside = np.where(follows, np.concatenate([[0], merged[:-1]]), beside)
            opened = np.minimum(
                np.where((chosen > 0) & ~last[before], self._pairs(beside, merged)[0], NO_PAIR),
                np.where(~last[chosen + 1], self._pairs(merged, symbol[after])[0], NO_PAIR),
            )
            early = opened <= rank[chosen]
            if early.any():
                limit = np.full(len(starts), len(symbol))
                np.minimum.at(limit, word[chosen[early]], chosen[early])
                chosen = chosen[chosen <= limit[word[chosen]]]
            symbol[chosen] = into[chosen]
            last[chosen] = last[chosen + 1]
            keep = np.ones(len(symbol), bool)
            keep[chosen + 1] = False
            moved = np.cumsum(keep) - 1
            symbol, place, rank, into, last = (x[keep] for x in (symbol, place, rank, into, last))
            new = moved[chosen]
            new = np.concatenate([new, new[new > 0] - 1])
            rank[new] = NO_PAIR
            new = new[~last[new]]
            rank[new], into[new] = self._pairs(symbol[new], symbol[new + 1])
        if not done:
            return symbol, place
        symbol, place = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return symbol[order], place[order]

    def _encode_new(self, words: list[str]) -> Iterator[bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        at = 0
        while at < len(words):
            stop, size = at, 0
            while stop < len(words) and (stop == at or size < SLICE_CHARS):
                size += len(words[stop])
                stop += 1
            ids, stops = self.encode_words(words[at:stop])
            data, start = ids.astype("<i4").tobytes(), 0
            for end in (stops * 4).tolist():
                yield data[start:end]
                start = end
            at = stop

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids one after another, and where each word's end; nothing is kept.

        Words begin with their spaces, and hold no longer run of spaces than a piece can.
        """
        code = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), "<u4")
        stops = np.cumsum([len(word) for word in words])
        near = self._place_of[code]
        last = np.ones(len(code), bool)
        last[:-1] = ~self._meet[near[:-1], near[1:]]  # neighbours that no piece holds never merge
        last[stops - 1] = True
        symbol, place = self._merge_rounds(self._symbol_of[code], last)
        # Characters without a piece become the bytes of their UTF-8 form.
        char = code[place].astype(np.int64)
        plain = (symbol >= 0) & (symbol < self._size)
        width = np.where(plain, 1, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF))
        ids = np.repeat(symbol, width)
        offsets = np.cumsum(width)
        if not plain.all():
            odd = np.flatnonzero(~np.repeat(plain, width))
            owner = np.repeat(np.arange(len(char)), width)[odd]
            behind = offsets[owner] - 1 - odd  # bytes of the character after this one
            wide, tail = width[owner], (char[owner] >> (6 * behind))
            lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[wide] | tail
            ids[odd] = self._bytes[np.where(behind == wide - 1, lead, 0x80 | (tail & 0x3F))]
        return ids, np.concatenate([[0], offsets])[np.searchsorted(place, stops)]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers, without an end id."""
        parts = [self.words(text or "") for text in texts]
        known = self.kept.of(parts)
        return [b"".join([known[word] for word in one]) for one in parts]

    def split(self, part: str) -> list[str]:
        """A part of a text in words behind their spaces, long runs of spaces cut into pieces."""
        return self._split.findall(part)

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """As ``encode``, for parts of longer texts, taken as they stand.

        Ids of such parts are those of the whole text if it was cut at places that
        ``safe_cut`` gives, or before spaces that follow another character.
        """
        words = [self.split(part) for part in parts]
        known = self.kept.of(words)
        return [b"".join([known[word] for word in one]) for one in words]

    def safe_cut(self, text: str, start: int) -> int:
        """The first place from ``start`` on where no merge can join the characters beside it."""
        for at in range(max(start, 1), len(text), 10_000):
            code = np.frombuffer(text[at - 1 : at + 10_000].replace(" ", SPACE).encode("utf-32-le"), "<u4")
            near = self._place_of[code]
            free = np.flatnonzero(~self._meet[near[:-1], near[1:]])
            if len(free):
                return at + int(free[0])
        return len(text)

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the leading space that encoding adds."""
        surface, controls = self._surface, self._controls
        while ids and ids[-1] in controls:
            ids = ids[:-1]
        if not controls.isdisjoint(ids):  # bytes before and after a control id aren't one character
            runs = [[]]
            for i in ids:
                runs.append([]) if i in controls else runs[-1].append(i)
            data = [b"".join([surface[i] for i in run]) for run in runs]
        else:
            data = [b"".join([surface[i] for i in ids])]
        text = "".join([one.decode("utf-8", "one-mark-for-each-bad-byte") for one in data])
        first = next((i for i in ids if i not in controls), None)
        return text[1:] if first in self._leading else text

    def widths(self) -> np.ndarray:
        """The number of bytes that each id stands for."""
        return np.array([len(one) for one in self._surface], np.int64)


@functools.lru_cache(maxsize=2)
def piece_model(content: bytes) -> PieceModel:
    """The worker's encoder for a model file's content."""
    return PieceModel(content)


def with_ids(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text``, an end id last, as the array ``ids`` in its place.

    Another column named ``ids`` gives way.
    """
    docs = docs.drop(ids) if ids != text else docs

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        end = np.array([own.end_id], "<i4").tobytes()
        for batch in batches:
            found = [one + end for one in own.encode(batch.column(text).to_pylist())]
            offsets = np.concatenate([[0], np.cumsum([len(one) // 4 for one in found])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield _replaced(batch, text, ids, lists)

    return docs.mapInArrow(encoded, _schema(docs, text, ids, T.ArrayType(T.IntegerType())))


def with_text(tokens: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``tokens`` with the text that the array ``ids`` stands for as a last column ``text``.

    Another column named ``text`` gives way; null ids give a null text.
    """
    tokens = tokens.drop(text)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        for batch in batches:
            lists = batch.column(ids)
            texts = [None if one is None else own.decode(one) for one in lists.to_pylist()]
            yield batch.append_column(text, pa.array(texts, pa.string()))

    return tokens.mapInArrow(decoded, T.StructType([*tokens.schema.fields, T.StructField(text, T.StringType())]))


def _schema(df: DataFrame, old: str, new: str, kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(new, kind) if f.name == old else f for f in df.schema.fields])


def _replaced(batch: pa.RecordBatch, old: str, new: str, values: pa.Array) -> pa.RecordBatch:
    names = [new if name == old else name for name in batch.schema.names]
    return pa.RecordBatch.from_arrays([values if n == old else batch.column(n) for n in batch.schema.names], names=names)
