"""Plain-Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def token_ids(path: str, texts: list[str | None], end_id: int) -> list[np.ndarray]:
    """Ids of each text, straight from the tokenizer, with the end id."""
    tokenizer = Tokenizer.from_file(path)
    found = tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [np.array([*x.ids, end_id], "<u4") for x in found]


def crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(_digits(x)) <= 19 and _luhn(_digits(x))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(_digits(x)) <= 15),
}


def personal_data(text: str | None) -> tuple[dict[str, int], str]:
    """Number of finds by kind, and the digest of all finds."""
    found = []
    for place, (kind, (form, holds)) in enumerate(KINDS.items()):
        found += [(m.start(), place, m.end(), kind) for m in re.finditer(form, text or "") if holds(m[0])]
    line = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
    counts = Counter(kind for *_, kind in found)
    return {kind: counts[kind] for kind in KINDS}, hashlib.sha256(line.encode()).hexdigest()


def quality(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    symbols = sum(text.count(x) for x in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def shares(sizes: list[int], weights: list[float], most: int) -> list[float]:
    """Targets by weight; what exceeds ``most`` times a size goes to the others."""
    targets, full = [0.0] * len(sizes), set()
    while len(full) < len(sizes):
        rest = sum(sizes) - sum(most * sizes[i] for i in full)
        weight = sum(weights[i] for i in range(len(sizes)) if i not in full)
        targets = [most * sizes[i] if i in full else rest * weights[i] / weight for i in range(len(sizes))]
        over = {i for i in range(len(sizes)) if i not in full and targets[i] > most * sizes[i]}
        if not over:
            break
        full |= over
    return [float(most * sizes[i]) if i in full else float(targets[i]) for i in range(len(sizes))]


def best(query: tuple[int, list[int]], vectors: list[tuple[int, list[int]]], k: int) -> list[tuple[int, int]]:
    """The ``k`` highest inner products as (id, score), ties to the smaller id."""
    scored = [(sum(a * b for a, b in zip(query[1], x)), i) for i, x in vectors if i != query[0] and len(x) == len(query[1])]
    return [(i, score) for score, i in sorted(scored, key=lambda s: (-s[0], s[1]))[:k]]


def similarity(a: str, b: str, width: int = 5) -> float:
    """Common share of two texts' shingles; repeated shingles count each time."""

    def cut(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        size = min(width, len(words))
        return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else Counter()

    x, y = cut(a), cut(b)
    return (x & y).total() / max(1, (x | y).total())


def groups(links: list[tuple], nodes: list) -> dict:
    """The smallest member of each node's component."""
    root = {node: node for node in nodes}

    def of(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((of(a), of(b)))
        root[high] = low
    return {node: of(node) for node in nodes}
