"""Names the language of texts: the family first, then the language within it.

Languages of one family share much of their spelling, so telling all languages apart at once
spends most of the model on easy cases. Here one-versus-one linear support vector machines choose
the family, and others, which have only seen texts of that family, choose the language.

Features are the letters of each word and of its borders in groups of one to four, and the word
itself, hashed. A text's features are the mean over its words' groups, so length doesn't matter.
A word's part in every decision is summed up once per worker and then looked up.

The model is fitted on a bounded sample (``SAMPLE``) of texts and of short parts of them. Null
texts and texts without a letter are ``und`` with score 0, as is everything if no text has a
language. Repeated rows get equal results. Other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.folds import fetched, held_out, learning_rows

#: Texts to learn from, at most, and the places that features are hashed to.
SAMPLE = 3000
PLACES = 4096
KEPT_WORDS = 200_000
#: Words of a long text that are summed at a time.
WORDS_AT_ONCE = 100_000
UNKNOWN = "und"

#: Closely related languages. A language that is in no list is a family of its own.
FAMILIES: dict[str, tuple[str, ...]] = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
_WORD = re.compile(r"[^\W\d_]+")


def family_of(language: str) -> str:
    return next((family for family, own in FAMILIES.items() if language in own), language)


def _places(word: str) -> list[int]:
    padded = f" {word} "
    groups = [padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)]
    return [zlib.crc32(x.encode()) % PLACES for x in [*groups, "=" + word]]


def _features(words: list[str]) -> np.ndarray:
    found = [place for word in words for place in _places(word)]
    return np.bincount(found, minlength=PLACES).astype(np.float32) / max(1, len(found))


def _machine(x: np.ndarray, y: np.ndarray, steps: int = 150) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss; ``y`` is 1 or -1."""
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    mean = x.mean(0)
    x = x - mean
    scale = 1 / np.sqrt((x**2).sum(1).mean() + 1e-12)
    x *= scale
    w, bias, last, last_bias = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1], np.float32), 0.0
    for step in range(steps):
        ahead = step / (step + 3)
        v, b = w + ahead * (w - last), bias + ahead * (bias - last_bias)
        short = np.maximum(0, 1 - y * (x @ v + b))
        pull = share * short * y
        last, last_bias = w, bias
        w, bias = v + 0.2 * (2 * pull @ x - 1e-3 * v), b + 0.2 * float(2 * pull.sum())
    return w * scale, bias - float(w * scale @ mean)


class Identifier:
    """Decisions between pairs of families, and between pairs of languages of one family."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        families = np.array([family_of(language) for language in languages])
        names = np.array(languages)
        self.members = {f: sorted(set(names[families == f])) for f in sorted(set(families))}
        weights, biases = [], []
        self.pairs: list[tuple[str, str]] = []
        groups = [(sorted(self.members), families), *[(own, names) for own in self.members.values()]]
        for group, by in groups:
            for a, b in combinations(group, 2):
                some = (by == a) | (by == b)
                w, bias = _machine(x[some], np.where(by[some] == a, 1, -1).astype(np.float32))
                self.pairs.append((a, b))
                weights.append(w)
                biases.append(bias)
        self.weights = np.array(weights, np.float32).reshape(len(weights), PLACES)
        self.biases = np.array(biases)
        self._known: dict[str, int] = {}
        self._rows = np.zeros((KEPT_WORDS + WORDS_AT_ONCE, len(self.pairs) + 1))

    def _row(self, word: str) -> np.ndarray:
        places = _places(word)
        return np.append(self.weights[:, places].sum(1), len(places))

    def _choose(self, group: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The member that wins most clearly, and how sure its closest decision is."""
        if len(group) == 1:
            return group[0], 1.0
        against = {
            a: [margins[a, b] if (a, b) in margins else -margins[b, a] for b in group if b != a] for a in group
        }
        best = max(group, key=lambda a: (sum(m > 0 for m in against[a]), sum(np.clip(against[a], -2, 2))))
        return best, float(1 / (1 + np.exp(-3 * np.clip(min(against[best]), -9, 9))))

    def identify(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall((text or "").lower())
        if not any(letter.isalpha() for word in words for letter in word):
            return UNKNOWN, 0.0
        known = self._known
        total = np.zeros(len(self.pairs) + 1)
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            if len(known) > KEPT_WORDS:
                known.clear()
            for word in dict.fromkeys(some):
                if word not in known:
                    self._rows[len(known)] = self._row(word)
                    known[word] = len(known)
            total += self._rows[[known[word] for word in some]].sum(0)
        margins = dict(zip(self.pairs, total[:-1] / total[-1] + self.biases))
        family, sure = self._choose(list(self.members), margins)
        language, surer = self._choose(self.members[family], margins)
        return language, sure * surer


def fit_languages(examples: Iterable[tuple[str | None, str]]) -> Identifier | None:
    """An identifier from (text, language) pairs; None if no text has a letter."""
    x, languages = [], []
    for text, language in examples:
        words = _WORD.findall((text or "").lower())
        if not words:
            continue
        # Short parts teach the machines to decide on little text as well.
        at = zlib.crc32(words[0].encode()) % len(words)
        for part in (words, words[at : at + 6]):
            x.append(_features(part))
            languages.append(language)
    return Identifier(np.array(x), languages) if x else None


def learn_languages(docs: DataFrame) -> Identifier | None:
    """Fit on a bounded sample that leaves the held-out documents aside."""
    some = learning_rows(docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull()), SAMPLE)
    return fit_languages((row.text, row.lang) for row in fetched(some))


def language_report(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document."""
    model = learn_languages(docs)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.identify(text) if model else (UNKNOWN, 0.0) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "held_out": batch["held_out"],
                 "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}
            )

    # Ids travel as text, since pandas rounds large whole numbers that stand beside a null.
    rows = docs.select(F.col("doc_id").cast("string"), held_out().alias("held_out"), "text")
    found = rows.mapInPandas(identify, "doc_id string, held_out boolean, lang_pred string, score double")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
