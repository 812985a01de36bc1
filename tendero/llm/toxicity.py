"""Scores texts for toxicity with a factorization machine over hashed terms.

A linear model adds up what each term says by itself. The factorization machine also gives every
term a short vector; the products of these vectors weigh pairs of terms that occur together, such
as an insult and the name of a group, even where a pair was never seen while learning.

Terms are the text's words in lower case and their first letters, so that inflected forms share
what is learnt. A term's value is its share of the text's words, measured by its usual share in
texts that hold it: what is said again and again weighs more than what is said once. The model is
fitted on a bounded sample of labelled texts (``SAMPLE``), with the terms that differ most between
the two labels, by how many texts hold them or by their shares.

Null and empty texts get the score of a text without any such term. Repeated rows get equal
scores. Without labels of both kinds every text scores 0. Other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import with_other_columns
from tendero.llm.folds import fetched, held_out, learning_rows

#: Labelled texts to learn from, at most.
SAMPLE = 12_000
PLACES = 1 << 22
#: Chi-squared a term must reach, texts that must hold it, and the most terms kept.
LEAST_DIFFERENCE, LEAST_TEXTS, MOST_TERMS = 15.0, 3, 4096
FACTORS = 4
THRESHOLD = 0.3
KEPT_WORDS = 300_000
_WORD = re.compile(r"\w+")
#: Columns of a text's chosen terms, and their values.
Held = tuple[np.ndarray, np.ndarray]


def terms_of(word: str) -> tuple[int, ...]:
    """Hashed places of a word and of its first four and five letters."""
    return tuple({zlib.crc32(x.encode()) % PLACES for x in (word, "^" + word[:4], "^" + word[:5])})


def _joined(texts: list[Held]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every term of ``texts``."""
    row = np.repeat(np.arange(len(texts)), [len(columns) for columns, _ in texts])
    column = np.concatenate([*[columns for columns, _ in texts], np.zeros(0, np.int64)])
    return row, column, np.concatenate([*[values for _, values in texts], np.zeros(0)])


class FactorizationMachine:
    """Weights over chosen places of the hashed terms; ``usual`` has each one's usual share."""

    def __init__(self, places: list[int], usual: list[float], bias: float):
        self.column = {place: i for i, place in enumerate(places)}
        self.usual = np.array(usual, float)
        rng = np.random.default_rng(3)
        self.weights = {
            "bias": np.array([bias]),
            "linear": np.zeros(len(places)),
            "pairs": rng.normal(0, 0.05, (len(places), FACTORS)),
        }
        self._columns: dict[str, tuple[int, ...]] = {}

    def columns(self, text: str) -> Held:
        """The columns and values of the chosen terms that ``text`` holds."""
        known, found = self._columns, Counter()
        if len(known) > KEPT_WORDS:
            known.clear()
        words = Counter(_WORD.findall(text.lower()))
        for word, often in words.items():
            own = known.get(word)
            if own is None:
                own = tuple(self.column[p] for p in terms_of(word) if p in self.column)
                if len(word) < 60:
                    known[word] = own
            for column in own:
                found[column] += often
        columns = np.array(sorted(found), np.int64)
        return columns, self.values(columns, np.array([found[c] for c in columns.tolist()], float) / max(1, words.total()))

    def values(self, columns: np.ndarray, shares: np.ndarray) -> np.ndarray:
        return shares / self.usual[columns]

    def scores(self, texts: list[Held]) -> np.ndarray:
        """Log-odds of toxicity for texts given by their columns and values."""
        return self._scores(*_joined(texts), len(texts))[0]

    def _scores(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        pairs = self.weights["pairs"][column] * value[:, None]
        sums = np.stack([np.bincount(row, pairs[:, f], n) for f in range(FACTORS)], axis=1)
        squares = np.bincount(row, (pairs**2).sum(1), n)
        linear = np.bincount(row, self.weights["linear"][column] * value, n)
        return self.weights["bias"][0] + linear + 0.5 * ((sums**2).sum(1) - squares), sums

    def fit(self, texts: list[Held], labels: np.ndarray, steps: int = 300) -> None:
        """Logistic loss with a quadratic penalty, by Adam over the whole sample."""
        n = len(texts)
        row, column, value = _joined(texts)
        size = len(self.weights["linear"])
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            scores, sums = self._scores(row, column, value, n)
            error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels) / n
            own = error[row] * value
            pull = own[:, None] * (sums[row] - self.weights["pairs"][column] * value[:, None])
            slopes = {
                "bias": np.array([error.sum()]),
                "linear": np.bincount(column, own, size) + 1e-5 * self.weights["linear"],
                "pairs": np.stack([np.bincount(column, pull[:, f], size) for f in range(FACTORS)], axis=1)
                + 1e-4 * self.weights["pairs"],
            }
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                self.weights[k] -= 0.05 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9)


def fit_toxicity(examples: Iterable[tuple[str | None, int]]) -> FactorizationMachine | None:
    """A model from (text, label) pairs; None unless both labels occur."""
    places, shares, labels = [], [], []
    words: dict[str, tuple[int, ...]] = {}
    for text, label in examples:
        own: Counter[int] = Counter()
        held = Counter(_WORD.findall((text or "").lower()))
        for word, often in held.items():
            for place in words.setdefault(word, terms_of(word)):
                own[place] += often
        places.append(np.fromiter(own, np.int32, len(own)))
        shares.append(np.fromiter(own.values(), np.float32, len(own)) / max(1, held.total()))
        labels.append(label)
    label = np.array(labels, float)
    toxic = label.sum()
    if not 0 < toxic < len(label):
        return None
    share, n = toxic / len(label), len(label)
    # Only places that occur have a column in the sums.
    used = np.unique(np.concatenate(places))
    places = [np.searchsorted(used, own) for own in places]
    words.clear()
    count, bad, total, bad_total, squares = np.zeros((5, len(used)))
    for own, part, is_toxic in zip(places, shares, labels):
        count[own] += 1
        total[own] += part
        squares[own] += part**2
        if is_toxic:
            bad[own] += 1
            bad_total[own] += part

    def difference(bad: np.ndarray, total: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return (bad - share * total) ** 2 / (share * (1 - share) * (squares - total**2 / n) + 1e-12)

    often = np.flatnonzero(count >= LEAST_TEXTS)
    by_texts = np.where(count[often] < n, difference(bad[often], count[often], count[often]), 0)
    differs = np.maximum(by_texts, difference(bad_total[often], total[often], squares[often]))
    chosen = often[np.lexsort((often, -differs))][: min(MOST_TERMS, int((differs >= LEAST_DIFFERENCE).sum()))]
    usual = total[chosen] / count[chosen]
    model = FactorizationMachine(used[chosen].tolist(), usual.tolist(), float(np.log(share / (1 - share))))
    column = np.full(len(used), -1)
    column[chosen] = np.arange(len(chosen))
    texts = []
    for own, part in zip(places, shares):
        columns = column[own]
        kept = columns >= 0
        texts.append((columns[kept], model.values(columns[kept], part[kept])))
    model.fit(texts, label)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine | None:
    """Fit on a bounded sample of ``labels.toxic`` that leaves the held-out documents aside."""
    some = learning_rows(labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull()), SAMPLE)
    # At most SAMPLE short rows: small enough for every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "text", "toxic")
    found = sorted(fetched(rows), key=lambda row: row.doc_id)
    return fit_toxicity((row.text, row.toxic) for row in found)


def score_toxicity(docs: DataFrame, model: FactorizationMachine | None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1."""
    kept = docs.schema
    out = docs.select("*", F.lit(0.0).alias("toxicity"))
    if model is None:
        return out

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = model.scores([model.columns(text or "") for text in batch.column("text").to_pylist()])
            yield batch.append_column("toxicity", pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64()))

    return docs.select(*kept.names).mapInArrow(score, out.schema)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    model = learn_toxicity(docs, labels)
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with their columns."""
    model = learn_toxicity(docs, labels)
    return with_other_columns(
        docs, ["doc_id", "text"], lambda rows: score_toxicity(rows, model).where(F.col("toxicity") < THRESHOLD)
    )
