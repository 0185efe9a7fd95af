"""Toxicity scores from averaged subword embeddings.

A word is the mean of the vectors of its character n-grams, a passage the mean
of its words, and a linear softmax over that mean gives the class.  Vectors and
softmax are trained together.  A misspelling that was never seen still shares
most n-grams with the word it comes from.

A text scores as its most toxic passage does, since an insult in a long text
would vanish in the mean of all its words.  Repetitions are left out first, so
that a word gains no weight by being repeated.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAM_CHARS = (3, 5)
PASSAGE_WORDS = 6
#: Bounds on the labelled documents of each class used for training, and on their length.
TRAIN_DOCUMENTS = 2_000
TRAIN_CHARS = 8_000
_PUNCTUATION = ".,;:!?\"'()[]{}«»“”„…-"
_MEMORY = 400_000


def subwords(word: str) -> list[int]:
    """Buckets of the word itself and of its character n-grams, ends marked."""
    marked = f"<{word.strip(_PUNCTUATION)}>".encode("utf-32-le")
    low, high = NGRAM_CHARS
    grams = {marked[i : i + 4 * n] for n in range(low, high + 1) for i in range(0, len(marked) - 4 * n + 1, 4)}
    return [zlib.crc32(g) % BUCKETS for g in grams | {marked}]


class WordOdds(dict):
    """Log-odds that each word adds to a text, before averaging."""

    def __init__(self, odds: np.ndarray):
        self.odds = odds.tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= _MEMORY:
            self.clear()
        buckets = subwords(word)
        value = self[word] = sum(map(self.odds.__getitem__, buckets)) / len(buckets)
        return value


def _distinct_words(text: str | None) -> list[str]:
    return list(dict.fromkeys((text or "").lower().split()))


def _passages(odds: np.ndarray) -> np.ndarray:
    """Means of consecutive passages; a short one counts as filled up with neutral words."""
    return np.add.reduceat(odds, np.arange(0, len(odds), PASSAGE_WORDS)) / PASSAGE_WORDS if len(odds) else np.zeros(1)


def _bag(words: list[str], known: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of some words and their weights in the mean."""
    parts = [known.get(w) or known.setdefault(w, subwords(w)) for w in words]
    sizes = np.array([len(p) for p in parts])
    buckets, where = np.unique(np.fromiter((b for p in parts for b in p), dtype=np.int64), return_inverse=True)
    return buckets, np.bincount(where, np.repeat(1 / (sizes * max(len(words), PASSAGE_WORDS)), sizes)).astype(np.float32)


class SubwordModel:
    """Bucket vectors and a two-class softmax, fitted by adaptive gradient steps."""

    def __init__(self, seed: int = 7):
        self.rng = np.random.default_rng(seed)
        self.vectors = self.rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.classes = self.rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, dtype=np.float32)
        self.seen_vectors, self.seen_classes = np.full(BUCKETS, 1e-8, dtype=np.float32), 1e-2

    def fit(self, bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int, rate: float = 0.3) -> None:
        for _ in range(epochs):
            for i in self.rng.permutation(len(bags)):
                buckets, weights = bags[i]
                own = self.vectors[buckets]
                mean = weights @ own
                error = np.exp(np.clip(mean @ self.classes + self.bias, -30, 30))
                error /= error.sum()
                error[labels[i]] -= 1
                back = self.classes @ error
                self.seen_vectors[buckets] += weights**2 * float(back @ back)
                self.vectors[buckets] = own - (rate * weights / np.sqrt(self.seen_vectors[buckets]))[:, None] * back
                step = np.outer(mean, error)
                self.seen_classes += float((step**2).sum())
                self.classes -= rate / math.sqrt(self.seen_classes) * step
                self.bias -= 0.02 * error

    def odds(self) -> tuple[np.ndarray, float]:
        """Each bucket's log-odds for the second class, and the bias."""
        return self.vectors @ (self.classes[:, 1] - self.classes[:, 0]), float(self.bias[1] - self.bias[0])


def train(texts: Iterable[str], toxic: Iterable[int], rounds: int = 3) -> tuple[np.ndarray, float]:
    """Fit on whole texts, then on the most toxic passage of each, chosen anew every round.

    If toxic texts are fewer, each is used up to six times a pass.
    """
    known: dict[str, list[int]] = {}
    rows = [(w, int(y)) for t, y in zip(texts, toxic) if (w := _distinct_words(t))]
    toxic_rows = [r for r in rows if r[1]]
    rows += toxic_rows * (min(6, (len(rows) - len(toxic_rows)) // max(1, len(toxic_rows))) - 1)
    labels, model = [y for _, y in rows], SubwordModel()
    passes = max(1, min(12, 6_000 // max(1, len(rows))))
    model.fit([_bag(w, known) for w, _ in rows], labels, epochs=2 * passes)
    for _ in range(rounds):
        word_odds, chosen = WordOdds(model.odds()[0]), []
        for words, _ in rows:
            at = PASSAGE_WORDS * int(_passages(np.array([word_odds[w] for w in words])).argmax())
            chosen.append(_bag(words[at : at + PASSAGE_WORDS], known))
        model.fit(chosen, labels, epochs=2 * passes)
    return model.odds()


def probability(text: str | None, known: WordOdds, bias: float) -> float:
    """Chance that the most toxic passage of a text is toxic."""
    words = _distinct_words(text)
    best = _passages(np.fromiter(map(known.__getitem__, words), dtype=np.float64, count=len(words))).max()
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, best + bias))))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS, max_chars: int = TRAIN_CHARS
) -> tuple[np.ndarray, float]:
    """Train on up to ``max_documents`` labelled documents of each class.

    They are chosen by a hash of doc_id among the documents of up to
    ``max_chars`` characters, and only they reach the driver.  Rows without
    text, doc_id or label are left out.
    """
    usable = docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text")
    marked = usable.select("doc_id").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
    sample = None
    for value in (0, 1):
        some = marked.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
        sample = some if sample is None else sample.union(some)
    rows = usable.join(sample.distinct(), "doc_id").toPandas().sort_values(["doc_id", "toxic", "text"])
    return train(rows.text, rows.toxic)


def toxicity(model: tuple[np.ndarray, float], text: Column) -> Column:
    """Probability that a text is toxic; a text without words gets that of the bias alone."""
    odds, bias = model

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordOdds(odds)
        for texts in batches:
            yield pd.Series([probability(t, known, bias) for t in texts], dtype="float64")

    return scored(text)
