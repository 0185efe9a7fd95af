"""Draw documents that resemble a target text, by importance weights of hashed features.

Features are words and pairs of neighbouring words, hashed by CRC-32 into
buckets.  Each batch of texts gets a dictionary of its distinct words as an
Aho-Corasick automaton, which carries the CRC of every word.  A scan then yields
these numbers in the order of the text, and the CRC of a pair follows from those
of its words, so that no feature is ever spelled out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored

BUCKETS = 10_000
#: Texts that share a dictionary.
DICTIONARY_TEXTS = 2_000
#: Characters of words, lower case: digits, letters and everything beyond ASCII; others become spaces.
_WORD = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_NORMAL = bytes(b if b in _WORD else 32 for b in bytes(range(256)).lower())


class CrcAppender:
    """CRC-32 of joined strings from the CRCs of their parts.

    Appending ``n`` bytes multiplies a CRC by a power of x, which is linear in
    its bits; four tables of 256 entries per length hold the products.
    """

    def __init__(self):
        self.rows: dict[int, int] = {}
        self.tables = np.zeros((0, 4, 256), dtype=np.uint32)
        byte = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte = np.where(byte & 1, byte >> 1 ^ 0xEDB88320, byte >> 1).astype(np.uint32)
        shifts = [np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)]
        # One zero byte moves a CRC down by eight bits and folds the lowest byte in.
        self.powers = [np.stack([(v >> 8) ^ byte[v & 255] for v in shifts])]

    @staticmethod
    def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
        return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]

    def _row(self, length: int) -> int:
        """Place of the tables for ``length`` bytes, made by squaring on first use."""
        if length not in self.rows:
            made, i = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)]), 0
            while length >> i:
                if i == len(self.powers):
                    self.powers.append(self._apply(self.powers[-1], self.powers[-1]))
                if length >> i & 1:
                    made = self._apply(self.powers[i], made)
                i += 1
            self.rows[length] = len(self.tables)
            self.tables = np.concatenate([self.tables, made[None]])
        return self.rows[length]

    def join(self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """CRCs of left + right, given both CRCs and the lengths of the right parts."""
        distinct, at = np.unique(lengths, return_inverse=True)
        row = np.array([self._row(int(n)) for n in distinct], dtype=np.int64)[at]
        t = self.tables
        return t[row, 0, left & 255] ^ t[row, 1, left >> 8 & 255] ^ t[row, 2, left >> 16 & 255] ^ t[row, 3, left >> 24] ^ right


class FeatureBuckets:
    """Buckets of all words and pairs of neighbouring words of texts."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.appender = CrcAppender()

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text of each feature, its bucket, number of words per text)."""
        plain = [b" ".join((t or "").encode().translate(_NORMAL).split()).decode("latin-1") for t in texts]
        words = list({w for p in plain for w in p.split(" ")} - {""})
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        automaton = ahocorasick.Automaton()
        for i, word in enumerate(words):
            automaton.add_word(f" {word} ", i)
        automaton.make_automaton()
        payload = itemgetter(1)
        found = [np.fromiter(map(payload, automaton.iter(f" {p} ")), dtype=np.int64) if p else np.zeros(0, np.int64) for p in plain]
        counts = np.array([len(f) for f in found])
        owner, found = np.repeat(np.arange(len(texts)), counts), np.concatenate(found)

        coded = [w.encode("latin-1") for w in words]
        crcs = np.array([crc32(w) for w in coded], dtype=np.uint32)
        spaced = np.array([crc32(b" ", c) for c in crcs.tolist()], dtype=np.uint32)
        lengths = np.array([len(w) for w in coded])
        second = np.flatnonzero(owner[1:] == owner[:-1]) + 1
        left, right = found[second - 1], found[second]
        pairs = self.appender.join(spaced[left], crcs[right], lengths[right])
        return np.concatenate([owner, owner[second]]), np.concatenate([crcs[found], pairs]).astype(np.int64) % self.buckets, counts


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of column ``text`` fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = FeatureBuckets(buckets)
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), DICTIONARY_TEXTS):
                total += np.bincount(features(batch["text"].iloc[at : at + DICTIONARY_TEXTS].tolist())[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    sums = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in sums.toLocalIterator():  # at most one row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in the target and in the corpus, rounded down."""
    s, t, buckets = int(raw.sum()), int(target.sum()), len(raw)
    ratios = [(b + 1) * (s + buckets) / ((a + 1) * (t + buckets)) for a, b in zip(raw.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _luck(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths from a hash of the document's id: the highest scores are then a weighted draw."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / F.lit(float(1 << 32)))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """Weigh documents by likeness to ``target`` and draw ``percent`` of them.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` for every row of ``docs``.  ``weight`` is the rounded mean gain of
    the text's features, ``score`` adds noise, and the highest scores are
    drawn among the documents of ``min_words`` or more; ``rank`` is null for
    all others.  Equal scores go to the smaller doc_id.  A null or wordless
    text has weight 0.  A row without doc_id has no score and isn't drawn, but
    counts among the documents.  Repeated rows are drawn each on its own.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = FeatureBuckets(buckets)
        for batch in batches:
            for at in range(0, len(batch), DICTIONARY_TEXTS):
                part = batch.iloc[at : at + DICTIONARY_TEXTS]
                owner, bucket, words = features(part["text"].tolist())
                n = np.bincount(owner, minlength=len(part))
                total = np.bincount(owner, weights=gains[bucket], minlength=len(part)).astype(np.int64)
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_words": words, "n_features": n, "weight": total // np.maximum(n, 1)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInPandas(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _luck(F.col("doc_id"), seed)), "resampling-scores")

    # Scores are whole numbers in a narrow range, so the ranks before each are few; equal ones are ranked apart.
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    sizes = able.where("score is not null").groupBy("score").agg(F.count("*").alias("size"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("score", F.coalesce(F.sum("size").over(higher), F.lit(0)).alias("before")).where(F.col("before") < drawn)
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = able.join(F.broadcast(starts), "score").withColumn("rank", rank)
    chosen = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = [*scored.columns, "rank"]
    last = starts.agg(F.min("score")).first()[0]
    rest = scored.where((F.col("n_words") < min_words) | F.col("score").isNull() | (F.lit(last).isNull() | (F.col("score") < F.lit(last))))
    return chosen.select(*columns).unionByName(rest.withColumn("rank", F.lit(None).cast("long")).select(*columns))
