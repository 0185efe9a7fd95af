"""Language identification by cross-parsing against labelled text.

A text is cut greedily into the longest phrases that occur in a language's
sample.  The closer the text is to the language, the longer the phrases and
the fewer of them; this number, normalised by the letters of the text and the
size of the sample, estimates the cross entropy between the two.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bound on the labelled text that a language's automaton is built from, in characters.
SAMPLE_CHARS = 150_000
#: Bound on the documents that the sample is drawn from, for each language.
SAMPLE_DOCUMENTS = 400
_WORDS = re.compile(r"[^\W\d_]+")
#: Words whose phrase counts a task remembers, and the bits each count has in them.
_MEMORY = 200_000
_BITS = 40


class SuffixAutomaton:
    """All substrings of a text; follows another text through them."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        length, link, last = [0], [-1], 0
        for c in text:
            state = len(length)
            length.append(length[last] + 1)
            link.append(0)
            self.next.append({})
            p = last
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = state
                p = link[p]
            if p >= 0:
                q = self.next[p][c]
                if length[q] == length[p] + 1:
                    link[state] = q
                else:
                    copy = len(length)
                    length.append(length[p] + 1)
                    link.append(link[q])
                    self.next.append(dict(self.next[q]))
                    while p >= 0 and self.next[p].get(c) == q:
                        self.next[p][c] = copy
                        p = link[p]
                    link[q] = link[state] = copy
            last = state

    def phrases(self, text: str) -> int:
        """Longest matches that ``text`` falls into, an unknown character being one."""
        count, at, steps = 0, 0, self.next
        for c in text:
            onward = steps[at].get(c)
            if onward is None:
                count += at > 0  # the phrase so far ends; at 0 there is none
                onward = steps[0].get(c)
                if onward is None:
                    count, onward = count + 1, 0
            at = onward
        return count + (at > 0)


class PhraseCounts(dict):
    """Phrases of a word by each automaton, packed into one integer."""

    def __init__(self, automata: list[SuffixAutomaton]):
        self.automata = automata

    def __missing__(self, word: str) -> int:
        if len(self) >= _MEMORY:
            self.clear()
        padded = f" {word} "
        count = self[word] = sum(a.phrases(padded) << (_BITS * i) for i, a in enumerate(self.automata))
        return count


class CrossParser:
    """Chooses the language whose sample parses a text into the fewest phrases.

    Phrases end with their word, so that a word is parsed once and remembered.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.counts = PhraseCounts([SuffixAutomaton(samples[lang]) for lang in self.languages])
        # A longer sample holds longer phrases by chance, by the logarithm of its length.
        self.weights = np.array([math.log2(max(2, len(samples[lang]))) for lang in self.languages])

    def identify(self, text: str | None) -> tuple[str, float]:
        words = _WORDS.findall((text or "").lower())
        # Fractions and raised digits count as word characters, but are no letters.
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        packed = sum(map(self.counts.__getitem__, words))
        phrases = np.array([packed >> (_BITS * i) & ((1 << _BITS) - 1) for i in range(len(self.languages))])
        bits = phrases * self.weights / (sum(map(len, words)) + len(words))
        odds = np.exp2(-8 * (bits - bits.min()))
        return self.languages[int(bits.argmin())], float(odds.max() / odds.sum())


def language_samples(labelled: DataFrame, max_chars: int = SAMPLE_CHARS, max_documents: int = SAMPLE_DOCUMENTS) -> dict[str, str]:
    """Up to ``max_chars`` characters of words of each value of ``lang``.

    Rows without text or language are left out.  Documents are taken whole, in
    the order of a hash of their text, until the bound is reached; so neither
    the order of the rows nor how texts begin decides.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    first = Window.partitionBy("lang").orderBy("key")
    chosen = rows.select("lang", "key", F.length("text").alias("chars")).distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= max_documents)
    before = F.sum("chars").over(first.rowsBetween(Window.unboundedPreceding, -1))
    chosen = chosen.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < max_chars).select("lang", "key")
    parts = rows.join(chosen, ["lang", "key"]).select("lang", F.struct("key", F.substring("text", 1, max_chars).alias("text")).alias("part"))
    ranked = parts.groupBy("lang").agg(F.sort_array(F.collect_set("part")).alias("parts")).select("lang", F.col("parts.text").alias("texts"))
    samples = {}
    for row in ranked.toLocalIterator():
        words = [w.lower() for t in row.texts for w in _WORDS.findall(t)]
        if words:
            samples[row.lang] = f" {' '.join(words)} "[:max_chars]
    return samples


def identify_language(samples: dict[str, str], text: Column) -> Column:
    """Struct column (``lang_pred``, ``score``) of a text column.

    ``score`` lies in 0 to 1 and is higher the further the other languages fall
    behind.  A null text or one without a letter gives ``und`` and 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = CrossParser(samples)
        for texts in batches:
            yield pd.DataFrame([parser.identify(t) for t in texts], columns=["lang_pred", "score"])

    # Otherwise Spark may parse every text once more to filter by the result.
    return identified.asNondeterministic()(text)
