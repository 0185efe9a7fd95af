"""Line-first cleaning: drop bad lines, then documents that lost too much text."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
#: Documents below this share of words in kept lines are rejected.
MIN_KEPT_SHARE = 0.5

_SPACES = re.compile("[\x20\x09-\x0d]")
_SYMBOLS = re.compile("[#*$%&|<>]")
_NAVIGATION = re.compile(r"\s(?:[|•·»›>]|::|/)\s")
#: Phrases of page furniture, not of the text itself.
_BOILERPLATE = re.compile(
    "accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|all rights reserved|enable javascript"
    "|lorem ipsum|click here|subscribe to our newsletter|skip to content",
    re.IGNORECASE,
)
_STUTTER = re.compile(r"(?<!\S)(\S+)(?=\s\1(?!\S))")
_NOISY_END = re.compile(r"(?:!{2,}|[#*$%&]{2,})(?=\s|$)")


def line_fault(line: str, words: int) -> str | None:
    """Why a line is no running text: ``navigation``, ``boilerplate``, ``punctuation`` or ``stutter``; else None."""
    if 4 * len(_NAVIGATION.findall(line)) >= words:
        return "navigation"
    if words <= 30 and _BOILERPLATE.search(line):
        return "boilerplate"
    if 4 * len(_NOISY_END.findall(line)) >= words:
        return "punctuation"
    if words > 4 and 2 * len(_STUTTER.findall(line)) >= words:
        return "stutter"
    return None


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside any window of ``size`` words that the text holds more than once."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def assess(text: str | None) -> dict:
    """Counts of one text, its cleaned text and the verdict on it."""
    text = text or ""
    words = text.encode().split()
    n_words = len(words)
    seen: set[str] = set()
    duplicates = kept_words = removed_lines = 0
    kept: list[str] = []
    for line in text.split("\n"):
        count = len(line.encode().split())
        if count:
            duplicate = line in seen
            duplicates += duplicate
            seen.add(line)
            if duplicate or line_fault(line, count):
                removed_lines += 1
                continue
            kept_words += count
        kept.append(line)
    repeats = repeated_words(words)
    base_failed = n_words < 10 or 100 * repeats > 20 * n_words
    return {
        "n_words": n_words,
        "word_chars": len(text) - len(_SPACES.findall(text)),
        "n_symbols": len(_SYMBOLS.findall(text)),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeats,
        "removed_lines": removed_lines,
        "kept_words": kept_words,
        "base_failed": base_failed,
        "kept": not base_failed and kept_words >= MIN_KEPT_SHARE * n_words,
        "clean_text": "\n".join(kept),
    }


ASSESSMENT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "removed_lines long, kept_words long, base_failed boolean, kept boolean, clean_text string"
)


def assess_lines(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and the columns of ``ASSESSMENT``.

    ``clean_text`` is the text without repeated lines, navigation bars,
    boilerplate and symbol noise.  A document is ``kept`` unless it has fewer
    than ten words, more than a fifth of its words lie in repeated five-word
    windows, or fewer than half of its words remain.  A null text is empty; an
    empty text is not kept.  Repeated rows are judged one by one.
    """

    @F.pandas_udf(ASSESSMENT)
    def assessed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([assess(t) for t in texts], columns=[f.split()[0] for f in ASSESSMENT.split(", ")])

    return docs.select("doc_id", assessed("text").alias("a")).select("doc_id", "a.*")
