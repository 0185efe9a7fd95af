"""Find benchmark passages in training documents by winnowing.

Each text keeps the smallest of every ``WINDOW`` consecutive hashes of
``GRAM`` words.  Two texts that share ``GRAM + WINDOW - 1`` words in a row
therefore keep a common hash at the same place of the shared span.  Joining on
the kept hashes finds all such spans, and comparing words extends them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored

#: Words in a row that count as a shared passage.
SPAN_WORDS = 13
GRAM = 6
WINDOW = SPAN_WORDS - GRAM + 1
#: Low bits of a fingerprint that hold its position.
_POSITION_BITS = 30
#: One or more of anything but ASCII characters other than letters and digits.  They are listed one
#: by one since Java looks listed characters up in a table, which is ten times as fast as ranges.
_WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]++"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters from U+0080 on, A-Z in lower case."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    ascii_only = lambda w: F.length(w) == F.octet_length(w)
    return F.transform(found, lambda w: F.when(ascii_only(w), F.lower(w)).otherwise(F.translate(w, string.ascii_uppercase, string.ascii_lowercase)))


def _with_next(df: DataFrame, name: str, shift: int, merge, other: str | None = None) -> DataFrame:
    """Merge each element of an array with the one ``shift`` places on, in the same or another array."""
    following = F.slice(other or name, shift + 1, F.greatest(F.size(other or name), F.lit(shift)) - shift + 1)
    return df.withColumn(name, F.zip_with(name, following, merge))


def fingerprints(df: DataFrame, short: list[int]) -> DataFrame:
    """Replace ``words`` by one row per fingerprint: ``print`` and ``position``.

    Passages of fewer words than ``SPAN_WORDS`` can slip through the windows,
    so every run of each length in ``short`` gets a fingerprint of its own.
    """
    low = (1 << _POSITION_BITS) - 1
    df = df.withColumn("h", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    df = _with_next(df.withColumn("g", F.col("h")), "g", 1, lambda a, b: F.xxhash64(a, b)).withColumn("pair", F.col("g"))
    df = _with_next(df, "g", 2, lambda a, b: F.xxhash64(a, b))
    df = _with_next(df, "g", 4, lambda a, b: F.xxhash64(a, b), "pair").drop("pair")
    df = df.withColumn("g", F.transform("g", lambda x, i: x.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    for shift in (1, 2, 4):
        df = _with_next(df, "g", shift, lambda a, b: F.least(a, b))
    kept = [F.array_distinct("g")]
    for n in short:
        starts = F.when(F.size("h") >= n, F.sequence(F.lit(0), F.size("h") - n)).otherwise(F.array().cast("array<int>"))
        kept.append(F.transform(starts, lambda i: F.xxhash64(F.lit(n), F.slice("h", i + 1, n)).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    df = df.withColumn("g", F.concat(*kept)).drop("h")
    # The outer form keeps Spark from testing for empty arrays by computing all of this twice.
    df = df.withColumn("g", F.explode_outer("g")).where("g is not null")
    return df.withColumn("print", F.shiftright("g", _POSITION_BITS)).withColumn("position", F.col("g").bitwiseAND(F.lit(low)).cast("int")).drop("g")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a struct ``contamination`` (replaced if present).

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Fields: ``n_words``; ``n_hit``, the document's words that lie in a passage
    of ``SPAN_WORDS`` words that an item holds too, or in a whole item of fewer
    words; ``items``, the sorted distinct ids of those items as strings.
    A null text has no words, an item without words is nowhere, and an item
    without id is found but not listed.
    """
    bench = stored(items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct(), "benchmark-items")
    # At most SPAN_WORDS - 1 numbers.
    short = sorted(r.n for r in bench.select(F.size("words").alias("n")).where(F.col("n") < SPAN_WORDS).distinct().collect())
    marks = fingerprints(bench.select("item", F.col("words").alias("passage"), "words"), short)
    marks = stored(marks.withColumnRenamed("position", "item_position").distinct(), "benchmark-prints")

    found = fingerprints(docs.select("doc_id", words(F.col("text")).alias("words")), short).join(marks, "print")
    hits = found.select("doc_id", "item", "passage", (F.col("position") - F.col("item_position")).alias("at")).distinct()
    hits = stored(hits.groupBy("doc_id").agg(F.collect_list(F.struct("item", "passage", "at")).alias("hits")), "benchmark-hits")

    own = [c for c in docs.columns if c != "contamination"]
    d, h = docs.select(*own).alias("d"), hits.alias("h")
    rows = d.join(h, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")), "left").select("d.*", F.col("h.hits").alias("_hits"), words(F.col("d.text")).alias("_words"))

    def matches(hit: Column) -> Column:
        """The hit's item and the places in the document where its passages begin."""
        size = F.least(F.size(hit["passage"]), F.lit(SPAN_WORDS))
        last = F.least(F.size(hit["passage"]), F.size("_words") - hit["at"]) - size
        first = F.greatest(F.lit(0), -hit["at"])
        offsets = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        same = F.filter(offsets, lambda i: F.slice("_words", hit["at"] + i + 1, size) == F.slice(hit["passage"], i + 1, size))
        return F.struct(hit["item"].alias("item"), size.alias("size"), F.transform(same, lambda i: i + hit["at"]).alias("starts"))

    real = rows.withColumn("_hits", F.filter(F.transform("_hits", matches), lambda m: F.size(m["starts"]) > 0))
    covered = F.array_distinct(F.flatten(F.transform("_hits", lambda m: F.flatten(F.transform(m["starts"], lambda s: F.sequence(s, s + m["size"] - 1))))))
    listed = F.array_sort(F.array_distinct(F.array_compact(F.transform("_hits", lambda m: m["item"]))))
    result = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(listed, F.array().cast("array<string>")).alias("items"),
    )
    # What a generator yields is computed once, even if a filter or several columns use it.
    return real.select(*own, F.explode_outer(F.array(result)).alias("contamination"))


def is_contaminated(min_share: float = 0.05) -> Column:
    """Whether at least ``min_share`` of a document's words, and one at least, are hit."""
    hit, n = F.col("contamination.n_hit"), F.col("contamination.n_words")
    return (hit > 0) & (hit >= min_share * n)
