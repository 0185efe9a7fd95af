"""How far the sources of a language differ in the words that they use.

Texts are counted by whitespace chunk, since chunks repeat so often that few
distinct ones are left to take apart: each is cut into terms once, and its terms
then stand for all its occurrences.  Shares of terms are whole billionths, so
results don't depend on how rows were dealt.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored

#: A term: letters of ASCII and all characters beyond it.  None of them is white space in `bytes.split`.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
#: Chunks that a task counts at a time, repeats included.
HELD_CHUNKS = 3_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_COUNTS = "chunk binary, lang string, docs long, first long, last long, places array<int>, counts array<long>"


def _count_chunks(places: dict[tuple[str, str], int]):
    """One row per chunk and language: its documents, the first and last of them, and its occurrences by source."""

    def summed(words: dict[str, int], found: list[np.ndarray], groups: list[tuple[str, str]], docs: list[int]) -> pa.RecordBatch:
        order = sorted(range(len(docs)), key=groups.__getitem__)
        rank = np.empty(len(docs), dtype=np.int64)
        rank[order] = np.arange(len(docs))
        pairs = np.concatenate(found) * len(docs) + np.repeat(rank, [len(f) for f in found])
        pairs, n = np.unique(pairs, return_counts=True)  # each chunk's documents, in the order of their groups
        word, doc = np.divmod(pairs, len(docs))
        langs = sorted({lang for lang, _ in groups})
        lang = np.array([langs.index(groups[i][0]) for i in order])[doc]
        place = np.array([places[groups[i]] for i in order])[doc]
        number = np.array(docs)[order][doc]
        row = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (lang[1:] != lang[:-1])]))
        starts = np.concatenate([[True], place[1:] != place[:-1]])
        starts[row] = True
        part = np.flatnonzero(starts)
        offsets = pa.array(np.append(np.searchsorted(part, row), len(part)), pa.int32())
        spelled = pa.array(list(words)).take(pa.array(word[row]))
        columns = [
            spelled,
            pa.array(langs).take(pa.array(lang[row])),
            pa.array(np.diff(np.append(row, len(word)))),
            pa.array(np.minimum.reduceat(number, row)),
            pa.array(np.maximum.reduceat(number, row)),
            pa.ListArray.from_arrays(offsets, pa.array(place[part], pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(np.add.reduceat(n, part))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "lang", "docs", "first", "last", "places", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh():
            numbers: dict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            return numbers, [], [], []

        (words, found, groups, docs), held = fresh(), 0
        for batch in batches:
            for lang, source, doc, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "doc", "text"))):
                chunks = text.encode().split()  # at ASCII white space only
                if not chunks:
                    continue
                found.append(np.fromiter(map(words.__getitem__, chunks), dtype=np.int64, count=len(chunks)))
                groups.append((lang, source))
                docs.append(doc)
                held += len(chunks)
                if held >= HELD_CHUNKS:
                    yield summed(words, found, groups, docs)
                    (words, found, groups, docs), held = fresh(), 0
        if held:
            yield summed(words, found, groups, docs)

    return count


def term_counts(docs: DataFrame, places: dict[tuple[str, str], int]) -> DataFrame:
    """Occurrences ``n`` by ``lang``, ``place`` of the source and ``term``, for terms in three documents of the language or more.

    A chunk's counts meet its terms where the chunk is taken apart, so chunks
    are shuffled once.  Most terms are found in one document only: a table of
    hashes tells which ones can be in three at all, and only these go on.

    A term's chunks can share documents, so their numbers of documents don't
    add up.  But a row of three settles the matter, and one of fewer has just
    its first and last document.  These are compared one by one for the few
    terms that several rare chunks share.
    """
    rows = _groups(docs).withColumns({"text": F.coalesce(F.col("text").cast("string"), F.lit("")), "doc": F.monotonically_increasing_id()})
    counted = rows.mapInArrow(_count_chunks(places), _COUNTS)

    # Dealt by chunk alone, so that all its languages meet and it is taken apart once.
    each = counted.repartition("chunk").select("*", F.posexplode(F.arrays_zip("places", "counts")).alias("at", "of"))
    own = [F.when(F.col("at") == 0, F.col(c)).alias(c) for c in ("docs", "first", "last")]  # every document stands in one row
    each = each.select("chunk", "lang", F.col("of.places").alias("place"), F.col("of.counts").alias("n"), *own).groupBy("chunk", "lang", "place")
    each = each.agg(F.sum("n").alias("n"), F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"), F.min("first").alias("first"), F.max("last").alias("last"))
    whole = each.groupBy("chunk").agg(F.collect_list(F.struct("lang", "place", "n", "docs", "first", "last")).alias("of"))
    terms = whole.select("of", F.explode(F.regexp_extract_all(F.col("chunk").cast("string"), F.lit(TERM), F.lit(0))).alias("term"))
    terms = stored(terms.select(F.translate("term", _UPPER, _LOWER).alias("term"), F.inline("of")), "chunk-terms")  # a term twice in a chunk counts twice

    key = F.xxhash64("lang", "term").alias("key")
    often = stored(terms.groupBy(key).agg(F.sum("docs").alias("docs")).where("docs > 2").select("key"), "frequent-terms")
    terms = terms.withColumn("key", key).join(often, "key", "left_semi")
    sums = terms.groupBy("lang", "term", "place").agg(F.sum("n").alias("n"), F.max("docs").alias("most"), F.sum("docs").alias("docs"))
    sums = stored(sums, "term-sums")
    sizes = sums.groupBy("lang", "term").agg(F.max("most").alias("most"), F.sum("docs").alias("docs")).where("docs > 2")
    unsure = terms.join(stored(sizes.where("most < 3").select("lang", "term"), "unsure-terms"), ["lang", "term"])
    found = unsure.where("docs > 0").select("lang", "term", F.explode(F.array("first", "last")).alias("doc")).distinct()
    sure = found.groupBy("lang", "term").agg(F.count("*").alias("n")).where("n > 2")
    kept = sizes.where("most > 2").select("lang", "term").union(sure.select("lang", "term"))
    return sums.join(kept, ["lang", "term"]).select("lang", "place", "term", "n")


def _groups(docs: DataFrame) -> DataFrame:
    """``docs`` with null languages and sources as empty strings."""
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole billionths, 1 at least; exact for any count."""
    whole = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", whole(n + 1) * F.lit(SCALE).cast("decimal(10,0)"), whole(total + terms)) + 1


def _pair_sums(sources: dict[str, list[int]]):
    """Sum each pair's differences over terms; ``sources`` holds a term's share where it is absent, by language and source."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for lang, terms in batch.groupby("lang"):
                absent = np.array(sources[lang], dtype=np.int64)
                total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), dtype=np.int64))
                step = max(1, 2_000_000 // len(absent))
                for at in range(0, len(terms), step):
                    part = terms.iloc[at : at + step]
                    shares = np.tile(absent, (len(part), 1))
                    row = np.repeat(np.arange(len(part)), part["places"].map(len))
                    shares[row, np.concatenate(part["places"].to_numpy())] = np.concatenate(part["shares"].to_numpy())
                    for other in range(len(absent)):
                        q = shares[:, other : other + 1]
                        total[:, other] += ((shares - q) ** 2 // q).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"lang": lang, "a": a, "b": b, "value": total.ravel()})

    return add_up


def source_divergence(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """Compare every source with the others of its language, and with the language.

    Takes ``text``, ``lang`` and ``source`` of ``docs``, nulls being empty, and
    returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    The difference of a term is ``floor((p - q)^2 / q)`` of its share p in the
    source and q elsewhere.  Part ``pair`` has for each other source (``item``)
    the sum over all terms in at least three documents of the language; part
    ``term`` has the ``top_terms`` terms that set the source off most from its
    language.  Every row counts as a document of its own, also a repeated one.
    A language without such terms has pairs of value 0, an empty table no rows.

    The driver holds one number for each source; the result has the square of
    that many rows.
    """
    sources = stored(_groups(docs).select("lang", "source").distinct(), "sources")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = sources.withColumn("place", place)
    counts = term_counts(docs, {(r.lang, r.source): r.place for r in sources.toLocalIterator()})
    by_term = stored(counts.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "n")).alias("of")), "source-terms")

    each = by_term.select("lang", "term", F.inline("of"))
    sizes = by_term.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = sources.join(each.groupBy("lang", "place").agg(F.sum("n").alias("total")), ["lang", "place"], "left").join(sizes, "lang", "left")
    totals = stored(totals.select("lang", "source", "place", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms")]), "source-totals")
    absent: dict[str, list[int]] = {}
    for row in totals.where("terms > 0").orderBy("lang", "place").toLocalIterator():
        absent.setdefault(row.lang, []).append(SCALE // (row.total + row.terms) + 1)

    languages = totals.groupBy("lang").agg(F.sum("total").alias("all"), F.max("terms").alias("terms"))
    n = F.aggregate("of", F.lit(0).cast("long"), lambda sum_, o: sum_ + o.n)
    known = by_term.join(languages, "lang").select("lang", "term", _share(n, F.col("all"), F.col("terms")).alias("q"), F.inline("of"))
    shares = known.join(totals, ["lang", "place"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    alike = shares.groupBy("lang", "term").agg(F.collect_list("place").alias("places"), F.collect_list("p").alias("shares"))
    sums = alike.select("lang", "places", "shares").mapInPandas(_pair_sums(absent), "lang string, a int, b int, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one = totals.select("lang", "source", F.col("place").alias("a"))
    other = totals.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", F.row_number().over(first))

    gap = F.col("p") - F.col("q")
    above = shares.where(gap > 0).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("q")).alias("value"))
    return pairs.union(above.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top_terms))
