"""Sanitise texts: personal data, and terms that give its owner away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
A term can reveal such an entity all the same, if the corpus mentions it mostly
beside that entity.  Of the entity's information content -log2 p(entity), a term
gives away the pointwise mutual information of the two; what is left is
-log2 p(entity | term).  Terms that leave too few bits are removed everywhere.
Few mentions prove little, so p(entity | term) is lowered by the chance that the
two stand together by coincidence: a half after one context, and a quarter of
that with each further one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored

#: Patterns in order of report.  They never give back what they took, so they stay fast on long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Cheap tests that a text must pass to be searched.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"(?:[0-9][ -]?+){13}", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = [*PATTERNS, "term"]
#: Characters on either side of an entity in which terms count as mentioned beside it.
CONTEXT_CHARS = 100
#: Bits of doubt about an entity that a term has to leave.
MIN_DOUBT_BITS = 1.0
_TERM = r"\p{L}{3,}+"
_SPANS = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: Column) -> Column:
    """All matches of a pattern with start and end in code points, the end exclusive.

    The text between the matches gives their places.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    spans = F.aggregate(found, begin, add, lambda done: done["spans"])
    return F.filter(spans, lambda s: s["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def personal_data(text: Column) -> dict[str, Column]:
    """Per kind, the spans of a non-null text that are valid entities."""
    valid = {
        "email": lambda v: F.lit(True),
        "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v)),
        "phone": lambda v: F.length(_digits(v)).between(9, 15),
    }
    none = F.array().cast(_SPANS)
    return {
        kind: F.when(text.rlike(_HINTS[kind]), F.filter(located(text, F.lit(pattern)), lambda s: valid[kind](s["value"]))).otherwise(none)
        for kind, pattern in PATTERNS.items()
    }


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def revealing_terms(found: DataFrame, min_doubt_bits: float = MIN_DOUBT_BITS) -> DataFrame:
    """Terms (``term``) that leave fewer than ``min_doubt_bits`` bits of doubt about some entity.

    ``found`` holds ``text`` and the spans of its entities, ``entities``.  A term
    counts once for each text.  In a single context it leaves one bit at least,
    so that copies of one text prove nothing.
    """
    mentions = found.where(F.size("entities") > 0).select("text", F.xxhash64("text").alias("doc"), F.explode_outer("entities").alias("e"))
    first = F.greatest(F.col("e.start") - CONTEXT_CHARS, F.lit(0))
    before = F.substring("text", first + 1, F.col("e.start") - first)
    after = F.substring("text", F.col("e.end") + 1, F.lit(CONTEXT_CHARS))
    contexts = mentions.select("doc", F.xxhash64(F.lower("e.value")).alias("entity"), F.concat(before, F.lit(" | "), after).alias("context"))
    pairs = contexts.select("doc", "entity", F.xxhash64("context").alias("place"), F.explode_outer(_terms(F.col("context"))).alias("term")).where("term is not null")
    pairs = stored(pairs, "disclosure-mentions")
    beside = pairs.groupBy("entity", "term").agg(F.count_distinct("place").alias("places"), F.count_distinct("doc").alias("together"))
    # Texts that mention the term beside any entity are a lower bound of all that hold it, which rules out most words.
    around = pairs.groupBy("term").agg(F.count_distinct("doc").alias("around"))
    beside = beside.select("term", ((1 - 2 * F.pow(F.lit(4.0), -F.col("places"))) * F.col("together")).alias("together"))
    least = 2.0**-min_doubt_bits
    # Only the entity that a term says most about decides.
    beside = beside.groupBy("term").agg(F.max("together").alias("together")).join(around, "term")

    # How many texts hold each of these terms, over the whole corpus.
    candidates = stored(beside.where(F.col("together") / F.col("around") > least).select("term", "together"), "disclosure-terms")
    everywhere = found.select(F.xxhash64("text").alias("doc"), F.explode_outer(_terms(F.col("text"))).alias("term"))
    counts = everywhere.join(candidates, "term").groupBy("term").agg(F.count_distinct("doc").alias("texts"), F.any_value("together").alias("together"))
    return counts.where(F.col("together") / F.col("texts") > least).select("term")


def sanitise(docs: DataFrame, min_doubt_bits: float = MIN_DOUBT_BITS) -> DataFrame:
    """The rows of ``docs`` with a struct ``disclosure`` (replaced if present).

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty.  Fields: an
    array of spans (``start``, ``end``, ``value``) for each of ``KINDS``, and
    ``text``, in which every span is generalised to its kind in brackets.
    Spans that overlap become one, named by the first.
    """
    own = [c for c in docs.columns if c != "disclosure"]
    text = F.coalesce("text", F.lit(""))
    entities = F.concat(*personal_data(F.col("text")).values())
    found = docs.select(text.alias("text")).select("text", entities.alias("entities"))
    revealing = stored(revealing_terms(found, min_doubt_bits), "disclosure-revealing")

    words = docs.select("doc_id", F.explode_outer(_terms(text)).alias("term"))
    told = stored(words.join(revealing, "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms")), "disclosure-documents")
    d, t = docs.select(*own).alias("d"), told.alias("t")
    rows = d.join(t, F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")), "left").select("d.*", F.col("t.terms").alias("_terms"), F.coalesce("d.text", F.lit("")).alias("_text"))

    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    spans = personal_data(F.col("_text")) | {"term": F.when(F.size("_terms") > 0, located(F.col("_text"), pattern)).otherwise(F.array().cast(_SPANS))}
    rows = rows.select(*own, "_text", F.struct(*[c.alias(k) for k, c in spans.items()]).alias("_spans"))

    every = [F.transform(F.col(f"_spans.{k}"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(k).alias("kind"))) for k in KINDS]
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def hide(done: Column, span: Column) -> Column:
        kept = F.substring(F.col("_text"), done["at"] + 1, span["start"] - done["at"])
        hidden = F.concat(done["text"], kept, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        fresh = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, hidden).otherwise(done["text"]).alias("text"))

    clean = F.aggregate(F.array_sort(F.concat(*every)), begin, hide, lambda done: F.concat(done["text"], F.substring(F.col("_text"), done["at"] + 1, F.length("_text"))))
    result = F.struct(*[F.col(f"_spans.{k}").alias(k) for k in KINDS], clean.alias("text"))
    # What a generator yields is computed once, even if a filter or several columns use it.
    return rows.select(*own, F.explode_outer(F.array(result)).alias("disclosure"))
