"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and is written and
read again before the next one starts, so a lost executor never sets the run
back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import decontamination, disclosure, language, packing, simhash
from keyedflow.llm.queries import default_tokenizer
from keyedflow.llm.tables import stored
from keyedflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or letters.

    The rest get the language found as their ``lang``, since labels can be
    missing or wrong.  If no label can be learned from, ``lang`` stays as it is.
    """
    samples = language.language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.identify_language(samples, F.col("text")))
    kept = found.where(F.col("_found.lang_pred") != language.UNDETERMINED)
    return kept.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each near-duplicate group.

    Documents without doc_id are in no group and stay.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth lies in benchmark passages."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that reveal it by their kinds."""
    clean = disclosure.sanitise(docs).withColumn("text", F.col("disclosure.text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their places in the training sequences."""
    return packing.pack(packing.tokenize(docs, default_tokenizer()))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
