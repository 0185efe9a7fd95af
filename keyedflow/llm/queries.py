"""Reports that apply the corpus operators to whole tables.

Each takes the session and the folder of the input tables.  Where a report
gives a digest, it is derived from the operator's texts, spans or files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import decontamination, disclosure, hidden_markov, language, line_quality, neighbours, packing, repeats, resampling, simhash, source_divergence, toxicity, warc
from keyedflow.llm.tables import stored
from keyedflow.session import new_scratch_path
from keyedflow.sources.tables import read_table


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a key's text falls into one of ``folds`` parts of equal share."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    found = decontamination.contamination(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    hit, n = F.col("contamination.n_hit"), F.col("contamination.n_words")
    return found.select(
        "doc_id",
        n,
        hit,
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ",").cast("binary"), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= n)).alias("contaminated"),
    )


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    return line_quality.assess_lines(docs).drop("clean_text")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing terms of every document, as places in its text."""
    found = disclosure.sanitise(read_table(spark, folder, "documents").select("doc_id", "text"))

    def places(kinds: list[str]) -> Column:
        each = [F.transform(f"disclosure.{k}", lambda s: F.concat_ws(":", F.lit(k), s["start"].cast("string"), s["end"].cast("string"))) for k in kinds]
        return F.array_join(F.concat(*each), ",")

    counts = [F.size(f"disclosure.{k}").cast("long").alias(f"n_{k}") for k in disclosure.PATTERNS]
    digest = F.sha2(places(list(disclosure.PATTERNS)).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), places(disclosure.KINDS).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"), size=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.fit_toxicity(docs.where(~held_out), read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe each capture."""
    path = new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    records = stored(warc.read_records(spark, path), "warc-records")  # parsed once for all three kinds
    captures = warc.assemble_captures(records)
    page = lambda record: F.split(record, ":")[3].try_cast("long")
    return captures.select(
        page(F.col("response.record_id")).alias("page_id"),
        F.col("response.payload_length").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"),
        F.col("request.record_id").alias("request_id"),
        F.col("metadata.content").cast("string").alias("metadata"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document, learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    counts = stored(hidden_markov.word_counts(docs.where(~held_out)), "word-counts")
    first, emissions = hidden_markov.first_model(counts)
    encoded = hidden_markov.encode(docs, first)
    model, emissions = hidden_markov.train(encoded.where(~held_out), first, emissions)
    scores = hidden_markov.score(encoded, model, emissions)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    samples = language.language_samples(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(samples, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.tokenize(read_table(spark, folder, "documents"), default_tokenizer())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark, and a weighted draw of a quarter of them."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    drawn = resampling.resample(docs, target, percent=25, min_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
