"""User-defined functions applied to readings, from DataFrame calls and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.registry import register_functions
from keyedflow.functions.scalars import append_suffix, jvm_split, string_hash
from keyedflow.sources import readings


def id_hash_and_suffix(spark: SparkSession, folder: str, factor: int = 666) -> DataFrame:
    """Scaled 32-bit string hash and constant suffix of every reading's id."""
    register_functions(spark, factor)
    r = readings(spark, folder).select("seq", "sensor_id")
    # The functions depend on the id only: evaluate them once per distinct id
    # (a partial aggregate, a few rows per task) and join the results back.
    # Adaptive execution broadcasts the per-id table when it is small.
    per_id = (
        r.select("sensor_id")
        .where(F.col("sensor_id").isNotNull())
        .distinct()
        .select(
            "sensor_id",
            string_hash("sensor_id", factor).alias("id_hash"),
            append_suffix("sensor_id").alias("id_suffixed"),
        )
    )
    return r.join(per_id, on="sensor_id", how="left").select("seq", "sensor_id", "id_hash", "id_suffixed")


# The same job through the registered SQL functions.
ID_HASH_AND_SUFFIX_SQL = (
    "SELECT seq, sensor_id, id_hash(sensor_id, 666) AS id_hash, "
    "id_suffixed(sensor_id) AS id_suffixed FROM readings"
)


def split_id_words(spark: SparkSession, folder: str, separator: str = "_") -> DataFrame:
    """Every reading joined with the words of its id (inner lateral join)."""
    register_functions(spark)
    r = readings(spark, folder).where(F.col("sensor_id").isNotNull())
    return r.select(
        "seq", "sensor_id", F.posexplode(jvm_split("sensor_id", separator)).alias("pos", "word")
    ).select(
        "seq",
        (F.col("pos") + 1).cast("int").alias("pos"),
        "sensor_id",
        "word",
        F.char_length("word").cast("int").alias("word_length"),
    )


# The same join as a lateral SQL join with the registered table function.
SPLIT_ID_WORDS_SQL = (
    "SELECT r.seq, w.pos, r.sensor_id, w.word, w.word_length "
    "FROM readings r, LATERAL split_words(r.sensor_id, '_') w"
)


# Reference SQL (DuckDB dialect): the hash over UTF-16 units built from code points.
SCALED_HASH_REFERENCE_SQL = (
    "WITH u AS (SELECT seq, sensor_id, flatten(list_transform(regexp_extract_all(sensor_id, '(?s).'), "
    "lambda ch: CASE WHEN unicode(ch) > 65535 THEN [55296 + ((unicode(ch) - 65536) >> 10), "
    "56320 + ((unicode(ch) - 65536) & 1023)] ELSE [unicode(ch)] END)) AS units FROM readings), "
    "h AS (SELECT seq, sensor_id, list_reduce(list_prepend(0::BIGINT, list_transform(units, lambda x: x::BIGINT)), "
    "lambda acc, x: (acc * 31 + x) % 4294967296) AS h FROM u), "
    "s AS (SELECT seq, sensor_id, (((h * 666 - 1000) % 4294967296) + 4294967296) % 4294967296 AS x FROM h) "
    "SELECT seq, sensor_id, CASE WHEN sensor_id IS NULL THEN NULL WHEN x >= 2147483648 THEN x - 4294967296 "
    "ELSE x END::INTEGER AS id_hash, sensor_id || '大力出奇迹！' AS id_suffixed FROM s"
)

SPLIT_WORDS_REFERENCE_SQL = (
    "WITH p AS (SELECT seq, sensor_id, CASE WHEN sensor_id = '' THEN [''] "
    "WHEN regexp_replace(sensor_id, '_+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(sensor_id, '_+$', ''), '_') END AS words "
    "FROM readings WHERE sensor_id IS NOT NULL) "
    "SELECT seq, generate_subscripts(words, 1)::INTEGER AS pos, sensor_id, unnest(words) AS word, "
    "len(regexp_extract_all(unnest(words), '(?s).'))::INTEGER AS word_length FROM p"
)
