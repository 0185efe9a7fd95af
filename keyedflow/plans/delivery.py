"""Payloads and final store contents of the delivery jobs.

Each function returns what the job delivers: the rows or documents written,
or the table as it stands after the run.  The writers live in
``keyedflow.sinks`` and the streaming drivers in ``keyedflow.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.scalars import json_string, record_number
from keyedflow.sinks.files import bucketed_reading_lines
from keyedflow.sinks.upserts import latest_per_key
from keyedflow.operators.rolling import usable
from keyedflow.sources import readings, sensor_temp_table


def latest_temp_updates(r: DataFrame) -> DataFrame:
    """(id, temp): each id's last-arrived usable temperature - at most one change per id."""
    return latest_per_key(usable(r), ["sensor_id"], "seq", ["temperature"]).select(
        F.col("sensor_id").alias("id"), F.col("temperature").alias("temp")
    )


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The table after upserting ``updates`` into ``current`` by id: updated
    ids take the new value, new ids are inserted, no row is deleted."""
    u = updates.select("id", F.col("temp").alias("_new"), F.lit(True).alias("_hit"))
    return current.join(u, on="id", how="full").select(
        "id", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("temp")).alias("temp")
    )


def upsert_latest_temp_db(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-temperature table after upserting each sensor's last-arrived reading."""
    return merge_latest(sensor_temp_table(spark, folder), latest_temp_updates(readings(spark, folder)))


def sensor_counts(r: DataFrame) -> DataFrame:
    """(id, cnt) reading counts of non-null ids."""
    return (
        r.where(F.col("sensor_id").isNotNull())
        .groupBy(F.col("sensor_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def upsert_sensor_counts_db(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor_count table after counting every reading per sensor."""
    return sensor_counts(readings(spark, folder))


def kv_hash_latest_temp(spark: SparkSession, folder: str, hash_name: str = "sensor_temp") -> DataFrame:
    """Fields of the hash ``sensor_temp``: each sensor's last-arrived temperature as text."""
    r = readings(spark, folder).where(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull())
    latest = latest_per_key(r, ["sensor_id"], "seq", ["temperature"])
    return latest.select(
        F.lit(hash_name).alias("hash"),
        F.col("sensor_id").alias("field"),
        record_number("temperature").alias("value"),
    )


def reading_documents(r: DataFrame) -> DataFrame:
    """One search document per reading, id = seq, fields as strings."""
    kept = r.where(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull())
    return kept.select(
        F.col("seq").cast("string").alias("doc_id"),
        F.col("sensor_id").alias("id"),
        record_number("temperature").alias("temperature"),
        F.col("event_s").cast("string").alias("timestamp"),
    )


def index_reading_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of index ``sensor``, one per reading, keyed by its seq."""
    return reading_documents(readings(spark, folder))


def count_documents(counts: DataFrame) -> DataFrame:
    """(doc_id, source) with source the compact JSON {"id":...,"cnt":...}."""
    return counts.select(
        F.col("id").alias("doc_id"),
        F.concat(
            F.lit('{"id":'), json_string("id"), F.lit(',"cnt":'), F.col("cnt").cast("string"), F.lit("}")
        ).alias("source"),
    )


def upsert_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of index ``sensor_table``: one JSON count document per sensor."""
    return count_documents(sensor_counts(readings(spark, folder)))


def bucketed_hourly_text(spark: SparkSession, folder: str) -> DataFrame:
    """(bucket, line): record text of each reading under its arrival hour."""
    return bucketed_reading_lines(readings(spark, folder))


# Reference SQL (DuckDB dialect) of the delivered rows and final store contents.
LATEST_TEMP_TABLE_REFERENCE_SQL = (
    "WITH l AS (SELECT sensor_id AS id, arg_max(temperature, seq) AS t FROM readings WHERE sensor_id IS NOT NULL "
    "AND temperature IS NOT NULL AND NOT (CAST(temperature AS VARCHAR) = 'nan') GROUP BY sensor_id) "
    "SELECT coalesce(l.id, s.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.t ELSE s.temp END AS temp "
    "FROM sensor_temp s FULL OUTER JOIN l ON s.id = l.id"
)

SENSOR_COUNTS_REFERENCE_SQL = (
    "SELECT sensor_id AS id, count(*)::BIGINT AS cnt FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id"
)

_JVM_NUMBER = (
    "CASE WHEN (CAST(t AS VARCHAR) = 'nan') THEN 'NaN' WHEN t = 'inf'::DOUBLE THEN 'Infinity' "
    "WHEN t = '-inf'::DOUBLE THEN '-Infinity' ELSE CAST(t AS VARCHAR) END"
)

HASH_FIELDS_REFERENCE_SQL = (
    f"SELECT 'sensor_temp' AS hash, field, {_JVM_NUMBER} AS value FROM (SELECT sensor_id AS field, "
    "arg_max(temperature, seq) AS t FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL "
    "GROUP BY sensor_id)"
)

READING_DOCUMENTS_REFERENCE_SQL = (
    f"WITH k AS (SELECT seq, sensor_id, event_s, temperature AS t FROM readings "
    "WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL), "
    f"d AS (SELECT seq::VARCHAR AS doc_id, sensor_id AS id, {_JVM_NUMBER} AS temp_text, event_s::VARCHAR AS ts_text FROM k) "
    "SELECT doc_id, id, temp_text AS temperature, ts_text AS timestamp FROM d"
)

COUNT_DOCUMENTS_REFERENCE_SQL = (
    "SELECT sensor_id AS doc_id, '{\"id\":' || to_json(sensor_id)::VARCHAR || ',\"cnt\":' || count(*)::VARCHAR || '}' "
    "AS source FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id"
)

HOURLY_BUCKET_LINES_REFERENCE_SQL = (
    "SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket, "
    f"'SensorReading(' || sensor_id || ',' || event_s::VARCHAR || ',' || {_JVM_NUMBER} || ')' AS line "
    "FROM (SELECT *, temperature AS t FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL)"
)
