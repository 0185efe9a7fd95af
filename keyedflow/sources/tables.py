"""Loaders for the Parquet tables the jobs read.

Each loader selects only the declared columns, so column pruning reaches the
Parquet scan, and filters added later by the operators are pushed down to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.schema import (
    RAW_LINES_SCHEMA,
    RAW_MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    TEXT_LINES_SCHEMA,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The typed reading stream: seq, sensor_id, event_s, temperature, arrival_ts."""
    return _typed(read_table(spark, folder, "readings"), READINGS_SCHEMA)


def sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic messages: topic, topic_partition, topic_offset, msg_ts, payload."""
    return _typed(read_table(spark, folder, "sensor_messages"), RAW_MESSAGES_SCHEMA)


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of landed reading files: file_name, line_no, line."""
    return _typed(read_table(spark, folder, "reading_lines"), RAW_LINES_SCHEMA)


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text note lines: doc_name, line_no, line."""
    return _typed(read_table(spark, folder, "text_lines"), TEXT_LINES_SCHEMA)


def sensor_temp_table(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-temperature table as it stands before an upsert run."""
    return read_table(spark, folder, "sensor_temp").select(
        F.col("id").cast("string"), F.col("temp").cast("double")
    )
