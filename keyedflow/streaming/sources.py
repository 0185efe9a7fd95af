"""Streaming readers of landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.schema import RAW_MESSAGES_SCHEMA, READINGS_SCHEMA, TEXT_LINES_SCHEMA


def stream_table(
    spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files of table ``name`` in ``folder`` as a stream with a declared schema.

    ``name.parquet`` may be a folder of part files or one file; where neither
    is there yet, files named ``name*.parquet`` are taken as they arrive."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if store.exists(path) and store.getFileStatus(path).isDirectory():
        df = reader.parquet(path.toString())
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet" if store.exists(path) else f"{name}*.parquet").parquet(folder)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_readings(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The reading stream."""
    return stream_table(spark, folder, "readings", READINGS_SCHEMA, max_files_per_trigger)


def stream_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw topic messages as a stream (a Kafka source gives the same layout)."""
    return stream_table(spark, folder, "sensor_messages", RAW_MESSAGES_SCHEMA, max_files_per_trigger)


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Note lines as a stream."""
    return stream_table(spark, folder, "text_lines", TEXT_LINES_SCHEMA, max_files_per_trigger)
