"""Kafka topic sources and sinks.

They need Spark's Kafka connector on the classpath; without it Spark raises
a data-source-not-found error when the query starts.  The payload steps are
plain DataFrame functions usable with any writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_topic_stream(
    spark: SparkSession, servers: str, topics: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Raw messages of ``topics`` as a stream in the raw-message layout."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(
            "topic",
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("msg_ts"),
            F.col("value").cast("string").alias("payload"),
        )
    )


def write_values_stream(values: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Write a ``value`` column to ``topic`` with a null key, at least once."""
    return (
        values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def write_values(values: DataFrame, servers: str, topic: str) -> None:
    """Batch form of ``write_values_stream``."""
    (
        values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
