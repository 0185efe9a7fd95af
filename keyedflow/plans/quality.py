"""Data-quality reports over the reading stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.scan import spread
from keyedflow.sources import readings


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: rows received, distinct readings (same event time and
    temperature), redelivered copies, and the longest time between the first
    and the last delivery of one reading, in seconds.

    Two aggregations with partial aggregation: per reading, then per sensor.
    As few readings have copies, the first has nearly as many groups as rows.
    """
    r = readings(spark, folder).where(F.col("sensor_id").isNotNull())
    r = spread(r.drop("seq"), ["sensor_id", "event_s"], r.count())
    per_reading = r.groupBy("sensor_id", "event_s", "temperature").agg(
        F.count(F.lit(1)).alias("_n"),
        ((F.unix_micros(F.max("arrival_ts")) - F.unix_micros(F.min("arrival_ts"))) / F.lit(1_000_000.0)).alias("_span"),
    )
    return per_reading.groupBy("sensor_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("readings"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("redelivered"),
        F.max("_span").alias("max_redelivery_s"),
    )


REDELIVERY_REFERENCE_SQL = (
    "WITH g AS (SELECT sensor_id, event_s, temperature, count(*) AS n, "
    "(epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) / 1000000.0 AS span "
    "FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id, event_s, temperature) "
    "SELECT sensor_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS readings, (sum(n) - count(*))::BIGINT AS redelivered, "
    "max(span) AS max_redelivery_s FROM g GROUP BY sensor_id"
)


def sensor_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor ids that differ only in letter case or surrounding spaces from
    another id, with the readings sent under each form - a sign of a
    misconfigured gateway.  Ids are distinct keys everywhere else."""
    r = readings(spark, folder).where(F.col("sensor_id").isNotNull())
    per_form = r.groupBy(F.lower(F.trim("sensor_id")).alias("normalized_id"), "sensor_id").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    forms = per_form.groupBy("normalized_id").agg(F.count(F.lit(1)).alias("_forms"))
    return (
        per_form.join(forms.where("_forms > 1"), on="normalized_id")
        .select("normalized_id", F.col("sensor_id").alias("raw_id"), "cnt")
    )


SENSOR_ID_VARIANTS_REFERENCE_SQL = (
    "WITH f AS (SELECT lower(trim(sensor_id)) AS normalized_id, sensor_id AS raw_id, count(*)::BIGINT AS cnt "
    "FROM readings WHERE sensor_id IS NOT NULL GROUP BY ALL) "
    "SELECT * FROM f WHERE normalized_id IN (SELECT normalized_id FROM f GROUP BY normalized_id HAVING count(*) > 1)"
)
