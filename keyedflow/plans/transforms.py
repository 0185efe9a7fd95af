"""Projections, filters, maps and routing of readings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import routing
from keyedflow.operators.resources import map_with_resource as _map_with_resource
from keyedflow.sources import readings


def prefix_filter_readings(spark: SparkSession, folder: str, keyword: str = "sensor_1") -> DataFrame:
    """Readings whose sensor id starts with ``keyword`` (case-sensitive)."""
    return routing.prefix_filter(readings(spark, folder), keyword)


def map_label_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading mapped to '<sensor id> temperature'."""
    return readings(spark, folder).select("seq", routing.label().alias("label"))


class _LabelResource:
    """A stand-in per-task resource: it formats labels and records its use."""

    def __init__(self):
        self.open = True

    def label(self, ids: pd.Series) -> pd.Series:
        if not self.open:
            raise RuntimeError("resource used after close")
        return ids.where(ids.isna(), ids.astype(object) + " temperature")

    def close(self):
        self.open = False


def map_with_resource(spark: SparkSession, folder: str, open_resource=_LabelResource) -> DataFrame:
    """Labels made while each task holds one resource from its first row to its last."""
    r = readings(spark, folder).select("seq", "sensor_id")

    def fn(res, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "label": res.label(batch["sensor_id"])})

    return _map_with_resource(r, open_resource, fn, "seq long, label string")


def split_major_minor(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    """One pass routing readings above the threshold to 'major', others to 'minor'."""
    r = readings(spark, folder).select("seq", "sensor_id", "event_s", "temperature")
    return routing.route_by_threshold(r, threshold).select("seq", "route", "sensor_id", "event_s", "temperature")


def split_high_low_tags(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    """Readings tagged high/low, selected as streams high, low and all."""
    r = readings(spark, folder).select("seq", "sensor_id", "temperature")
    return routing.tag_and_select(r, threshold)


def connect_warning_healthy(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    """High readings as warnings merged with the others as healthy statuses."""
    r = readings(spark, folder).select("seq", "sensor_id", "temperature")
    return routing.connect_warning_healthy(r, threshold)


def select_filter_proctime(spark: SparkSession, folder: str, key: str = "sensor_1") -> DataFrame:
    """One sensor's readings with a processing-time column, via a named view and SQL.

    The processing-time clock of each row is its arrival time.  The DataFrame
    form and the SQL form over the registered view return the same rows.
    """
    r = readings(spark, folder).select("seq", "sensor_id", "temperature", F.col("arrival_ts").alias("pt"))
    r.createOrReplaceTempView("readings_with_pt")
    return spark.sql(SELECT_FILTER_PROCTIME_SQL.format(view="readings_with_pt", key=key.replace("'", "''")))


SELECT_FILTER_PROCTIME_SQL = "SELECT seq, sensor_id, temperature, pt FROM {view} WHERE sensor_id = '{key}'"


# Reference SQL (DuckDB dialect).  DuckDB orders NaN above every number, so
# "above the threshold" excludes NaN explicitly, as the jobs do.
PREFIX_FILTER_REFERENCE_SQL = (
    "SELECT seq, sensor_id, event_s, temperature, arrival_ts FROM readings WHERE starts_with(sensor_id, 'sensor_1')"
)

LABELS_REFERENCE_SQL = "SELECT seq, sensor_id || ' temperature' AS label FROM readings"

_HIGH = "coalesce(temperature > 30.0 AND NOT (CAST(temperature AS VARCHAR) = 'nan'), false)"

ROUTES_REFERENCE_SQL = (
    f"SELECT seq, CASE WHEN {_HIGH} THEN 'major' ELSE 'minor' END AS route, sensor_id, event_s, temperature "
    "FROM readings"
)

TAG_SELECTIONS_REFERENCE_SQL = (
    f"SELECT CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END AS stream, seq, sensor_id, temperature FROM readings "
    "UNION ALL SELECT 'all', seq, sensor_id, temperature FROM readings"
)

WARNING_HEALTHY_REFERENCE_SQL = (
    f"SELECT seq, sensor_id, CASE WHEN {_HIGH} THEN temperature END AS temperature, "
    f"CASE WHEN {_HIGH} THEN 'warning' ELSE 'healthy' END AS status FROM readings"
)

ONE_SENSOR_PROCTIME_REFERENCE_SQL = (
    "SELECT seq, sensor_id, temperature, arrival_ts AS pt FROM readings WHERE sensor_id = 'sensor_1'"
)


def select_filter_proctime_stream(spark: SparkSession, readings_stream: DataFrame, key: str = "sensor_1") -> DataFrame:
    """The streaming form: register the stream as a named view and select from
    it with the same SQL.  The result is an append-only stream."""
    readings_stream.select(
        "seq", "sensor_id", "temperature", F.col("arrival_ts").alias("pt")
    ).createOrReplaceTempView("readings_stream_with_pt")
    return spark.sql(SELECT_FILTER_PROCTIME_SQL.format(view="readings_stream_with_pt", key=key.replace("'", "''")))
