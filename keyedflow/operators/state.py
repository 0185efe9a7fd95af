"""Keyed state as query results: per-key maps of latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.scalars import utc_day


def keyed_latest_map(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    time_s: str = "event_s",
    value: str = "temperature",
    name: str = "latest_by_day",
) -> DataFrame:
    """Per key, a map from UTC event day (yyyy-MM-dd) to the value of that
    day's last-arrived row.  The latest value per (key, day) is a partial
    aggregate; only one small entry per day reaches the final per-key map."""
    day = utc_day(F.col(time_s))
    per_day = df.groupBy(F.col(key), day.alias("_day")).agg(
        F.max(F.struct(F.col(order), F.col(value))).alias("_last")
    )
    entries = F.array_sort(F.collect_list(F.struct(F.col("_day"), F.col("_last")[value])))
    return per_day.groupBy(key).agg(F.map_from_entries(entries).alias(name))


def latest_per_key(df: DataFrame, key: str = "sensor_id", order: str = "seq", value: str = "temperature") -> DataFrame:
    """(key, value) of each key's row with the largest ``order`` (last write wins)."""
    return df.groupBy(key).agg(F.max(F.struct(F.col(order), F.col(value))).alias("_l")).select(
        key, F.col("_l")[value].alias(value)
    )
