"""Time, session, count and row-frame windows over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import windows
from keyedflow.operators.rolling import usable
from keyedflow.sources import readings


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder).where(F.col("sensor_id").isNotNull())


def tumbling_stats_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10 s event-time window: cnt, temp_avg, ts_min, window_end."""
    r = windows.with_event_time(_keyed(spark, folder))
    return windows.tumbling_stats(r, "10 seconds")


# The same job in SQL over a view with the event-time column ``ts``.
TUMBLING_STATS_10S_SQL = (
    "SELECT sensor_id, window.end AS window_end, count(*) AS cnt, "
    "avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS temp_avg, min(ts) AS ts_min "
    "FROM {view} GROUP BY sensor_id, window(ts, '10 seconds')"
)


def tumbling_stats_10s_sql(spark: SparkSession, folder: str) -> DataFrame:
    """``tumbling_stats_10s`` through Spark SQL."""
    windows.with_event_time(_keyed(spark, folder)).createOrReplaceTempView("readings_ts")
    return spark.sql(TUMBLING_STATS_10S_SQL.format(view="readings_ts"))


def sliding_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """15 s event-time windows sliding by 5 s: latest event time, lowest temperature."""
    r = windows.with_event_time(usable(readings(spark, folder)))
    return windows.window_extremes(r, "15 seconds", "5 seconds")


def tumbling_offset_clock(spark: SparkSession, folder: str) -> DataFrame:
    """15 s processing-time windows offset by 3 s: latest event time, lowest temperature."""
    r = usable(readings(spark, folder))
    return windows.window_extremes(r, "15 seconds", "15 seconds", "3 seconds", time_col="arrival_ts")


def sliding_offset_clock(spark: SparkSession, folder: str) -> DataFrame:
    """15 s processing-time windows every 5 s, offset 3 s: latest event time, lowest temperature."""
    r = usable(readings(spark, folder))
    return windows.window_extremes(r, "15 seconds", "5 seconds", "3 seconds", time_col="arrival_ts")


def daily_local_midnight_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Processing-time days starting at midnight UTC+8: count, lowest and highest temperature."""
    return windows.window_value_range(
        _keyed(spark, folder), "1 day", "-8 hours", time_col="arrival_ts"
    )


def session_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time sessions closed by 30 s without a reading: count and temperature range."""
    return windows.session_stats(_keyed(spark, folder), gap_s=30)


def count_window_three(spark: SparkSession, folder: str) -> DataFrame:
    """Every third reading of a sensor fires its group's latest time and lowest temperature."""
    r = usable(readings(spark, folder)).select("seq", "sensor_id", "event_s", "temperature")
    return windows.count_windows(r, 3).select(
        "sensor_id", "group_no", "last_seq", "max_event_s", "min_temperature"
    )


def window_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 15 s window, the whole reading with the lowest temperature."""
    r = windows.with_event_time(usable(readings(spark, folder)))
    return windows.window_min_by(r, "15 seconds").select(
        "sensor_id", "window_start", "seq", "event_s", "temperature"
    )


def over_last_three_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: count and average over it and the two before it, in event-time order."""
    r = _keyed(spark, folder).select("seq", "sensor_id", "event_s", "temperature")
    out = windows.over_rows(r, preceding=2)
    return out.select("seq", "sensor_id", F.timestamp_seconds("event_s").alias("ts"), "cnt", "temp_avg")


# The same frame in SQL with a named window (exact for keys of moderate size;
# the DataFrame form above scans hot keys in blocks).
OVER_LAST_THREE_ROWS_SQL = (
    "SELECT seq, sensor_id, timestamp_seconds(event_s) AS ts, count(*) OVER w AS cnt, "
    "avg(CASE WHEN NOT isnan(temperature) THEN temperature END) OVER w AS temp_avg "
    "FROM {view} WHERE sensor_id IS NOT NULL "
    "WINDOW w AS (PARTITION BY sensor_id ORDER BY event_s, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
)


def over_last_three_rows_sql(spark: SparkSession, folder: str) -> DataFrame:
    """``over_last_three_rows`` as SQL with a named window."""
    readings(spark, folder).createOrReplaceTempView("readings_rows")
    return spark.sql(OVER_LAST_THREE_ROWS_SQL.format(view="readings_rows"))


# Reference SQL (DuckDB dialect) with integer window arithmetic on epoch seconds.
_DUCK_USABLE = (
    "SELECT * FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL "
    "AND NOT (CAST(temperature AS VARCHAR) = 'nan')"
)

TUMBLING_10S_REFERENCE_SQL = (
    "SELECT sensor_id, make_timestamp((event_s - event_s % 10 + 10) * 1000000) AS window_end, "
    "count(*)::BIGINT AS cnt, avg(CASE WHEN NOT (CAST(temperature AS VARCHAR) = 'nan') THEN temperature END) AS temp_avg, "
    "make_timestamp(min(event_s) * 1000000) AS ts_min FROM readings WHERE sensor_id IS NOT NULL "
    "GROUP BY sensor_id, event_s - event_s % 10"
)

SLIDING_15S_BY_5S_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}), e AS (SELECT *, event_s - event_s % 5 - d AS ws FROM k, "
    "(VALUES (0), (5), (10)) o(d)) "
    "SELECT sensor_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end, "
    "max(event_s) AS max_event_s, min(temperature) AS min_temperature FROM e GROUP BY sensor_id, ws"
)

_CLOCK_US = "(epoch_us(arrival_ts))"

TUMBLING_OFFSET_CLOCK_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}), e AS (SELECT *, {_CLOCK_US} - (({_CLOCK_US} - 3000000) % 15000000 + 15000000) % 15000000 AS ws FROM k) "
    "SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end, "
    "max(event_s) AS max_event_s, min(temperature) AS min_temperature FROM e GROUP BY sensor_id, ws"
)

SLIDING_OFFSET_CLOCK_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}), b AS (SELECT *, {_CLOCK_US} - (({_CLOCK_US} - 3000000) % 5000000 + 5000000) % 5000000 AS s0 FROM k), "
    "e AS (SELECT *, s0 - d AS ws FROM b, (VALUES (0), (5000000), (10000000)) o(d)) "
    "SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end, "
    "max(event_s) AS max_event_s, min(temperature) AS min_temperature FROM e GROUP BY sensor_id, ws"
)

LOCAL_MIDNIGHT_DAYS_REFERENCE_SQL = (
    f"WITH e AS (SELECT *, {_CLOCK_US} - (({_CLOCK_US} - 57600000000) % 86400000000 + 86400000000) % 86400000000 AS ws "
    "FROM readings WHERE sensor_id IS NOT NULL) "
    "SELECT sensor_id, make_timestamp(ws) AS window_start, count(*)::BIGINT AS cnt, "
    "min(CASE WHEN NOT (CAST(temperature AS VARCHAR) = 'nan') THEN temperature END) AS min_temperature, "
    "max(CASE WHEN NOT (CAST(temperature AS VARCHAR) = 'nan') THEN temperature END) AS max_temperature FROM e GROUP BY sensor_id, ws"
)

SESSIONS_30S_REFERENCE_SQL = (
    "WITH k AS (SELECT *, lag(event_s) OVER (PARTITION BY sensor_id ORDER BY event_s, seq) AS p "
    "FROM readings WHERE sensor_id IS NOT NULL), "
    "g AS (SELECT *, sum(CASE WHEN p IS NULL OR event_s - p > 30 THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY sensor_id ORDER BY event_s, seq ROWS UNBOUNDED PRECEDING) AS sid FROM k) "
    "SELECT sensor_id, make_timestamp(min(event_s) * 1000000) AS session_start, "
    "make_timestamp((max(event_s) + 30) * 1000000) AS session_end, count(*)::BIGINT AS cnt, "
    "min(CASE WHEN NOT (CAST(temperature AS VARCHAR) = 'nan') THEN temperature END) AS min_temperature, "
    "max(CASE WHEN NOT (CAST(temperature AS VARCHAR) = 'nan') THEN temperature END) AS max_temperature FROM g GROUP BY sensor_id, sid"
)

COUNT_WINDOWS_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}), n AS (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 3 + 1 AS g FROM k) "
    "SELECT sensor_id, g::BIGINT AS group_no, max(seq) AS last_seq, max(event_s) AS max_event_s, "
    "min(temperature) AS min_temperature FROM n GROUP BY sensor_id, g HAVING count(*) = 3"
)

WINDOW_MIN_BY_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}) SELECT sensor_id, make_timestamp((event_s - event_s % 15) * 1000000) AS window_start, "
    "arg_min(seq, {'t': temperature, 's': seq}) AS seq, arg_min(event_s, {'t': temperature, 's': seq}) AS event_s, "
    "min(temperature) AS temperature FROM k GROUP BY sensor_id, event_s - event_s % 15"
)

LAST_THREE_ROWS_REFERENCE_SQL = (
    "SELECT seq, sensor_id, make_timestamp(event_s * 1000000) AS ts, count(*) OVER w AS cnt, "
    "avg(CASE WHEN NOT (CAST(temperature AS VARCHAR) = 'nan') THEN temperature END) OVER w AS temp_avg FROM readings "
    "WHERE sensor_id IS NOT NULL "
    "WINDOW w AS (PARTITION BY sensor_id ORDER BY event_s, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
)
