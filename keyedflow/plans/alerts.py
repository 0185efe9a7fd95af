"""Stateful per-sensor jobs: alerts, previous values, histories, reduced state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.scalars import utc_day
from keyedflow.operators import alerts, rolling, state
from keyedflow.sources import readings


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.usable(readings(spark, folder))


def jump_alerts(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Alerts when a sensor's temperature moves more than ``threshold`` from its previous reading."""
    r = _kept(spark, folder).select("seq", "sensor_id", "temperature")
    return alerts.jump_alerts(r, threshold)


def jump_alerts_seeded(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts where a sensor's first reading is compared with 0.0."""
    r = _kept(spark, folder).select("seq", "sensor_id", "temperature")
    return alerts.jump_alerts(r, threshold, seed=0.0)


def rising_alerts_sustained(spark: SparkSession, folder: str, interval_s: int = 10) -> DataFrame:
    """One warning per unbroken run of rises lasting ``interval_s`` of arrival time."""
    r = _kept(spark, folder).select("seq", "sensor_id", "temperature", "arrival_ts")
    return alerts.rising_alerts_sustained(r, interval_s)


def rising_alerts_per_rise(spark: SparkSession, folder: str, interval_s: int = 10) -> DataFrame:
    """Literal per-rise timers, only the latest of which can be cancelled."""
    r = _kept(spark, folder).select("seq", "sensor_id", "temperature", "arrival_ts")
    return alerts.rising_alerts_per_rise(r, interval_s)


def no_followup_alerts(spark: SparkSession, folder: str, horizon_s: int = 60) -> DataFrame:
    """Readings not followed by another of the same sensor within ``horizon_s`` of event time."""
    r = readings(spark, folder).where(F.col("sensor_id").isNotNull()).select("seq", "sensor_id", "event_s")
    return alerts.no_followup_alerts(r, horizon_s)


def daily_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: counts of jump alerts and sustained-rise warnings."""
    kept = _kept(spark, folder).select("seq", "sensor_id", "event_s", "temperature", "arrival_ts")
    # One previous-value scan feeds both alert kinds.
    with_prev = rolling.previous_value(kept)
    jumps = with_prev.where(alerts.jumped("temperature", "previous", 10.0))
    rises = alerts.rising_alerts_sustained(with_prev, 10, previous="previous")
    both = jumps.select(
        "sensor_id", utc_day(F.col("event_s")).alias("day"), F.lit(1).alias("j"), F.lit(0).alias("r")
    ).unionByName(
        rises.select(
            "sensor_id", utc_day(F.unix_seconds("alert_ts")).alias("day"), F.lit(0).alias("j"), F.lit(1).alias("r")
        )
    )
    return both.groupBy("sensor_id", "day").agg(
        F.sum("j").cast("long").alias("jumps"), F.sum("r").cast("long").alias("rises")
    )


def previous_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the sensor's previous temperature (value state read, then updated)."""
    r = _kept(spark, folder).select("seq", "sensor_id", "temperature")
    return rolling.previous_value(r)


def keyed_history(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per reading: the sensor's last ``n`` temperatures so far, oldest first."""
    r = _kept(spark, folder).select("seq", "sensor_id", "temperature")
    return rolling.keyed_history(r, n).select("seq", "sensor_id", "history")


def keyed_latest_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: map of event day to the temperature that arrived last that day."""
    return state.keyed_latest_map(_kept(spark, folder))


def keyed_reduce_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the reduced state (latest event time, lowest temperature) of earlier readings."""
    r = _kept(spark, folder).select("seq", "sensor_id", "event_s", "temperature")
    return rolling.rolling_extremes(r, exclusive=True).select(
        "seq", "sensor_id", "prior_max_event_s", "prior_min_temperature"
    )


# Reference SQL (DuckDB dialect) with plain per-sensor window functions.
_DUCK_USABLE = (
    "SELECT * FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL "
    "AND NOT (CAST(temperature AS VARCHAR) = 'nan')"
)

JUMPS_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}), p AS (SELECT seq, sensor_id, temperature, "
    "lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous FROM k) "
    "SELECT seq, sensor_id, previous, temperature AS current FROM p "
    "WHERE previous IS NOT NULL AND abs(temperature - previous) > 10.0"
)

SEEDED_JUMPS_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}), p AS (SELECT seq, sensor_id, temperature, "
    "lag(temperature, 1, 0.0) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous FROM k) "
    "SELECT seq, sensor_id, previous, temperature AS current FROM p WHERE abs(temperature - previous) > 10.0"
)

SUSTAINED_RISES_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}), p AS (SELECT *, coalesce(temperature > lag(temperature) OVER "
    "(PARTITION BY sensor_id ORDER BY seq), false) AS rise FROM k), "
    "r AS (SELECT *, sum(CASE WHEN rise THEN 0 ELSE 1 END) OVER (PARTITION BY sensor_id ORDER BY seq "
    "ROWS UNBOUNDED PRECEDING) AS run FROM p), "
    "s AS (SELECT sensor_id, run, arg_min(arrival_ts, seq) AS c FROM r WHERE rise GROUP BY sensor_id, run), "
    "n AS (SELECT sensor_id, run - 1 AS run, arrival_ts AS ended FROM r WHERE NOT rise) "
    "SELECT s.sensor_id, s.c + INTERVAL 10 SECOND AS alert_ts, "
    "'传感器' || s.sensor_id || '温度连续10秒上升' AS message FROM s LEFT JOIN n USING (sensor_id, run) "
    "WHERE n.ended IS NULL OR n.ended >= s.c + INTERVAL 10 SECOND"
)

DAILY_ALERT_COUNTS_REFERENCE_SQL = (
    "WITH j AS (" + JUMPS_REFERENCE_SQL + "), r AS (" + SUSTAINED_RISES_REFERENCE_SQL + "), "
    "u AS (SELECT j.sensor_id, strftime(make_timestamp(x.event_s * 1000000), '%Y-%m-%d') AS day, 1 AS jj, 0 AS rr "
    "FROM j JOIN readings x ON x.seq = j.seq "
    "UNION ALL SELECT sensor_id, strftime(alert_ts AT TIME ZONE 'UTC', '%Y-%m-%d'), 0, 1 FROM r) "
    "SELECT sensor_id, day, sum(jj)::BIGINT AS jumps, sum(rr)::BIGINT AS rises FROM u GROUP BY sensor_id, day"
)

PREVIOUS_VALUE_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}) SELECT seq, sensor_id, temperature, lag(temperature) OVER "
    "(PARTITION BY sensor_id ORDER BY seq) AS previous FROM k"
)

LAST_FIVE_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}) SELECT seq, sensor_id, list(temperature) OVER (PARTITION BY sensor_id "
    "ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS history FROM k"
)

LATEST_BY_DAY_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}), d AS (SELECT sensor_id, strftime(make_timestamp(event_s * 1000000), '%Y-%m-%d') AS day, "
    "arg_max(temperature, seq) AS t FROM k GROUP BY ALL) "
    "SELECT sensor_id, map_from_entries(list({'k': day, 'v': t} ORDER BY day)) AS latest_by_day FROM d GROUP BY sensor_id"
)

PRIOR_REDUCE_REFERENCE_SQL = (
    f"WITH k AS ({_DUCK_USABLE}) SELECT seq, sensor_id, max(event_s) OVER w AS prior_max_event_s, "
    "min(temperature) OVER w AS prior_min_temperature FROM k "
    "WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

NO_FOLLOWUP_REFERENCE_SQL = (
    "WITH k AS (SELECT seq, sensor_id, event_s, lead(event_s) OVER (PARTITION BY sensor_id ORDER BY event_s, seq) AS nx "
    "FROM readings WHERE sensor_id IS NOT NULL) "
    "SELECT seq, sensor_id, event_s, make_timestamp((event_s + 60) * 1000000) AS due_ts FROM k "
    "WHERE nx IS NULL OR nx - event_s > 60"
)


# The literal per-rise timers as a recursive query: one step per reading of
# every sensor, carrying (last value, remembered timer, pending timers).
PER_RISE_TIMERS_REFERENCE_SQL = (
    'WITH RECURSIVE k AS ( '
    '  SELECT sensor_id, temperature AS t, epoch_us(arrival_ts) AS c, '
    '         row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn '
    "  FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND CAST(temperature AS VARCHAR) <> 'nan'), "
    's AS ( '
    '  SELECT sensor_id, 0::BIGINT AS rn, 0.0::DOUBLE AS last, NULL::BIGINT AS rem, []::BIGINT[] AS pend, []::BIGINT[] AS fired '
    '  FROM (SELECT DISTINCT sensor_id FROM k) '
    '  UNION ALL '
    '  SELECT s.sensor_id, s.rn + 1, k.t, '
    '    CASE WHEN k.t > s.last THEN k.c + 10000000 ELSE NULL END, '
    '    CASE WHEN k.t > s.last THEN '
    '           CASE WHEN list_contains(list_filter(s.pend, lambda x: x > k.c), k.c + 10000000) '
    '                THEN list_filter(s.pend, lambda x: x > k.c) '
    '                ELSE list_append(list_filter(s.pend, lambda x: x > k.c), k.c + 10000000) END '
    '         ELSE list_filter(s.pend, lambda x: x > k.c AND (x <> (CASE WHEN len(list_filter(s.pend, lambda y: y <= k.c)) > 0 THEN NULL ELSE s.rem END) OR (CASE WHEN len(list_filter(s.pend, lambda y: y <= k.c)) > 0 THEN NULL ELSE s.rem END) IS NULL)) END, '
    '    list_filter(s.pend, lambda x: x <= k.c) '
    '  FROM s JOIN k ON k.sensor_id = s.sensor_id AND k.rn = s.rn + 1 '
    '), '
    'last_state AS (SELECT sensor_id, arg_max(pend, rn) AS pend FROM s GROUP BY sensor_id), '
    'dues AS ( '
    '  SELECT sensor_id, unnest(fired) AS d FROM s '
    '  UNION ALL SELECT sensor_id, unnest(pend) FROM last_state) '
    "SELECT sensor_id, make_timestamp(d) AS alert_ts, '传感器' || sensor_id || '温度连续10秒上升' AS message FROM dues "
)
