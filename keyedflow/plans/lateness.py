"""Watermarks, lateness classes, window firings and the late output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import lateness, watermarks
from keyedflow.operators.rolling import usable
from keyedflow.sources import readings

_READING_COLUMNS = ["seq", "sensor_id", "event_s", "temperature", "arrival_ts"]
_CLASS_COLUMNS = ["seq", "sensor_id", "window_end", "wm", "class"]


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return usable(readings(spark, folder))


def classified(spark: SparkSession, folder: str, bound_s: int = 3) -> DataFrame:
    """Kept readings labelled for 15 s windows, ``bound_s`` watermark bound, 60 s lateness."""
    return watermarks.classify_lateness(_kept(spark, folder), bound_s=bound_s, size_s=15, lateness_s=60)


def lateness_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept reading labelled on_time, late_accepted or too_late (3 s bound)."""
    return classified(spark, folder, 3).select(*_CLASS_COLUMNS)


def watermark_ascending_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Labels against an ascending-timestamp watermark (maximum so far minus 1 ms)."""
    return watermarks.classify_lateness(_kept(spark, folder), ascending=True).select(*_CLASS_COLUMNS)


def watermark_periodic_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Labels against a periodic watermark: maximum so far minus 60 s, taken per row."""
    return watermarks.classify_lateness(_kept(spark, folder), bound_s=60).select(*_CLASS_COLUMNS)


def watermark_punctuated_classes(spark: SparkSession, folder: str, marker: str = "sensor_1") -> DataFrame:
    """Labels against a punctuated watermark that only ``marker`` readings advance (minus 60 s)."""
    return watermarks.classify_lateness(
        _kept(spark, folder), bound_s=60, advances=F.col("sensor_id") == F.lit(marker)
    ).select(*_CLASS_COLUMNS)


def late_rows_output(spark: SparkSession, folder: str) -> DataFrame:
    """The side output ``late``: readings whose window had closed for good."""
    return lateness.late_rows(classified(spark, folder), _READING_COLUMNS)


def windowed_min_with_late_output(spark: SparkSession, folder: str) -> DataFrame:
    """Main output: window firings, including one per accepted late reading."""
    return lateness.window_firings(classified(spark, folder))


def windowed_min_final(spark: SparkSession, folder: str) -> DataFrame:
    """Final window values after all accepted late readings."""
    return lateness.final_windows(classified(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event hour: counts per lateness class and the longest arrival delay."""
    return lateness.late_arrival_report(classified(spark, folder))


def windowed_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Main and ``late`` outputs of one consistent labelling of the input.

    The labelled rows are materialised once under the checkpoint folder, so
    both outputs come from the same pass even if they are written separately.
    """
    labelled = classified(spark, folder).checkpoint(eager=True)
    return {
        "main": lateness.window_firings(labelled),
        "late": lateness.late_rows(labelled, _READING_COLUMNS),
    }


# Reference SQL (DuckDB dialect): the watermark is a prefix maximum over
# arrival order, across all sensors.
_CLASSES = (
    "WITH k AS (SELECT * FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL "
    "AND NOT (CAST(temperature AS VARCHAR) = 'nan')), "
    "m AS (SELECT *, max({advance}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx, "
    "event_s - event_s % 15 + 15 AS e FROM k), "
    "c AS (SELECT *, mx - {bound} AS mark, CASE WHEN mx IS NULL OR mx - {bound} < e THEN 'on_time' "
    "WHEN mx - {bound} < e + 60 THEN 'late_accepted' ELSE 'too_late' END AS class FROM m) "
)


def _classes_sql(bound: int, advance: str = "event_s", wm: str | None = None) -> str:
    wm = wm or f"make_timestamp((mx - {bound}) * 1000000)"
    return _CLASSES.format(bound=bound, advance=advance) + (
        f"SELECT seq, sensor_id, make_timestamp(e * 1000000) AS window_end, {wm} AS wm, class FROM c"
    )


LATENESS_3S_REFERENCE_SQL = _classes_sql(3)
ASCENDING_WATERMARK_REFERENCE_SQL = _classes_sql(0, wm="make_timestamp(mx * 1000000 - 1000)")
PERIODIC_WATERMARK_REFERENCE_SQL = _classes_sql(60)
PUNCTUATED_WATERMARK_REFERENCE_SQL = _classes_sql(
    60, advance="CASE WHEN sensor_id = 'sensor_1' THEN event_s END"
)

LATE_ROWS_REFERENCE_SQL = _CLASSES.format(bound=3, advance="event_s") + (
    "SELECT seq, sensor_id, event_s, temperature, arrival_ts FROM c WHERE class = 'too_late'"
)

FINAL_WINDOWS_REFERENCE_SQL = _CLASSES.format(bound=3, advance="event_s") + (
    "SELECT sensor_id, make_timestamp((e - 15) * 1000000) AS window_start, max(event_s) AS max_event_s, "
    "min(temperature) AS min_temperature FROM c WHERE class <> 'too_late' GROUP BY sensor_id, e"
)

WINDOW_FIRINGS_REFERENCE_SQL = _CLASSES.format(bound=3, advance="event_s") + (
    ", o AS (SELECT sensor_id, e, max(event_s) AS mx0, min(temperature) AS mn0 FROM c "
    "WHERE class = 'on_time' GROUP BY sensor_id, e), "
    "l AS (SELECT sensor_id, e, seq, row_number() OVER w AS firing, max(event_s) OVER w AS lmx, "
    "min(temperature) OVER w AS lmn FROM c WHERE class = 'late_accepted' "
    "WINDOW w AS (PARTITION BY sensor_id, e ORDER BY seq ROWS UNBOUNDED PRECEDING)) "
    "SELECT sensor_id, make_timestamp((e - 15) * 1000000) AS window_start, 0 AS firing, NULL::BIGINT AS trigger_seq, "
    "mx0 AS max_event_s, mn0 AS min_temperature FROM o "
    "UNION ALL SELECT l.sensor_id, make_timestamp((l.e - 15) * 1000000), l.firing::INTEGER, l.seq, "
    "greatest(l.lmx, o.mx0), least(l.lmn, o.mn0) FROM l LEFT JOIN o ON o.sensor_id = l.sensor_id AND o.e = l.e"
)

LATE_ARRIVAL_REPORT_REFERENCE_SQL = _CLASSES.format(bound=3, advance="event_s") + (
    "SELECT make_timestamp((event_s - event_s % 3600) * 1000000) AS hour_start, "
    "count(*) FILTER (WHERE class = 'on_time')::BIGINT AS on_time, "
    "count(*) FILTER (WHERE class = 'late_accepted')::BIGINT AS late_accepted, "
    "count(*) FILTER (WHERE class = 'too_late')::BIGINT AS too_late, "
    "max((epoch_us(arrival_ts) - event_s * 1000000) / 1000000.0) AS max_delay_s "
    "FROM c GROUP BY event_s - event_s % 3600"
)
