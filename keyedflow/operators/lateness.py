"""Windowed results with allowed lateness and a late-row output.

Starting from rows labelled by ``classify_lateness``:

* ``window_firings``: a window fires once over its on-time rows, then once
  more for each accepted late row (over the on-time rows and the late rows up
  to it);
* ``final_windows``: the last firing of every window;
* ``late_rows``: the rows whose window had closed for good.

All three come from the same labelled rows, so main and late outputs are
consistent with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.watermarks import LATE_ACCEPTED, ON_TIME, TOO_LATE


def window_firings(
    classified: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    max_of: str = "event_s",
    min_of: str = "temperature",
) -> DataFrame:
    """sensor_id, window_start, firing, trigger_seq, max_event_s, min_temperature.

    Firing 0 aggregates the window's on-time rows.  Firing k >= 1 belongs to
    the k-th accepted late row of the window in ``order``; its values combine
    the on-time aggregate with a running aggregate of the late rows, a window
    function partitioned by (key, window) - bounded by the rows of one window.
    """
    wkey = [key, "window_start_s"]
    on_time = (
        classified.where(F.col("class") == ON_TIME)
        .groupBy(*wkey)
        .agg(F.max(max_of).alias("_mx"), F.min(min_of).alias("_mn"))
    )
    first = on_time.select(
        *wkey,
        F.lit(0).alias("firing"),
        F.lit(None).cast("long").alias(f"trigger_{order}"),
        F.col("_mx").alias(f"max_{max_of}"),
        F.col("_mn").alias(f"min_{min_of}"),
    )
    w = Window.partitionBy(*wkey).orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = (
        classified.where(F.col("class") == LATE_ACCEPTED)
        .select(
            *wkey,
            F.row_number().over(w).alias("firing"),
            F.col(order).alias(f"trigger_{order}"),
            F.max(max_of).over(run).alias("_lmx"),
            F.min(min_of).over(run).alias("_lmn"),
        )
        .join(on_time, on=wkey, how="left")
        .select(
            *wkey,
            "firing",
            f"trigger_{order}",
            F.greatest("_lmx", "_mx").alias(f"max_{max_of}"),
            F.least("_lmn", "_mn").alias(f"min_{min_of}"),
        )
    )
    return first.unionByName(late).select(
        key,
        F.timestamp_seconds("window_start_s").alias("window_start"),
        F.col("firing").cast("int").alias("firing"),
        f"trigger_{order}",
        f"max_{max_of}",
        f"min_{min_of}",
    )


def final_windows(
    classified: DataFrame,
    key: str = "sensor_id",
    max_of: str = "event_s",
    min_of: str = "temperature",
) -> DataFrame:
    """Per key and window, the aggregate over on-time and accepted late rows."""
    return (
        classified.where(F.col("class") != TOO_LATE)
        .groupBy(key, "window_start_s")
        .agg(F.max(max_of).alias(f"max_{max_of}"), F.min(min_of).alias(f"min_{min_of}"))
        .select(
            key,
            F.timestamp_seconds("window_start_s").alias("window_start"),
            f"max_{max_of}",
            f"min_{min_of}",
        )
    )


def late_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose window had closed for good, with their original columns."""
    return classified.where(F.col("class") == TOO_LATE).select(*columns)


def late_arrival_report(
    classified: DataFrame,
    time_s: str = "event_s",
    arrival: str = "arrival_ts",
) -> DataFrame:
    """Per event-time hour: counts per lateness class and the longest arrival
    delay in seconds (microseconds included; negative when a row is stamped
    after it arrived)."""
    delay = (F.unix_micros(F.col(arrival)) - F.col(time_s) * F.lit(1_000_000)) / F.lit(1_000_000.0)
    hour = F.col(time_s) - F.pmod(F.col(time_s), F.lit(3600))
    cls = F.col("class")
    return (
        classified.groupBy(hour.alias("_hour"))
        .agg(
            F.count(F.when(cls == ON_TIME, 1)).alias(ON_TIME),
            F.count(F.when(cls == LATE_ACCEPTED, 1)).alias(LATE_ACCEPTED),
            F.count(F.when(cls == TOO_LATE, 1)).alias(TOO_LATE),
            F.max(delay).alias("max_delay_s"),
        )
        .select(
            F.timestamp_seconds("_hour").alias("hour_start"),
            ON_TIME,
            LATE_ACCEPTED,
            TOO_LATE,
            "max_delay_s",
        )
    )
