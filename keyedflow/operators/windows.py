"""Keyed windows: tumbling, sliding, offset, session, count and row frames.

Time windows are Spark's native ``window`` grouping, so they aggregate
partially before the shuffle and work unchanged on streams with a watermark.
Session, count and row-frame windows depend on the order of a key's rows;
they are built on the blocked scans so a hot key does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.scan import (
    DEFAULT_ROWS_PER_BLOCK,
    DEFAULT_SEQ_BLOCK,
    Scan,
    adaptive_blocks,
    block_groups,
    keyed_scan,
    keyed_tail,
    seq_blocks,
    spread,
)


def valid_value(value: str = "temperature") -> Column:
    """``value`` when it is neither null nor NaN, else null."""
    v = F.col(value)
    return F.when(~F.isnan(v), v)


def with_event_time(df: DataFrame, seconds: str = "event_s", name: str = "ts") -> DataFrame:
    """Declare the event-time column: epoch seconds as a UTC timestamp."""
    return df.withColumn(name, F.timestamp_seconds(F.col(seconds)))


def with_processing_time(df: DataFrame, name: str = "pt", clock: str | None = None) -> DataFrame:
    """Add a processing-time column: a recorded clock column when given
    (reproducible), else the wall clock of the (micro-)batch."""
    return df.withColumn(name, F.col(clock) if clock else F.current_timestamp())


def tumbling_stats(
    df: DataFrame,
    size: str = "10 seconds",
    key: str = "sensor_id",
    time_col: str = "ts",
    value: str = "temperature",
) -> DataFrame:
    """Per key and tumbling window: cnt (all rows), temp_avg (over valid
    values), ts_min (earliest event time) and window_end."""
    return (
        df.groupBy(F.col(key), F.window(time_col, size).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.avg(valid_value(value)).alias("temp_avg"),
            F.min(time_col).alias("ts_min"),
        )
        .select(key, F.col("w.end").alias("window_end"), "cnt", "temp_avg", "ts_min")
    )


def window_extremes(
    df: DataFrame,
    size: str,
    slide: str | None = None,
    offset: str | None = None,
    key: str = "sensor_id",
    time_col: str = "ts",
    max_of: str = "event_s",
    min_of: str = "temperature",
) -> DataFrame:
    """Per key and (tumbling, sliding or offset) window: the largest
    ``max_of`` and smallest ``min_of``, possibly from different rows."""
    slide = slide or size
    w = F.window(time_col, size, slide, offset) if offset else F.window(time_col, size, slide)
    placed = df.select(*dict.fromkeys([key, max_of, min_of]), w.alias("w"))
    if slide != size and not df.isStreaming:
        # Short windows that overlap are more groups than there are rows, so each task must get fewer.
        placed = spread(placed, [key, "w"], placed.count())
    return (
        placed.groupBy(key, "w")
        .agg(F.max(max_of).alias(f"max_{max_of}"), F.min(min_of).alias(f"min_{min_of}"))
        .select(
            key,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            f"max_{max_of}",
            f"min_{min_of}",
        )
    )


def window_value_range(
    df: DataFrame,
    size: str,
    offset: str | None = None,
    key: str = "sensor_id",
    time_col: str = "clock",
    value: str = "temperature",
) -> DataFrame:
    """Per key and tumbling window: row count and the lowest and highest valid value."""
    w = F.window(time_col, size, size, offset) if offset else F.window(time_col, size)
    v = valid_value(value)
    return (
        df.groupBy(F.col(key), w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.min(v).alias(f"min_{value}"),
            F.max(v).alias(f"max_{value}"),
        )
        .select(key, F.col("w.start").alias("window_start"), "cnt", f"min_{value}", f"max_{value}")
    )


def window_min_by(
    df: DataFrame,
    size: str = "15 seconds",
    key: str = "sensor_id",
    time_col: str = "ts",
    value: str = "temperature",
    order: str = "seq",
    carry: tuple[str, ...] = ("event_s",),
) -> DataFrame:
    """Per key and tumbling window, the whole row with the lowest ``value``;
    the smallest ``order`` wins ties."""
    best = F.min(F.struct(F.col(value), F.col(order), *[F.col(c) for c in carry])).alias("b")
    return df.groupBy(F.col(key), F.window(time_col, size).alias("w")).agg(best).select(
        key,
        F.col("w.start").alias("window_start"),
        F.col(f"b.{order}").alias(order),
        *[F.col(f"b.{c}").alias(c) for c in carry],
        F.col(f"b.{value}").alias(value),
    )


def session_stats(
    df: DataFrame,
    gap_s: int = 30,
    key: str = "sensor_id",
    time_s: str = "event_s",
    order: str = "seq",
    value: str = "temperature",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Event-time sessions per key: rows whose times differ by at most
    ``gap_s`` from the previous row belong together; a session spans
    ``[first, last + gap)``.

    The session of a row is found with two blocked scans (previous time, then
    the running start of the latest session), then sessions are plain groups.
    """
    blocked = adaptive_blocks(df, [key], time_s, rows_per_block)
    prev = keyed_scan(blocked, [key], [time_s, order], [Scan("_prev_t", "max", F.col(time_s), True)], None)
    starts = prev.withColumn(
        "_start",
        F.when(F.col("_prev_t").isNull() | ((F.col(time_s) - F.col("_prev_t")) > gap_s), F.col(time_s)),
    )
    sess = keyed_scan(starts, [key], [time_s, order], [Scan("_session", "max", F.col("_start"))], None)
    v = valid_value(value)
    figures = [
        Scan("cnt", "sum", F.lit(1)),
        Scan("_last", "max", F.col(time_s)),
        Scan(f"min_{value}", "min", v),
        Scan(f"max_{value}", "max", v),
    ]
    return block_groups(sess, [key, "_session"], figures, df.count()).select(
        key,
        F.timestamp_seconds(F.col("_session")).alias("session_start"),
        F.timestamp_seconds(F.col("_last") + F.lit(gap_s)).alias("session_end"),
        "cnt",
        f"min_{value}",
        f"max_{value}",
    )


def count_windows(
    df: DataFrame,
    n: int = 3,
    key: str = "sensor_id",
    order: str = "seq",
    max_of: str = "event_s",
    min_of: str = "temperature",
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """Count windows of ``n`` rows per key in ``order``; only full windows fire.

    The row number comes from a blocked running count, then windows are
    ordinary groups ``(key, group_no)``.
    """
    numbered = keyed_scan(df, [key], [order], [Scan("_rn", "sum", F.lit(1).cast("long"))], seq_blocks(order, block_size))
    grouped = numbered.withColumn("group_no", F.expr(f"(_rn - 1) div {int(n)} + 1"))
    return (
        grouped.groupBy(key, "group_no")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(order).alias(f"last_{order}"),
            F.max(max_of).alias(f"max_{max_of}"),
            F.min(min_of).alias(f"min_{min_of}"),
        )
        .where(F.col("_n") == n)
        .drop("_n")
    )


def over_rows(
    df: DataFrame,
    preceding: int = 2,
    key: str = "sensor_id",
    time_s: str = "event_s",
    order: str = "seq",
    value: str = "temperature",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per row: ``cnt`` and ``temp_avg`` over the row and up to ``preceding``
    rows before it of its key, in (time, order) order.  The average is over
    valid (non-null, non-NaN) values, null if none."""
    blocked = adaptive_blocks(df, [key], time_s, rows_per_block)
    tail = keyed_tail(blocked, [key], [time_s, order], F.col(value), preceding, "_prev", None)
    frame = F.concat(F.col("_prev"), F.array(F.col(value)))
    good = F.filter(frame, lambda x: x.isNotNull() & ~F.isnan(x))
    avg = F.when(
        F.size(good) > 0,
        F.aggregate(good, F.lit(0.0), lambda acc, x: acc + x) / F.size(good),
    )
    return tail.select(
        *[c for c in df.columns],
        F.size(frame).cast("long").alias("cnt"),
        avg.alias("temp_avg"),
    )
