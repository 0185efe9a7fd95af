"""Event-time watermarks and lateness, computed per row and reproducibly.

A watermark before a row is "the largest event time of all earlier rows,
across all keys, minus a bound".  In batch it is a prefix maximum along the
arrival order over the whole table.  A bare ``Window.orderBy(seq)`` would move
every row into one task; instead the prefix maximum is a blocked scan with no
key: each ``seq`` block is scanned on its own, and only the per-block maxima
(one row per block) are scanned in a single task and joined back.

Lateness is judged per window: with ``e`` the end of the row's window and
``wm`` the watermark before it, a row is ``on_time`` if ``wm`` is null or
``wm < e``, ``late_accepted`` if ``e <= wm < e + lateness``, else ``too_late``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.scan import DEFAULT_SEQ_BLOCK, Scan, keyed_scan, seq_blocks

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def prior_max_time(
    df: DataFrame,
    order: str = "seq",
    time_s: str = "event_s",
    advances: Column | None = None,
    name: str = "_max_before",
    block_size: int = DEFAULT_SEQ_BLOCK,
    initial: int | None = None,
) -> DataFrame:
    """Add ``name``: the largest ``time_s`` among earlier rows (all keys) in
    ``order``, counting only rows where ``advances`` holds (all rows if None);
    null when there is none.  ``initial`` is the maximum carried in from rows
    before this DataFrame (for example earlier micro-batches)."""
    value = F.col(time_s) if advances is None else F.when(advances, F.col(time_s))
    out = keyed_scan(df, [], [order], [Scan(name, "max", value, exclusive=True)], seq_blocks(order, block_size))
    if initial is not None:
        out = out.withColumn(name, F.greatest(F.col(name), F.lit(int(initial))))
    return out


def window_end_s(time_s: str, size_s: int) -> Column:
    """End (exclusive) of the epoch-aligned window of ``size_s`` seconds."""
    t = F.col(time_s)
    return t - F.pmod(t, F.lit(size_s)) + F.lit(size_s)


def lateness_class(mark: Column, end: Column, lateness_s: int) -> Column:
    """on_time / late_accepted / too_late for a comparison mark and window end."""
    return (
        F.when(mark.isNull() | (mark < end), F.lit(ON_TIME))
        .when(mark < end + F.lit(lateness_s), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(TOO_LATE))
    )


def classify_lateness(
    df: DataFrame,
    bound_s: int = 3,
    size_s: int = 15,
    lateness_s: int = 60,
    order: str = "seq",
    time_s: str = "event_s",
    advances: Column | None = None,
    ascending: bool = False,
    block_size: int = DEFAULT_SEQ_BLOCK,
    initial: int | None = None,
) -> DataFrame:
    """Label rows against a bounded-out-of-orderness watermark.

    Adds ``window_start_s``/``window_end_s`` (epoch seconds), ``window_end``
    and ``wm`` (timestamps) and ``class``.  ``advances`` restricts which rows
    move the watermark (a punctuated watermark).  With ``ascending`` the bound
    is 0 and ``wm`` is shown one millisecond below the maximum, as for
    in-order input.  ``initial`` carries the maximum of earlier input.
    """
    marked = prior_max_time(df, order, time_s, advances, "_max_before", block_size, initial)
    mark = F.col("_max_before") - F.lit(0 if ascending else bound_s)
    end = window_end_s(time_s, size_s)
    wm = (
        F.timestamp_millis(F.col("_max_before") * 1000 - 1)
        if ascending
        else F.timestamp_seconds(mark)
    )
    return marked.select(
        *df.columns,
        (end - F.lit(size_s)).alias("window_start_s"),
        end.alias("window_end_s"),
        F.timestamp_seconds(end).alias("window_end"),
        wm.alias("wm"),
        lateness_class(mark, end, lateness_s).alias("class"),
    )
