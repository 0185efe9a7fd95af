"""Rolling (per-row) keyed aggregates over arrival order.

Each function emits one row per input row with the key's aggregate over its
rows up to that row.  All of them are built on the two-level scans of
``keyedflow.operators.scan``, so a hot key is spread over many tasks.

``order`` is a column unique within a key (by default the global arrival
counter ``seq``); ``block_size`` is the width of the ``seq`` blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.scan import DEFAULT_SEQ_BLOCK, Scan, keyed_scan, keyed_tail, seq_blocks


def usable(df: DataFrame, key: str = "sensor_id", value: str | None = "temperature") -> DataFrame:
    """Rows with a key and, if ``value`` is given, a value that is neither null nor NaN."""
    cond = F.col(key).isNotNull()
    if value is not None:
        cond = cond & F.col(value).isNotNull() & ~F.isnan(F.col(value))
    return df.where(cond)


def rolling_min_by(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    carry: tuple[str, ...] = ("event_s",),
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """The whole record holding the key's lowest value so far; the smallest
    ``order`` wins ties.  Adds ``min_<order>`` and replaces ``value`` and
    ``carry`` columns with the winner's."""
    winner = F.struct(F.col(value), F.col(order), *[F.col(c) for c in carry])
    out = keyed_scan(df, [key], [order], [Scan("_win", "min", winner)], seq_blocks(order, block_size))
    return out.select(
        *[c for c in df.columns if c not in (value, *carry)],
        *[F.col("_win")[c].alias(c) for c in carry],
        F.col("_win")[value].alias(value),
        F.col("_win")[order].alias(f"min_{order}"),
    )


def rolling_min(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    first_of: tuple[str, ...] = ("event_s",),
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """Lowest value so far as ``min_<value>``; the ``first_of`` columns are
    taken from the key's first record (smallest ``order``)."""
    first = F.struct(F.col(order), *[F.col(c) for c in first_of])
    out = keyed_scan(
        df,
        [key],
        [order],
        [Scan(f"min_{value}", "min", F.col(value)), Scan("_first", "min", first)],
        seq_blocks(order, block_size),
    )
    return out.select(
        *[c for c in df.columns if c not in first_of],
        *[F.col("_first")[c].alias(c) for c in first_of],
        f"min_{value}",
    )


def rolling_extremes(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    max_of: str = "event_s",
    min_of: str = "temperature",
    exclusive: bool = False,
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """Running ``max(max_of)`` and ``min(min_of)`` per key - the reduce of
    (latest event time, lowest temperature), whose two parts may come from
    different rows.  ``exclusive`` reads the state of earlier rows only,
    giving nulls on a key's first row."""
    prefix = "prior_" if exclusive else ""
    return keyed_scan(
        df,
        [key],
        [order],
        [
            Scan(f"{prefix}max_{max_of}", "max", F.col(max_of), exclusive),
            Scan(f"{prefix}min_{min_of}", "min", F.col(min_of), exclusive),
        ],
        seq_blocks(order, block_size),
    )


def previous_value(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    name: str = "previous",
    default: float | None = None,
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """Value of the key's previous row in ``order`` (``default`` for the first).

    The "latest earlier value" is the maximum of ``struct(order, value)`` over
    the earlier rows - an associative aggregate, so it scans in blocks.
    """
    last = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    out = keyed_scan(df, [key], [order], [Scan("_prev", "max", last, exclusive=True)], seq_blocks(order, block_size))
    prev: Column = F.col("_prev")["v"]
    if default is not None:
        prev = F.when(F.col("_prev").isNull(), F.lit(default)).otherwise(prev)
    return out.select(*df.columns, prev.alias(name))


def running_count(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    name: str = "cnt",
    exclusive: bool = False,
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """Number of the key's rows up to (or before) each row."""
    out = keyed_scan(df, [key], [order], [Scan(name, "sum", F.lit(1).cast("long"), exclusive)], seq_blocks(order, block_size))
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))


def keyed_history(
    df: DataFrame,
    n: int = 5,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    name: str = "history",
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """The key's last ``n`` values up to and including each row, oldest first."""
    out = keyed_tail(df, [key], [order], F.col(value), n - 1, "_before", seq_blocks(order, block_size))
    return out.select(*df.columns, F.concat(F.col("_before"), F.array(F.col(value))).alias(name))
