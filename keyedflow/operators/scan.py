"""Skew-proof keyed prefix scans.

Many jobs need, for every row, an aggregate over the rows of its key that come
before it in some order: a running minimum, the previous value, a running
count, the last *n* values.  The textbook Spark plan,
``Window.partitionBy(key).orderBy(order)``, sends all rows of a key to one task,
so a sensor that sends a third of all readings would be processed by a single
core.

These helpers use the classic two-level parallel prefix scan instead:

1. Rows get a *block* number that never decreases along the order within a key
   (for example ``seq div 2^20``).  A block of one key holds a bounded number of
   rows however hot the key is.
2. The scan within each ``(key, block)`` is an ordinary window function.
3. Each block is summarised by one small aggregate row; a window over those
   summaries (one row per block, not per reading) gives each block the
   aggregate of all earlier blocks of its key.
4. The block prefix is joined back on ``(key, block)`` and combined with the
   in-block value.  The row side keeps the hash partitioning it got for step 2,
   so only the small summary side is shuffled for the join.

Only associative aggregates (min, max, sum) and bounded tails are supported;
that covers running counts, minima, maxima, sums, "value of the latest row"
(the max of ``struct(order, value)``) and "last n values".
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEQ_BLOCK = 1 << 20
DEFAULT_ROWS_PER_BLOCK = 1 << 18

#: Rows that one task sorts or groups, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 1 << 20

#: Quantiles taken of a key's values to cut it into blocks.
_QUANTILES = 255

_AGG = {"min": F.min, "max": F.max, "sum": F.sum}
_BLK = "_kf_blk"


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    name: output column; kind: ``min``, ``max`` or ``sum``; expr: the value;
    exclusive: aggregate only the rows strictly before the current one.
    Nulls are ignored, and an empty set of rows gives null.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False


def seq_blocks(order_col: str, block_size: int = DEFAULT_SEQ_BLOCK) -> Column:
    """Fixed-width blocks of a global arrival counter such as ``seq``.

    Any key holds at most ``block_size`` rows of one block, because the
    counter is unique across all keys.
    """
    return F.expr(f"`{order_col}` div {int(block_size)}")


def spread(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, by ``keys`` into tasks of about ``ROWS_PER_TASK``.

    Spark deals every table into ``spark.sql.shuffle.partitions`` parts, whatever
    its size.  Where these are enough, ``df`` is left as it is.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)


def adaptive_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add per-key blocks of roughly ``rows_per_block`` rows along ``order_col``.

    For orders that are not a global counter (for example event time), a fixed
    width cannot bound the rows of a hot key, nor can equal slices of its range,
    since one far-off value would leave nearly all rows in one of them.  So keys
    of more than one block are cut at quantiles of their own values.  The cuts
    are broadcast, as a join by key would bring a busy key's rows into one task;
    there are fewer of them than one per ``rows_per_block`` rows of the table.
    Rows of equal value stay together, and no key has more than ``_QUANTILES + 1``
    blocks.  A large table is dealt into as many tasks as its rows need, for
    which they are counted first.
    """
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_kf_n")).where(F.col("_kf_n") > rows_per_block)
    quantiles = F.percentile_approx(order_col, [(i + 1) / (_QUANTILES + 1) for i in range(_QUANTILES)], F.lit(20 * _QUANTILES))
    stats = df.select(*keys, order_col).join(F.broadcast(large), on=list(keys)).groupBy(*keys).agg(F.max("_kf_n").alias("_kf_n"), quantiles.alias("_kf_q"))
    # Of the quantiles, as many as cuts are needed, evenly taken.
    nblk = F.least(F.ceil(F.col("_kf_n") / F.lit(rows_per_block)), F.lit(_QUANTILES + 1)).cast("int")
    cuts = F.transform(F.sequence(F.lit(1), nblk - 1), lambda i: F.get("_kf_q", F.floor(i * (_QUANTILES + 1) / nblk).cast("int") - 1))
    stats = stats.select(*keys, F.array_distinct(cuts).alias("_kf_cuts"))
    below = F.when(F.col("_kf_cuts").isNull(), 0).otherwise(F.size(F.filter("_kf_cuts", lambda c: c < F.col(order_col))))
    blocked = df.join(F.broadcast(stats), on=list(keys), how="left").withColumn(_BLK, below.cast("long")).drop("_kf_cuts")
    return spread(blocked, [*keys, _BLK], df.count())


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind == "min":
        return F.least(before, within)
    if kind == "max":
        return F.greatest(before, within)
    return (
        F.when(before.isNull(), within)
        .when(within.isNull(), before)
        .otherwise(before + within)
    )


def block_groups(df: DataFrame, keys: Sequence[str], specs: Sequence[Scan], rows: int) -> DataFrame:
    """One row per ``keys`` with the aggregates ``specs``, of about ``rows`` rows with blocks from ``adaptive_blocks``.

    Each block is summed up where it lies, so that a group may span any number
    of them; what is left can still be nearly as many rows as before, and is dealt
    into tasks accordingly.
    """
    parts = df.groupBy(*keys, _BLK).agg(*[_AGG[s.kind](s.expr).alias(s.name) for s in specs])
    return spread(parts, keys, rows).groupBy(*keys).agg(*[_AGG[s.kind](s.name).alias(s.name) for s in specs])


def _with_block(df: DataFrame, block: Column | None) -> DataFrame:
    if block is None:
        if _BLK not in df.columns:
            raise ValueError("pass a block expression or use adaptive_blocks first")
        return df
    return df.withColumn(_BLK, block)


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Sequence[Scan],
    block: Column | None,
) -> DataFrame:
    """Add one column per ``Scan``: its aggregate over the key's rows up to
    (or, if exclusive, before) the current row in ``order``.

    ``keys`` may be empty for a scan over the whole table.  Key values must be
    non-null.  ``order`` must be unique within a key and ``block`` must not
    decrease along it (``None`` reuses blocks from ``adaptive_blocks``).
    """
    keys = list(keys)
    base = _with_block(df, block)
    part = keys + [_BLK]
    w_in = Window.partitionBy(*part).orderBy(*order)
    frames = {
        False: w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        True: w_in.rowsBetween(Window.unboundedPreceding, -1),
    }
    totals = base.groupBy(*part).agg(
        *[_AGG[s.kind](s.expr).alias(f"_kf_t_{s.name}") for s in specs]
    )
    w_blk = (
        Window.partitionBy(*keys).orderBy(_BLK)
        if keys
        else Window.orderBy(_BLK)
    ).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *part,
        *[
            _AGG[s.kind](F.col(f"_kf_t_{s.name}")).over(w_blk).alias(f"_kf_b_{s.name}")
            for s in specs
        ],
    )
    scanned = base.select(
        "*",
        *[_AGG[s.kind](s.expr).over(frames[s.exclusive]).alias(f"_kf_w_{s.name}") for s in specs],
    )
    out = scanned.join(before, on=part, how="left")
    out = out.select(
        *[c for c in df.columns],
        *[
            _combine(s.kind, F.col(f"_kf_b_{s.name}"), F.col(f"_kf_w_{s.name}")).alias(s.name)
            for s in specs
        ],
    )
    return out


def keyed_tail(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    n: int,
    name: str,
    block: Column | None,
) -> DataFrame:
    """Add ``name``: an array of ``value`` for the up to ``n`` rows of the key
    immediately before the current row in ``order``, oldest first.

    Null values are kept as elements.  Each block contributes its last ``n``
    values to a summary; a row near the start of a block takes the missing
    ones from the summaries of the ``n`` preceding blocks of its key.
    """
    keys = list(keys)
    base = _with_block(df, block).withColumn("_kf_v", F.struct(value.alias("v")))
    part = keys + [_BLK]
    w_in = Window.partitionBy(*part).orderBy(*order)
    # In-block predecessors by offset (cheap lag frames); a missing row is a
    # null struct and is dropped, a null value is a struct holding null.
    lags = F.array(*[F.lag("_kf_v", k).over(w_in) for k in range(n, 0, -1)])
    within = base.select("*", F.filter(lags, lambda x: x.isNotNull()).alias("_kf_within"))
    # A block's tail is its last row's predecessors plus that row.  The
    # grouping reuses the window's partitioning on (key, block): no shuffle.
    last = within.groupBy(*part).agg(
        F.max(
            F.struct(*[F.col(c) for c in order], F.concat("_kf_within", F.array("_kf_v")).alias("t"))
        ).alias("_kf_last")
    )
    full = F.col("_kf_last")["t"]
    tails = last.select(
        *part, F.slice(full, F.greatest(F.size(full) - F.lit(n) + F.lit(1), F.lit(1)), n).alias("_kf_tail")
    )
    w_blk = (
        Window.partitionBy(*keys).orderBy(_BLK) if keys else Window.orderBy(_BLK)
    ).rowsBetween(-n, -1)
    before = tails.select(
        *part, F.flatten(F.collect_list("_kf_tail").over(w_blk)).alias("_kf_before")
    )
    joined = within.join(before, on=part, how="left")
    allv = F.concat(F.coalesce(F.col("_kf_before"), F.array().cast(joined.schema["_kf_within"].dataType)), F.col("_kf_within"))
    tail = F.slice(allv, F.greatest(F.size(allv) - F.lit(n) + F.lit(1), F.lit(1)), n)
    return joined.select(
        *df.columns, F.transform(tail, lambda x: x["v"]).alias(name)
    )


def keyed_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    block: Column | None,
) -> DataFrame:
    """Add ``name``: ``value`` of the key's next row in ``order`` (null for
    the last row).  ``value`` must not decrease along ``order`` (for example
    the first order column), so the next block's first value is its minimum.
    """
    keys = list(keys)
    base = _with_block(df, block)
    part = keys + [_BLK]
    w_in = Window.partitionBy(*part).orderBy(*order)
    within = base.select("*", F.lead(value).over(w_in).alias("_kf_lead"))
    firsts = base.groupBy(*part).agg(F.min(value).alias("_kf_first"))
    w_blk = Window.partitionBy(*keys).orderBy(_BLK) if keys else Window.orderBy(_BLK)
    nxt = firsts.select(*part, F.lead("_kf_first").over(w_blk).alias("_kf_next_blk"))
    joined = within.join(nxt, on=part, how="left")
    return joined.select(
        *df.columns, F.coalesce(F.col("_kf_lead"), F.col("_kf_next_blk")).alias(name)
    )
