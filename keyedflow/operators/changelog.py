"""Retraction changelogs of continuously updated per-key results.

An updating result (a count, an average, a top-n list per key) is delivered
to append-only consumers as a stream of ``(is_add, row)`` messages: when a
key's value changes, the old row is retracted and the new one added.  Summing
+1 for additions and -1 for retractions reproduces the final table.

In batch, the value after each row is a blocked running aggregate and the
value before it is the exclusive one, so both messages are produced per row
with a single ``explode`` - no per-key sequential pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.scan import DEFAULT_SEQ_BLOCK, Scan, keyed_scan, seq_blocks

# Sum temperatures exactly as decimals so the running average, and whether it
# changed, do not depend on the order in which partial sums are combined.  What
# a decimal can't hold (finer digits, huge or infinite values) is summed apart.
_EXACT = "decimal(38,6)"
_EXACT_BELOW = 1e20


def retract_stream(
    df: DataFrame,
    order: str,
    key: str,
    new: dict[str, str],
    old: dict[str, str],
    emit_unchanged: bool = False,
) -> DataFrame:
    """Generic retraction changelog of per-row running values.

    ``new`` and ``old`` map output column names to the columns holding a
    row's value after and before it (old is null for a key's first row).
    Each row emits ``(is_add=false, old)`` when there is an old value, then
    ``(is_add=true, new)``; unchanged values are skipped unless
    ``emit_unchanged``.
    """
    names = list(new)
    changed = F.lit(True) if emit_unchanged else ~F.coalesce(
        F.struct(*[F.col(old[n]) for n in names]) == F.struct(*[F.col(new[n]) for n in names]), F.lit(False)
    )
    had_old = F.col(old[names[0]]).isNotNull()
    msgs = F.array(
        F.struct(F.lit(False).alias("is_add"), had_old.alias("_keep"), *[F.col(old[n]).alias(n) for n in names]),
        F.struct(F.lit(True).alias("is_add"), F.lit(True).alias("_keep"), *[F.col(new[n]).alias(n) for n in names]),
    )
    return (
        df.where(changed)
        .select(order, key, F.explode(msgs).alias("m"))
        .where(F.col("m._keep"))
        .select(order, "m.is_add", key, *[F.col(f"m.{n}").alias(n) for n in names])
    )


def count_changelog(
    df: DataFrame, key: str = "sensor_id", order: str = "seq", block_size: int = DEFAULT_SEQ_BLOCK
) -> DataFrame:
    """(seq, is_add, key, cnt): each row retracts the key's previous count
    (unless it is the first) and adds the new one."""
    one = F.lit(1).cast("long")
    counted = keyed_scan(df, [key], [order], [Scan("_c", "sum", one)], seq_blocks(order, block_size))
    c = F.col("_c")
    msgs = F.array(
        F.struct(F.lit(False).alias("is_add"), (c - 1).alias("cnt")),
        F.struct(F.lit(True).alias("is_add"), c.alias("cnt")),
    )
    return (
        counted.select(order, key, F.explode(msgs).alias("m"))
        .where(F.col("m.is_add") | (F.col("m.cnt") > 0))
        .select(order, "m.is_add", key, "m.cnt")
    )


def average_changelog(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """(seq, is_add, key, avg_temp): the running average as a changelog; a
    row whose new average equals the previous one emits nothing.

    Sums are exact decimals, so "equal" is decided exactly: the average is
    unchanged iff ``value * n_before == sum_before``.  Digits beyond the sixth
    decimal, huge and infinite values are kept in a second sum of doubles.
    """
    v = F.col(value)
    exact = F.when(F.abs(v) < _EXACT_BELOW, v.cast(_EXACT)).otherwise(F.lit(0).cast(_EXACT))
    scanned = keyed_scan(
        df.withColumn("_v", exact).withColumn("_e", v - F.col("_v").cast("double")),
        [key],
        [order],
        [
            Scan("_s", "sum", F.col("_v")),
            Scan("_n", "sum", F.lit(1).cast("long")),
            Scan("_r", "sum", F.col("_e")),
            Scan("_pr", "sum", F.col("_e"), exclusive=True),
        ],
        seq_blocks(order, block_size),
    )
    ps = F.col("_s") - F.col("_v")
    pn = F.col("_n") - F.lit(1)
    new = (F.col("_s").cast("double") + F.col("_r")) / F.col("_n")
    old = F.when(pn > 0, (ps.cast("double") + F.col("_pr")) / pn)
    kept = (F.col("_v") * pn.cast("decimal(20,0)") == ps) & (F.col("_e") * pn == F.col("_pr"))
    same = (pn > 0) & (kept | (new == old))
    msgs = F.array(
        F.struct(F.lit(False).alias("is_add"), old.alias("avg_temp")),
        F.struct(F.lit(True).alias("is_add"), new.alias("avg_temp")),
    )
    return (
        scanned.where(~same)
        .select(order, key, F.explode(msgs).alias("m"))
        .where(F.col("m.is_add") | F.col("m.avg_temp").isNotNull())
        .select(order, "m.is_add", key, "m.avg_temp")
    )


def running_top2(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """Adds the key's two highest values so far (``_top1``, ``_top2``) and
    before the row (``_ptop1``, ``_ptop2``), duplicates counting separately.

    The second highest of a prefix is the running maximum of
    ``min(value, max of the rows before it)``, so both ranks are running
    maxima and scan in blocks.
    """
    blk = seq_blocks(order, block_size)
    first = keyed_scan(df, [key], [order], [Scan("_before_max", "max", F.col(value), True)], blk)
    second_candidate = F.when(F.col("_before_max").isNotNull(), F.least(F.col(value), F.col("_before_max")))
    return keyed_scan(
        first,
        [key],
        [order],
        [
            Scan("_top1", "max", F.col(value)),
            Scan("_top2", "max", second_candidate),
            Scan("_ptop1", "max", F.col(value), True),
            Scan("_ptop2", "max", second_candidate, True),
        ],
        blk,
    )


def top2_changelog(
    df: DataFrame,
    key: str = "sensor_id",
    order: str = "seq",
    value: str = "temperature",
    pad: float = 0.0,
    block_size: int = DEFAULT_SEQ_BLOCK,
) -> DataFrame:
    """(seq, is_add, key, rank, temp): every row retracts the key's previous
    two ranks (if any) and adds the new two, a missing rank 2 padded."""
    ranked = running_top2(df, key, order, value, block_size)
    p = F.lit(pad)
    msgs = F.array(
        F.struct(F.lit(False).alias("is_add"), F.lit(1).alias("rank"), F.col("_ptop1").alias("temp")),
        F.struct(F.lit(False).alias("is_add"), F.lit(2).alias("rank"), F.coalesce(F.col("_ptop2"), p).alias("temp")),
        F.struct(F.lit(True).alias("is_add"), F.lit(1).alias("rank"), F.col("_top1").alias("temp")),
        F.struct(F.lit(True).alias("is_add"), F.lit(2).alias("rank"), F.coalesce(F.col("_top2"), p).alias("temp")),
    )
    return (
        ranked.select(order, key, F.col("_ptop1").isNotNull().alias("_had"), F.explode(msgs).alias("m"))
        .where(F.col("m.is_add") | F.col("_had"))
        .select(order, "m.is_add", key, F.col("m.rank").cast("int").alias("rank"), "m.temp")
    )
