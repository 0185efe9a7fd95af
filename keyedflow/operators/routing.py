"""Projections, filters and routing of readings to several outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def above(value: str, threshold: float) -> F.Column:
    """True when ``value > threshold``; null and NaN count as not above."""
    v = F.col(value)
    return F.coalesce((v > F.lit(threshold)) & ~F.isnan(v), F.lit(False))


def route_by_threshold(
    df: DataFrame, threshold: float = 30.0, value: str = "temperature", main: str = "major", side: str = "minor"
) -> DataFrame:
    """Add ``route``: ``main`` for rows above the threshold, ``side`` otherwise.

    Both outputs come from this one pass; ``outputs`` splits it.
    """
    return df.withColumn("route", F.when(above(value, threshold), F.lit(main)).otherwise(F.lit(side)))


def outputs(routed: DataFrame, routes: tuple[str, ...] = ("major", "minor"), route_col: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per named route, each a filter of the same routed plan.

    To produce every output from a single pass over the input, write the
    routed rows once partitioned by route (``sinks.files.write_routes``).
    """
    return {n: routed.where(F.col(route_col) == n).drop(route_col) for n in routes}


def tag_and_select(
    df: DataFrame, threshold: float = 30.0, value: str = "temperature", selections: dict[str, list[str]] | None = None
) -> DataFrame:
    """Tag each row ``high`` or ``low`` and emit one row per (selection, row)
    whose tags overlap the selection's tags.  Default selections: ``high``,
    ``low`` and ``all`` (both tags)."""
    selections = selections or {"high": ["high"], "low": ["low"], "all": ["high", "low"]}
    tags = F.array(F.when(above(value, threshold), F.lit("high")).otherwise(F.lit("low")))
    sel = F.array(*[F.struct(F.lit(k).alias("stream"), F.array(*[F.lit(t) for t in v]).alias("tags")) for k, v in selections.items()])
    return (
        df.withColumn("_tags", tags)
        .select("*", F.explode(sel).alias("_sel"))
        .where(F.arrays_overlap(F.col("_tags"), F.col("_sel.tags")))
        .select(F.col("_sel.stream").alias("stream"), *df.columns)
    )


def connect_warning_healthy(
    df: DataFrame, threshold: float = 30.0, key: str = "sensor_id", value: str = "temperature", order: str = "seq"
) -> DataFrame:
    """Merge two differently shaped streams: high rows as (id, temperature,
    'warning'), the others as (id, 'healthy') with no temperature."""
    high = df.where(above(value, threshold)).select(order, key, value, F.lit("warning").alias("status"))
    low = df.where(~above(value, threshold)).select(order, key, F.lit("healthy").alias("status"))
    return high.unionByName(low, allowMissingColumns=True).select(order, key, value, "status")


def prefix_filter(df: DataFrame, keyword: str, key: str = "sensor_id") -> DataFrame:
    """Rows whose key starts with ``keyword``, compared character for character
    (``_`` and ``%`` are ordinary characters; null keys never match)."""
    return df.where(F.col(key).startswith(F.lit(keyword)))


def equals_filter(df: DataFrame, value: str, key: str = "sensor_id") -> DataFrame:
    """Rows whose key equals ``value`` exactly; pushed down to the scan."""
    return df.where(F.col(key) == F.lit(value))


def label(key: str = "sensor_id", suffix: str = " temperature") -> F.Column:
    """``<key><suffix>``, null for a null key."""
    return F.concat(F.col(key), F.lit(suffix))
