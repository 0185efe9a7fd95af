"""Top-n values per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    n: int = 2,
    key: str = "sensor_id",
    value: str = "temperature",
    pad: float | None = 0.0,
) -> DataFrame:
    """(key, rank, value) for the ``n`` highest values of each key; equal
    values take separate ranks.  With ``pad``, keys with fewer than ``n``
    values get the missing ranks filled with ``pad``.

    ``row_number() <= n`` is planned as a window group limit: each task keeps
    only its top ``n`` per key before the shuffle, so a hot key ships ``n``
    rows per task instead of all its values.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    top = (
        df.select(key, value, F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select(key, F.col("rank").cast("int").alias("rank"), F.col(value).alias("temp"))
    )
    if pad is None:
        return top
    # The grouping reuses the window's hash partitioning on the key: no extra shuffle.
    by_rank = top.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("rank", "temp"))).alias("_m"))
    return by_rank.select(key, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank"), "_m").select(
        key,
        F.col("rank").cast("int").alias("rank"),
        F.coalesce(F.element_at(F.col("_m"), F.col("rank")), F.lit(pad)).alias("temp"),
    )
