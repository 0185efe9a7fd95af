"""Upserts into keyed external stores: SQL databases, key-value hashes and
search indexes.

Each writer first reduces its input to one row per key (so a batch writes at
most one change per key), then runs on the executors with
``foreachPartition``: one connection per task from a caller-supplied factory,
statements sent in batches, the connection closed in ``finally``.  Upserts are
idempotent, so a replayed micro-batch leaves the store unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upsert statement for databases with INSERT ... ON CONFLICT (SQLite,
# PostgreSQL).  MySQL callers pass an INSERT ... ON DUPLICATE KEY UPDATE text.
ON_CONFLICT_UPSERT = (
    "INSERT INTO {table} ({cols}) VALUES ({params}) "
    "ON CONFLICT ({keys}) DO UPDATE SET {updates}"
)


def upsert_statement(table: str, keys: Sequence[str], values: Sequence[str], paramstyle: str = "qmark") -> str:
    """An ``INSERT ... ON CONFLICT DO UPDATE`` statement for ``table``."""
    cols = list(keys) + list(values)
    mark = "?" if paramstyle == "qmark" else "%s"
    return ON_CONFLICT_UPSERT.format(
        table=table,
        cols=", ".join(cols),
        params=", ".join([mark] * len(cols)),
        keys=", ".join(keys),
        updates=", ".join(f"{v} = excluded.{v}" for v in values),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per key: the values of its row with the largest ``order``."""
    last = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_l")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col("_l")[v].alias(v) for v in values])


def append_counts(counts: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Bring a Parquet table of counts per key up to ``counts`` and return it.

    Only differences from the stored sums are appended, so nothing is rewritten
    and repeating a run adds no row.
    """
    spark = counts.sparkSession
    values = [c for c in counts.columns if c not in keys]
    sums = [F.sum(c).cast("long").alias(c) for c in values]
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    changes = counts
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location):
        stored = spark.read.schema(counts.schema).parquet(path).select(*keys, *[(-F.col(c)).alias(c) for c in values])
        changed = F.greatest(*[F.abs(c) for c in values], F.lit(0)) > 0
        changes = counts.unionByName(stored).groupBy(*keys).agg(*sums).where(changed)
    changes.write.mode("append").parquet(path)
    return spark.read.schema(counts.schema).parquet(path).groupBy(*keys).agg(*sums)


def _batched(rows: Iterable[Any], size: int):
    batch = []
    for r in rows:
        batch.append(r)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def ensure_table(connect: Callable[[], Any], ddl: str) -> None:
    """Run a ``CREATE TABLE IF NOT EXISTS`` statement once, on the driver."""
    conn = connect()
    try:
        conn.cursor().execute(ddl)
        conn.commit()
    finally:
        conn.close()


def upsert_rows(
    df: DataFrame,
    connect: Callable[[], Any],
    table: str,
    keys: Sequence[str],
    values: Sequence[str],
    batch_size: int = 1000,
    statement: str | None = None,
) -> None:
    """Upsert the rows of ``df`` (already one per key) into a SQL table."""
    sql = statement or upsert_statement(table, keys, values)
    cols = list(keys) + list(values)

    def write(rows):
        conn = connect()
        try:
            cur = conn.cursor()
            for batch in _batched(([r[c] for c in cols] for r in rows), batch_size):
                cur.executemany(sql, batch)
                conn.commit()
        finally:
            conn.close()

    df.select(*cols).foreachPartition(write)


def set_hash_fields(
    df: DataFrame,
    client: Callable[[], Any],
    hash_name: str,
    field: str = "field",
    value: str = "value",
    batch_size: int = 1000,
) -> None:
    """``HSET hash_name field value`` for every row, pipelined per batch.

    ``client()`` returns an object with ``pipeline()``, whose result has
    ``hset(name, key, value)`` and ``execute()`` (the redis-py interface).
    """

    def write(rows):
        c = client()
        try:
            for batch in _batched(rows, batch_size):
                pipe = c.pipeline()
                for r in batch:
                    pipe.hset(hash_name, r[field], r[value])
                pipe.execute()
        finally:
            if hasattr(c, "close"):
                c.close()

    df.select(field, value).foreachPartition(write)


def bulk_index(
    df: DataFrame,
    client: Callable[[], Any],
    index: str,
    id_col: str,
    source_col: str | None = None,
    batch_size: int = 500,
) -> None:
    """Index one document per row with the given document id, in bulk.

    ``client()`` returns an object with ``bulk(actions)`` taking a list of
    ``{"_index", "_id", "_source"}`` dicts.  Indexing by id makes a replay
    overwrite documents instead of duplicating them.  ``source_col`` is a
    JSON text column; without it the other columns form the document.
    """
    import json

    fields = [c for c in df.columns if c != id_col]

    def write(rows):
        c = client()
        try:
            for batch in _batched(rows, batch_size):
                actions = [
                    {
                        "_index": index,
                        "_id": r[id_col],
                        "_source": json.loads(r[source_col]) if source_col else {f: r[f] for f in fields if f != id_col},
                    }
                    for r in batch
                ]
                c.bulk(actions)
        finally:
            if hasattr(c, "close"):
                c.close()

    df.foreachPartition(write)
