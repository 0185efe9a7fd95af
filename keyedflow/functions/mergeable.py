"""Aggregates written by callers, whose partial results can be merged.

Every task first adds up its own rows, so that only one small state for each
key and task is shuffled, however many rows a key has.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udtf

#: Keys and rows that a task holds before it passes its states or adds its rows.
HELD_KEYS = 100_000
HELD_ROWS = 10_000


@dataclass(frozen=True)
class Aggregate:
    """An aggregate in four parts.

    ``start()`` gives an empty state, ``add(state, *columns)`` takes many rows
    in as one array for each argument, ``merge(one, other)`` joins two states of
    a key, and ``result(state)`` gives the values named in ``returns`` (DDL).
    """

    start: Callable[[], Any]
    add: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    returns: str

    def add_rows(self, states: dict, rows: pd.DataFrame) -> None:
        """Add ``rows``, whose first column is the key, to the states by key."""
        for key, part in rows.groupby(rows.columns[0], sort=False):
            states[key] = self.add(states[key] if key in states else self.start(), *(part[c].to_numpy() for c in part.columns[1:]))

    def merged(self, parts: Iterator[bytes]) -> tuple:
        """The result of a key from its packed states."""
        state = self.start()
        for part in parts:
            state = self.merge(state, pickle.loads(part))
        return self.result(state)


def aggregate_by(df: DataFrame, key: str, columns: list[str], aggregate: Aggregate) -> DataFrame:
    """One row per ``key`` with the aggregate of ``columns``; rows without a key are left out.

    States of a key are merged one after the other, in a task that holds one of
    them at a time.  An empty table gives no rows.
    """

    def packed(states: dict) -> pd.DataFrame:
        return pd.DataFrame({"key": list(states), "part": list(map(pickle.dumps, states.values()))}, dtype=object)

    def partly(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for batch in batches:
            aggregate.add_rows(states, batch)
            if len(states) >= HELD_KEYS:
                yield packed(states)
                states = {}
        yield packed(states)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((k, p) for b in batches for k, p in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        done = ((k, *aggregate.merged(p for _, p in of)) for k, of in groupby(rows, key=lambda r: r[0]))
        while some := list(islice(done, HELD_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names)

    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, {aggregate.returns}"
    arrow = df.sparkSession.createDataFrame([], schema).toArrow().schema
    names, types = arrow.names, arrow.types
    parts = df.where(df[key].isNotNull()).select(key, *columns).mapInPandas(partly, f"key {kind}, part binary")
    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(finish, schema)


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate) -> None:
    """Offer an aggregate to SQL, for string keys, as two table functions.

    ``name_parts(TABLE(key, arguments...))`` adds up the rows of each task, and
    ``name(TABLE(its rows) PARTITION BY key)`` merges these states of a key::

        SELECT * FROM drift(TABLE(SELECT * FROM drift_parts(TABLE(
            SELECT sensor_id, event_s, temperature FROM readings))) PARTITION BY key)
    """

    class Parts:
        def __init__(self):
            self.states, self.rows = {}, []

        def eval(self, row):
            if row[0] is not None:
                self.rows.append(tuple(row))
            if len(self.rows) >= HELD_ROWS:
                self.add()
                if len(self.states) >= HELD_KEYS:
                    yield from self.packed()

        def add(self):
            if self.rows:
                aggregate.add_rows(self.states, pd.DataFrame(self.rows))
                self.rows = []

        def packed(self):
            yield from ((key, pickle.dumps(state)) for key, state in self.states.items())
            self.states = {}

        def terminate(self):
            self.add()
            yield from self.packed()

    class Whole:
        def __init__(self):
            self.key, self.state = None, aggregate.start()

        def eval(self, row):
            self.key, self.state = row[0], aggregate.merge(self.state, pickle.loads(row[1]))

        def terminate(self):
            if self.key is not None:
                yield (self.key, *aggregate.result(self.state))

    spark.udtf.register(f"{name}_parts", udtf(Parts, returnType="key string, part binary"))
    spark.udtf.register(name, udtf(Whole, returnType=f"key string, {aggregate.returns}"))


def _add_points(state: tuple | None, seconds: np.ndarray, values: np.ndarray) -> tuple:
    first, x = int(seconds.min()), (seconds - seconds.min()).astype(float)
    return _merge_points(state, (len(x), first, int(seconds.max()), x.sum(), x @ x, values.sum(), x @ values))


def _merge_points(one: tuple | None, other: tuple | None) -> tuple | None:
    """Sums of two sets of points; times count from the earliest, which keeps them small."""
    if one is None or other is None:
        return other if one is None else one
    if other[1] < one[1]:
        one, other = other, one
    n, first, last, x, xx, y, xy = other
    by = float(first - one[1])
    moved = (n, x + n * by, xx + 2 * by * x + n * by * by, y, xy + by * y)
    return (one[0] + n, one[1], max(one[2], last), *(a + b for a, b in zip(one[3:], moved[1:])))


def _slope_per_day(state: tuple | None) -> tuple[int, float | None]:
    if state is None:
        return 0, None
    n, first, last, x, xx, y, xy = state
    if first == last:
        return n, None
    return n, round(float(86_400 * (n * xy - x * y) / (n * xx - x * x)), 6) + 0.0


#: Least-squares slope per day of values over whole seconds: ``cnt`` points, and ``drift``, null if all share one time.
DRIFT = Aggregate(lambda: None, _add_points, _merge_points, _slope_per_day, "cnt long, drift double")


def _add_valid(state: tuple, values: np.ndarray) -> tuple:
    valid = values[~pd.isna(values)].astype(float)
    return state[0] + float(valid.sum()), state[1] + len(valid)


#: Average of the values that are neither null nor NaN; null if there are none.
AVERAGE = Aggregate(
    lambda: (0.0, 0),
    _add_valid,
    lambda one, other: (one[0] + other[0], one[1] + other[1]),
    lambda state: (state[0] / state[1] if state[1] else None,),
    "average double",
)
