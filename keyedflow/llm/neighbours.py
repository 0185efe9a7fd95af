"""Nearest neighbours of vectors, by vantage-point trees over shards.

A vantage-point tree splits vectors by their distance from one of them.  By the
triangle inequality, a part whose distances all differ from the query's by more
than the nearest neighbours found so far can't hold a nearer one.  In many
dimensions this bound is seldom met, though nearer vectors are hardly ever found
close to it; so the difference may be multiplied by a factor before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored

#: Vectors of a leaf, compared with all queries that reach it at once.
LEAF = 64
#: Bounds on the vectors of a shard, which a task holds in memory.
LEAST_SHARD, LARGEST_SHARD = 2_000, 200_000
#: Queries that a task follows through its tree at once.
QUERY_BLOCK = 512


class VantagePointTree:
    """``ids`` in ascending order, their ``vectors`` (rows, double), split down to leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.ids, self.vectors, self.leaf = ids, vectors, leaf
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= self.leaf:
            return rows
        # The vector farthest from an arbitrary one lies at the edge, which spreads distances best.
        start = self.vectors[rows[len(rows) // 2]]
        point = self.vectors[rows[np.linalg.norm(self.vectors[rows] - start, axis=1).argmax()]]
        away = np.linalg.norm(self.vectors[rows] - point, axis=1)
        order = away.argsort(kind="stable")
        half = len(rows) // 2
        parts = [order[:half], order[half:]]
        return point, [(away[p[0]], away[p[-1]], self._split(rows[p])) for p in parts]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """(distances, rows) of the ``k`` nearest found per query, infinite and -1 where there are fewer.

        Each query first visits the leaf that it would lie in, which bounds
        its distances from the start, and then all parts not ruled out.
        """
        self.found = np.full((len(ids), k), np.inf), np.full((len(ids), k), -1)
        self.query_ids, self.queries, self.factor = ids, queries, factor
        everyone = np.arange(len(ids))
        self.home = np.full(len(ids), -1)
        self._visit(self.root, everyone, True)
        self._visit(self.root, everyone, False)
        return self.found

    def _visit(self, node, active: np.ndarray, homeward: bool) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            if len(node):
                fresh = active if homeward else active[self.home[active] != node[0]]
                if homeward:
                    self.home[active] = node[0]
                self._compare(node, fresh)
            return
        point, parts = node
        away = np.linalg.norm(self.queries[active] - point, axis=1)
        if homeward:
            inner = away < (parts[0][1] + parts[1][0]) / 2
            self._visit(parts[0][2], active[inner], True)
            self._visit(parts[1][2], active[~inner], True)
            return
        for least, most, part in parts:
            gap = np.maximum(least - away, away - most)
            worst = self.found[0][active, -1]
            # Rounding must not rule out a vector at exactly the worst distance.
            self._visit(part, active[gap * self.factor <= worst + 1e-9 * (away + worst)], False)

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        best, place = self.found
        if not len(active):
            return
        q = self.queries[active]
        size = np.einsum("ij,ij->i", q, q)[:, None] + self.squares[rows]
        worst = best[active, -1:]
        # Products are fast but inexact: they only choose what is measured.
        near = size - 2 * (q @ self.vectors[rows].T) <= worst * worst + 1e-9 * size
        near &= self.ids[rows] != self.query_ids[active][:, None]
        who, which = near.nonzero()
        if not len(who):
            return
        exact = np.full(near.shape, np.inf)
        exact[who, which] = distances(q[who], self.vectors[rows[which]])
        touched = np.unique(who)
        both = np.hstack([best[active[touched]], exact[touched]])
        names = np.hstack([place[active[touched]], np.where(np.isfinite(exact[touched]), rows, -1)])
        order = np.lexsort((names, both), axis=1)[:, : best.shape[1]]  # rows are in the order of ids
        best[active[touched]] = np.take_along_axis(both, order, 1)
        place[active[touched]] = np.take_along_axis(names, order, 1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of rows, in double precision."""
    gap = a - b
    return np.sqrt(np.einsum("ij,ij->i", gap, gap))


def _search_shards(k: int, factor: float):
    """Tasks get shards one after another, of each first the vectors and then the queries, in the order of ids."""

    def distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.concatenate([[True], ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, bool)
        return ids[first], vectors[first]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, tree = None, [], None
        asked: list[int] = []  # the last query, in case it is repeated in the next batch
        for batch in batches:
            keys = zip(batch["dimensions"], batch["shard"], batch["asks"])
            for (dimensions, number, asks), rows in groupby(range(len(batch)), key=list(keys).__getitem__):
                rows = list(rows)
                part = batch.iloc[rows[0] : rows[-1] + 1]
                ids, vectors = part["id"].to_numpy(), np.stack(part["vector"].to_numpy()).astype(np.float64)
                if shard != (dimensions, number):
                    shard, parts, tree, asked = (dimensions, number), [], None, []
                if not asks:
                    parts.append((ids, vectors))
                    continue
                if tree is None:
                    tree = VantagePointTree(*distinct(*map(np.concatenate, zip(*parts)))) if parts else False
                    parts = []
                ids, vectors = distinct(ids, vectors)
                fresh = ~np.isin(ids, asked)
                ids, vectors, asked = ids[fresh], vectors[fresh], ids[-1:].tolist()
                for at in range(0, len(ids) if tree else 0, QUERY_BLOCK):
                    block = ids[at : at + QUERY_BLOCK]
                    distance, place = tree.search(block, vectors[at : at + QUERY_BLOCK], k, factor)
                    who, rank = (place >= 0).nonzero()
                    yield pd.DataFrame({"query_id": block[who], "vec_id": tree.ids[place[who, rank]], "score": distance[who, rank]})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 2.0) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``.

    Both have ``vec_id`` (a whole number) and ``embedding`` (an array of
    numbers).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the Euclidean distance; equal distances go to the smaller vec_id.  A query
    never finds its own id.  With ``factor`` 1 the search is exact; a higher
    one skips more of each tree.

    Null vectors, those without length and those with a null or non-finite
    component take no part, nor do rows without id.  Vectors are compared with
    those of as many dimensions.  An id given more than once counts once, with
    the smallest of its vectors.  Empty tables give no rows.

    Shards hold about as many vectors as there are queries, within bounds, so
    that sending all queries to each shard costs as much as dealing the vectors.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)

    def valid(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).where(usable & F.col("id").isNotNull())
        return rows.withColumn("dimensions", F.size("vector"))

    wanted = min(max(queries.count(), LEAST_SHARD), LARGEST_SHARD)
    shards = max(1, -(-vectors.count() // wanted))
    columns = ["dimensions", "shard", "asks", "id", "vector"]
    held = valid(vectors).select("*", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"))
    asking = valid(queries).select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"), F.lit(True).alias("asks"))
    dealt = held.select(*columns).union(asking.select(*columns)).repartition(shards, "dimensions", "shard").sortWithinPartitions(*columns)
    found = stored(dealt.mapInPandas(_search_shards(k, factor), "query_id long, vec_id long, score double"), "neighbours-by-shard")
    first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
