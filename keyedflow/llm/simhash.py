"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by the pigeonhole principle:
cut 64 bits into ``max_distance + 3`` blocks, and any close pair agrees on at
least three of them.  Joining on every choice of three blocks therefore finds
all close pairs, and a bit count removes the others.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.components import connected_components
from keyedflow.llm.tables import stored

BITS = 64
#: Fingerprints that share a choice of blocks are compared pairwise up to this
#: many; larger groups are linked through common neighbours instead.
PAIRWISE_GROUP = 16


def simhash(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The signed 64-bit fingerprint of one text; 0 if it has no words.

    A bit is set if it is set in more than half of the shingle hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):  # bounds the memory of very long texts
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column of a text column; null and wordless texts give 0."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _block_masks(max_distance: int) -> list[int]:
    """Signed masks, one for each choice of three of the blocks."""
    blocks = max_distance + 3
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    chosen = [x | y | z for x, y, z in combinations(masks, 3)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]


def close_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges (``u``, ``v``) that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct ``fp`` with a distinct long ``head`` each; edges
    name heads.  Every edge joins fingerprints within the distance, and any two
    fingerprints within it are connected by edges, though not always directly:
    in a large group, members go to the smallest member of each neighbourhood
    of one bit instead of to each other, so edges grow with the members only.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    tables = [F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("k")) for i, m in enumerate(_block_masks(max_distance))]
    keys = prints.select("fp", "head", F.explode(F.array(*tables)).alias("b")).select("fp", "head", "b.*")
    sizes = keys.groupBy("t", "k").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keys.join(sizes, ["t", "k"]), "simhash-blocks")

    small = shared.where(F.col("size") <= PAIRWISE_GROUP)
    a, b = small.alias("a"), small.alias("b")
    pairs = a.join(b, (F.col("a.t") == F.col("b.t")) & (F.col("a.k") == F.col("b.k")) & (F.col("a.fp") < F.col("b.fp")))
    near = pairs.where(F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_distance)
    edges = near.select(F.col("a.head").alias("u"), F.col("b.head").alias("v"))

    large = shared.where(F.col("size") > PAIRWISE_GROUP).select("fp", "head").distinct()
    flips = [0, *(1 << i for i in range(BITS - 1)), -(1 << (BITS - 1))]
    around = large.select("fp", "head", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    around = around.select("fp", "head", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"))
    # At most 65 fingerprints lie within one bit of a centre, all within two bits of each other.
    groups = around.groupBy("centre").agg(F.collect_list(F.struct("head", "fp")).alias("members")).where(F.size("members") > 1)
    own = F.get(F.filter("members", lambda m: m.fp == F.col("centre")), F.lit(0))
    hub = groups.select((F.array_min("members") if max_distance == 2 else own).alias("hub"), F.explode("members").alias("m"))
    linked = hub.where(F.bit_count(F.col("hub.fp").bitwiseXOR(F.col("m.fp"))).between(1, max_distance))
    return edges.union(linked.select(F.col("m.head"), F.col("hub.head"))).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long), ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over such links,
    the document's own included.  Texts without words have fingerprint 0 and
    are linked like any other.  Repeated rows are returned as often as they
    occur, and different texts under one doc_id count as linked.  A row without doc_id links nothing and has no component.

    Copies share a fingerprint, so candidate search and linking work on
    distinct fingerprints, however many copies a text has.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    heads = prints.where("doc_id is not null").groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("head"))
    roots = connected_components(close_fingerprints(heads, max_distance))
    classes = heads.join(roots.withColumnRenamed("node", "head"), "head", "left").select("fp", F.coalesce("component", "head").alias("component_id"))
    found = prints.join(classes, prints.fingerprint == classes.fp, "left")
    return found.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
