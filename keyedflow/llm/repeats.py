"""Remove byte strings that a corpus holds more than once, by suffix order.

In the order of all suffixes, equal strings stand side by side, and a string's
earlier and later copies are its neighbours by position.  One order of a whole
corpus fits no machine, so texts are first cut where their content says so: all
string starts with the same smallest hash inside form a segment, and equal
strings always lie in segments of the same hash.  Segments that occur as a whole
more than once are repeated throughout; only the others are put in suffix
order, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored

REPEAT_BYTES = 400
GRAM_BYTES = 16
#: Bytes put in suffix order together, and the most that segments of one hash may have for that.
BLOCK_BYTES = 1_500_000
SEGMENT_COLUMNS = "key long, digest long, start int, windows int, inner boolean"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        shift = min(done, width - done)
        values = np.minimum(values[:-shift], values[shift:])
        done += shift
    return values


def segments(data: bytes, size: int) -> list[tuple]:
    """Runs of windows of ``size`` bytes with the same smallest hash of ``GRAM_BYTES`` bytes.

    Gives that hash, a digest of all bytes of the run, its start, its number of
    windows and whether the hash occurs in it more than once, so that windows
    of the run can equal each other.
    """
    if len(data) < size:
        return []
    grams, width = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1), 1
    while width < GRAM_BYTES:
        mixed = grams * np.uint64(0x9E3779B97F4A7C15 + 2 * width)
        grams = (mixed ^ (mixed >> np.uint64(29)))[:-width] + grams[width:]
        width *= 2
    grams = (grams * np.uint64(0xBF58476D1CE4E5B9)) ^ (grams >> np.uint64(31))
    span = size - GRAM_BYTES + 1
    lowest = _sliding_minimum(grams, span)
    starts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, [len(lowest)]])
    keys = lowest.view(np.int64)
    found = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        digest = xxhash.xxh64_intdigest(data[a : b - 1 + size]) - (1 << 63)
        inner = b - a > 1 and int(np.count_nonzero(grams[a : b - 1 + span] == lowest[a])) > 1
        found.append((int(keys[a]), digest, a, b - a, inner))
    return found


def prefix_ranks(data: np.ndarray, size: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Ranks of every suffix by its first bytes, for lengths that double up to ``size``.

    Equal prefixes have equal ranks.  The first seven bytes are compared as one
    number, also returned, and ranks of twice the length follow from pairs of ranks.
    Suffixes shorter than a length are ranked as if zeros followed.
    """
    known = min(7, size)
    padded = np.concatenate([data, np.zeros(known, dtype=np.uint8)]).astype(np.int64)
    first = sum(padded[i : i + len(data)] << (8 * (known - 1 - i)) for i in range(known))
    ranks = np.unique(first, return_inverse=True)[1].astype(np.int64)
    levels = [(known, ranks)]
    while known < size:
        shift = min(known, size - known)
        second = np.zeros_like(ranks)
        second[: len(ranks) - shift] = ranks[shift:]
        ranks = np.unique(ranks * (int(ranks.max()) + 1) + second, return_inverse=True)[1].astype(np.int64)
        known += shift
        levels.append((known, ranks))
    return first, levels


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest entry before each one that has a smaller value, or -1.

    All entries look at once, and skip what the entry they look at has skipped.
    """
    near = np.arange(-1, len(values) - 1)
    looking = np.arange(1, len(values))
    while len(looking := looking[values[near[looking]] > values[looking]]):
        near[looking] = near[near[looking]]
        looking = looking[near[looking] >= 0]
    return near


def previous_factors(data: np.ndarray, starts: np.ndarray, size: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Longest string from each start that also begins at an earlier one, in bytes, up to ``size``.

    ``starts`` must rise and leave ``size`` bytes after each.  In suffix order,
    the longest match among earlier starts is the nearest one before or after
    that has a smaller position.  With ``whole``, lengths below ``size`` are given
    as 0, which takes one comparison instead of ten.  Also returns the ranks of the starts by ``size`` bytes.
    """
    first, levels = prefix_ranks(data, size)
    ranks = levels[-1][1][starts]
    order = np.argsort(ranks, kind="stable")  # equal strings by position
    above, below = previous_smaller(order), len(order) - 1 - previous_smaller(order[::-1])[::-1]
    longest = np.zeros(len(starts), dtype=np.int64)
    for near in (above, below):
        has = np.flatnonzero((near >= 0) & (near < len(order)))
        if whole:
            has = has[ranks[order[has]] == ranks[order[near[has]]]]
            longest[order[has]] = size
            continue
        one, other = starts[order[has]], starts[order[near[has]]]
        common = np.zeros(len(has), dtype=np.int64)
        for step, known in reversed(levels):
            at = np.flatnonzero(common + step <= size)
            common[at] += step * (known[one[at] + common[at]] == known[other[at] + common[at]])
        at = np.flatnonzero(common < size)
        differ = first[one[at] + common[at]] ^ first[other[at] + common[at]]
        common[at] += sum((differ >> (8 * i)) == 0 for i in range(1, levels[0][0]))
        longest[order[has]] = np.maximum(longest[order[has]], common)
    return longest, ranks


def repeated_starts(data: np.ndarray, starts: np.ndarray, size: int, keep_first: bool = False) -> np.ndarray:
    """Whether the ``size`` bytes from each start also begin at another one, or with ``keep_first`` at an earlier one."""
    longest, ranks = previous_factors(data, starts, size, whole=True)
    again = longest == size
    if not keep_first and len(ranks):
        shared = np.zeros(ranks.max() + 1, dtype=bool)
        shared[ranks[again]] = True
        again = shared[ranks]
    return again


def _compare(block: list[tuple], size: int, keep_first: bool) -> pd.DataFrame:
    """Removed stretches of the segments (text key, start, windows, bytes) of one block."""
    lengths = np.array([len(b[3]) for b in block])
    begins, windows = np.cumsum(lengths) - lengths, np.array([b[2] for b in block])
    owner = np.repeat(np.arange(len(block)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    hit = repeated_starts(np.frombuffer(b"".join(b[3] for b in block), dtype=np.uint8), begins[owner] + offset, size, keep_first)
    owner, offset = owner[hit], offset[hit]
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)][: len(owner)])
    last = np.r_[first[1:] - 1, len(owner) - 1][: len(first)]
    text, start = np.array([b[0] for b in block]), np.array([b[1] for b in block])
    return pd.DataFrame({"text_key": text[owner[first]], "begin": start[owner[first]] + offset[first], "end": start[owner[first]] + offset[last] + size})


def first_documents(docs: DataFrame) -> DataFrame:
    """``text_key`` and ``doc``, the smallest doc_id with that text; null comes first."""
    return docs.groupBy(F.xxhash64("text").alias("text_key")).agg(F.min(F.struct("doc_id")).alias("doc"))


def repeated_stretches(docs: DataFrame, size: int = REPEAT_BYTES, firsts: DataFrame | None = None) -> DataFrame:
    """``text_key`` (hash of the text) and ``spans``: byte ranges covered by repeated strings of ``size`` bytes.

    With ``firsts``, the first document of each text, only strings that occur
    earlier count, in the order of these documents.
    """
    texts = docs.where(F.octet_length("text") >= size).select(F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("data"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = [(k, *s) for k, d in zip(batch["text_key"][i : i + 500], batch["data"][i : i + 500]) for s in segments(d, size)]
                yield pd.DataFrame(rows, columns=["text_key", "key", "digest", "start", "windows", "inner"])

    cuts = texts.mapInPandas(cut, f"text_key long, {SEGMENT_COLUMNS}")
    every = stored(cuts.groupBy("text_key", "key", "digest", "start", "windows", "inner").agg(F.count("*").alias("n")), "repeat-segments")
    place = ["text_key", "start"]
    if firsts is not None:
        every, place = every.join(firsts, "text_key"), ["doc", *place]
    # One copy of each segment, the first if that matters, stands for all.
    one = F.min(F.struct(*place, "windows", "inner")).alias("at")
    distinct = stored(every.groupBy("key", "digest").agg(F.sum("n").alias("n"), one), "repeat-distinct")
    whole = every.join(distinct.where("n > 1").select("key", "digest", F.struct("at.text_key", "at.start").alias("kept")), ["key", "digest"])
    if firsts is not None:
        whole = whole.where(F.struct("text_key", "start") != F.col("kept"))
    whole = whole.select("text_key", F.col("start").alias("begin"), (F.col("start") + F.col("windows") - 1 + size).alias("end"))

    bytes_ = F.col("at.windows").cast("long") + size
    single = F.lit(True) if firsts is not None else F.col("n") == 1  # if all copies go, they are gone by now
    keys = distinct.groupBy("key").agg(F.count("*").alias("variants"), F.min("n").alias("least"), F.bool_or(single & F.col("at.inner")).alias("inner"), F.sum(bytes_).alias("bytes"))
    open_keys = keys.where("variants > 1 or inner" if firsts is not None else "least = 1 and (variants > 1 or inner)").select("key", "bytes")
    wanted = stored(distinct.join(open_keys, "key").select("key", "bytes", "at.*"), "repeat-compared")
    per_text = wanted.groupBy("text_key").agg(F.collect_list(F.struct("key", "bytes", "start", "windows")).alias("parts"))
    # Texts are unique by now, as only one copy is asked for.
    sources = texts.join(per_text, "text_key").dropDuplicates(["text_key"]).select("text_key", "data", F.explode("parts").alias("p"))
    pieces = sources.select("text_key", "p.*", F.substring("data", F.col("p.start") + 1, F.col("p.windows") - 1 + size).alias("data"))
    pieces = stored(pieces if firsts is None else pieces.join(firsts, "text_key"), "repeat-pieces")
    keep_first = firsts is not None

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, last = [], 0, None
        for batch in batches:
            for key, text_key, start, windows, data in batch[["key", "text_key", "start", "windows", "data"]].itertuples(index=False):
                if key != last and held > BLOCK_BYTES:
                    yield _compare(block, size, keep_first)
                    block, held = [], 0
                block.append((text_key, start, windows, data))
                held, last = held + len(data), key
        if block:
            yield _compare(block, size, keep_first)

    stretch = "text_key long, begin int, end int"
    few = pieces.where(F.col("bytes") <= BLOCK_BYTES).repartition("key").sortWithinPartitions("key", *(place if keep_first else []))
    compared = few.mapInPandas(compare, stretch)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = batch[["text_key", "start", "windows", "data"]].iloc[i : i + 500].itertuples(index=False)
                found = [(key, start + j, xxhash.xxh128_digest(data[j : j + size])) for key, start, windows, data in rows for j in range(windows)]
                yield pd.DataFrame(found, columns=["text_key", "begin", "digest"])

    # Segments of one hash that are too many for a block are compared string by string.
    many = pieces.where(F.col("bytes") > BLOCK_BYTES).mapInPandas(digests, "text_key long, begin int, digest binary")
    if keep_first:
        many = many.join(firsts, "text_key")
    at = F.struct(*[c for c in place if c != "start"], "begin")
    again = many.groupBy("digest").agg(F.count("*").alias("n"), F.min(at).alias("kept")).where("n > 1").select("digest", "kept")
    single = many.join(again, "digest")
    if keep_first:
        single = single.where(at != F.col("kept"))
    single = single.select("text_key", "begin", (F.col("begin") + size).alias("end"))

    found = whole.union(compared).union(single)
    return found.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, size: int = REPEAT_BYTES, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    Texts are UTF-8 bytes, and a null text is empty.  Every byte is removed
    that lies in a string of ``size`` bytes which also starts anywhere else, in
    the same document or another, so all copies go.  With ``keep_first`` the
    first one stays, in the order of ``doc_id`` (null first, and texts of the
    same id by their hash); rows equal in id and text are one document.  Strings
    are judged on the texts as given.  Texts of fewer than ``size`` bytes stay whole.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select("doc_id", text.alias("text"))
    firsts = stored(first_documents(own), "repeat-firsts") if keep_first else None
    spans = stored(repeated_stretches(own, size, firsts), "repeat-spans")
    rows = own.withColumn("text_key", F.xxhash64("text")).join(spans, "text_key", "left")
    if keep_first:  # a later copy of a whole text goes as a whole
        copy = (F.struct("doc_id") != F.col("doc")) & (F.octet_length("text") >= size)
        whole = F.array(F.struct(F.lit(0).alias("begin"), F.octet_length("text").alias("end")))
        rows = rows.join(firsts, "text_key").withColumn("spans", F.when(copy, whole).otherwise(F.col("spans")))
    rows = rows.select("doc_id", F.col("text").cast("binary").alias("data"), "spans.begin", "spans.end")

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, data, begins, ends in batch.itertuples(index=False):
                parts, at, removed, count = [], 0, 0, 0
                for begin, end in zip(begins, ends) if begins is not None else ():
                    if begin > at or not count:
                        parts.append(data[at:begin])
                        count += 1
                        at = begin
                    removed += max(0, end - at)
                    at = max(at, end)
                parts.append(data[at:])
                rows.append((doc_id, b"".join(parts), len(data), removed, count))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(keep, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
