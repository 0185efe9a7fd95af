"""A hidden Markov language model over the whole corpus.

Latent states choose words and follow each other; Baum-Welch counts of all
partitions are added up in Spark, and the driver only turns the sums into new
probabilities.  Every word has emission probabilities of its own.  Each task
holds those of the most frequent words; those of all others stay in a table,
which is joined to the texts in every round.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored

STATES = 6
ROUNDS = 4
#: Most frequent words, whose counts and emissions every task holds.
HELD_WORDS = 200_000
#: Added to every count; words never seen share one such part.
SMOOTHING = 0.1
#: Tokens of texts that are learned from together; a longer text is taken in parts, one after the other.
PART_TOKENS = 1 << 19
#: The end of a text.  No word holds a space.
END = b" "


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, and the end."""
    return [*(text or "").encode().lower().split(), END]


@dataclass
class Model:
    """Probabilities of first and next states, expected emissions, and the word counts behind them."""

    start: np.ndarray
    move: np.ndarray
    sums: np.ndarray  # expected emissions by state of each held word, then a row of zeros
    totals: np.ndarray  # those of all words together
    counts: dict[bytes, int]  # of the held words, in order
    total: int
    distinct: int

    def emissions(self, numbers: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """Probability of each token by state; ``rare`` has the expected emissions of those without a number."""
        sums = self.sums[numbers]
        sums[numbers == len(self.counts)] = rare
        part = SMOOTHING / len(self.start)
        return ((sums + part) / (self.totals + part * (self.distinct + 1))).astype(np.float32)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts, the ends of texts included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def table() -> Iterator[pd.DataFrame]:
            rows = iter(seen.items())
            while part := list(islice(rows, 100_000)):
                yield pd.DataFrame({"word": [w.decode() for w, _ in part], "count": [n for _, n in part]})

        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
            if len(seen) > 2 * HELD_WORDS:
                yield from table()
                seen.clear()
        yield from table()

    return docs.select("text").mapInPandas(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _in_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order in which texts take their steps together, the longest first.

    Gives that order, the number of texts still running at each step, which are
    always the first ones, and the places of all tokens, step by step.
    """
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(1, lengths.max() + 1), side="right")
    step = np.repeat(np.arange(len(running)), running)
    return order, running, begins[np.arange(len(step)) - (np.cumsum(running) - running)[step]] + step


def expected_counts(model: Model, seen: np.ndarray, lengths: np.ndarray, before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch over whole texts: expected first states, moves, and states of every token.

    ``seen`` holds emission probabilities as for ``forward``.  If the only text
    goes on from an earlier part, ``before`` has the state probabilities at the
    end of that part.  Those at the end of the longest text come last.
    """
    _, running, places = _in_step(lengths)
    seen = seen[places]
    ends = np.cumsum(running)
    ahead, scale = np.empty_like(seen), np.empty((len(seen), 1), dtype=np.float32)
    now = np.repeat(model.start[None, :], len(lengths), axis=0) if before is None else before @ model.move
    for t, (n, end) in enumerate(zip(running.tolist(), ends.tolist())):
        now = (now[:n] @ model.move if t else now) * seen[end - n : end]
        scale[end - n : end] = now.sum(axis=1, keepdims=True)
        now /= scale[end - n : end]
        ahead[end - n : end] = now
    last = ahead[-1:].copy()
    seen /= scale
    back = np.ones((len(lengths), seen.shape[1]), dtype=np.float32)
    moves = np.zeros(model.move.shape)
    for t in range(len(running) - 1, -1, -1):
        n, end = running[t], ends[t]
        onward = seen[end - n : end] * back[:n]
        ahead[end - n : end] *= back[:n]
        earlier = ahead[ends[t - 1] - running[t - 1] :][:n] if t else before
        if earlier is not None:
            moves += earlier.T @ onward
        back[:n] = onward @ model.move.T
    states = np.empty_like(ahead)
    states[places] = ahead
    first = ahead[: len(lengths)].sum(axis=0) if before is None else np.zeros(seen.shape[1])
    return first, moves * model.move, states, last


def learn(model: Model, seen: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves and states of all tokens of texts, ``PART_TOKENS`` or a text's part at a time."""
    start, moves, states = np.zeros(seen.shape[1]), np.zeros(model.move.shape), np.empty_like(seen)
    ends = np.cumsum(lengths)
    i = at = 0
    before = None
    while i < len(lengths):
        until = max(i, int(np.searchsorted(ends, at + PART_TOKENS, side="right")))
        if before is None and until > i:
            part, end = lengths[i:until], int(ends[until - 1])
        else:
            end = min(at + PART_TOKENS, int(ends[i]))
            part, until = np.array([end - at]), i + (end == ends[i])
        first, moved, states[at:end], last = expected_counts(model, seen[at:end], part, before)
        start += first
        moves += moved
        before = last if until == i else None
        i, at = until, end
    return start, moves, states


def improve(model: Model, start: np.ndarray, moves: np.ndarray, sums: np.ndarray, totals: np.ndarray) -> Model:
    """The most likely probabilities for some expected counts, smoothed."""
    norm = lambda x: (x / x.sum(axis=-1, keepdims=True)).astype(np.float32)
    return Model(norm(start + 1), norm(moves + 1), sums.astype(np.float32), totals, model.counts, model.total, model.distinct)


class Ranks:
    """Number of each held word by falling count; all others share the next number."""

    def __init__(self, model: Model):
        self.ranks = {w: i for i, w in enumerate(model.counts)}

    def of(self, texts: Iterable[list[bytes]]) -> np.ndarray:
        get, none = self.ranks.get, len(self.ranks)
        return np.fromiter((get(w, none) for t in texts for w in t), dtype=np.int32)


def first_model(counts: DataFrame, states: int = STATES) -> tuple[Model, DataFrame]:
    """The model to start training from, and the emissions of the words that it doesn't hold.

    Every state starts near the overall word frequencies, and tends to last.
    At most ``HELD_WORDS`` words reach the driver.  The others are rows of
    ``word`` (hash), ``count`` and ``sums`` (expected emissions by state).
    """
    uniform = lambda k: (F.pmod(F.xxhash64("word", F.lit(k)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    sums = F.array(*[(F.col("count") * (0.05 - F.log(uniform(k))) / states).cast("float") for k in range(states)])
    words = counts.select("word", "count", sums.alias("sums"))
    total, distinct, *totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), *[F.coalesce(F.sum(F.col("sums")[k]), F.lit(0.0)) for k in range(states)]).first()
    # Words of the same count are held together or not at all; there are few different counts.
    levels = counts.groupBy("count").agg(F.count("*").alias("words")).toPandas().sort_values("count", ascending=False)
    fitting = levels[levels["words"].cumsum() <= HELD_WORDS]["count"]
    least = int(fitting.min()) if len(fitting) else total + 1
    held = words.where(F.col("count") >= least).toPandas().sort_values(["count", "word"], ascending=[False, True])
    own = np.array([*held["sums"], np.zeros(states)], dtype=np.float32)
    move = np.full((states, states), 0.1 / max(1, states - 1)) + np.eye(states) * (0.9 - 0.1 / max(1, states - 1))
    move = (move / move.sum(axis=1, keepdims=True)).astype(np.float32)
    model = Model(np.full(states, 1 / states, dtype=np.float32), move, own, np.array(totals), dict(zip(map(str.encode, held["word"]), held["count"].tolist())), total, distinct)
    return model, words.where(F.col("count") < least).select(F.xxhash64("word").alias("word"), "count", "sums")


def encode(docs: DataFrame, model: Model) -> DataFrame:
    """Write every text as word numbers, so that each round of training can start from them.

    Returns ``line``, ``doc_id``, ``numbers`` (binary, 32 bits for each token)
    and the hashes of the ``rare`` words, which have no number of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = Ranks(shared.value)
        for whole in batches:
            for i in range(0, len(whole), 1_000):
                batch = whole.iloc[i : i + 1_000]
                texts = [tokens(t) for t in batch["text"]]
                found = [ranks.of([t]) for t in texts]
                rare = [[t[j].decode() for j in np.flatnonzero(n == len(ranks.ranks))] for t, n in zip(texts, found)]
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "numbers": [n.tobytes() for n in found], "rare": rare})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInPandas(encoded, f"doc_id {kind}, numbers binary, rare array<string>")
    rows = rows.withColumn("rare", F.transform("rare", lambda w: F.xxhash64(w)))
    return stored(rows.withColumn("line", F.monotonically_increasing_id()), "language-model")


def with_emissions(encoded: DataFrame, emissions: DataFrame, states: int) -> DataFrame:
    """Add ``counts`` and ``sums`` of the rare words of every text, in their order; words never seen have zeros."""
    places = encoded.select("line", F.posexplode("rare").alias("at", "word")).join(emissions, "word", "left")
    sums = F.coalesce("sums", F.array_repeat(F.lit(0.0).cast("float"), states))
    each = F.struct("at", F.coalesce("count", F.lit(0)).alias("count"), sums.alias("sums"))
    found = places.groupBy("line").agg(F.sort_array(F.collect_list(each)).alias("found"))
    return encoded.join(found.select("line", F.col("found.count").alias("counts"), F.flatten("found.sums").alias("sums")), "line", "left")


def _joined(lists: Iterable[np.ndarray | None], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=kind), *(x for x in lists if x is not None)])


def train(encoded: DataFrame, model: Model, emissions: DataFrame, rounds: int = ROUNDS) -> tuple[Model, DataFrame]:
    """Fit the model and the emissions of the words that it doesn't hold to all encoded texts.

    Each round adds up, for every word, its expected emissions by state.  Only
    those of held words reach the driver; all others are the next table.
    """
    states = len(model.start)
    columns = [f"s{k}" for k in range(states)]
    # Texts are dealt out once, to where the emissions of their rare words are brought in every round.
    texts = encoded.select("line", "numbers", "rare").repartition("line").persist(StorageLevel.DISK_ONLY)
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            current = shared.value
            held = len(current.counts)
            start, moves, sums = np.zeros(states), np.zeros((states, states)), np.zeros((held + 1, states))
            for whole in batches:
                for i in range(0, len(whole), 1_000):
                    batch = whole.iloc[i : i + 1_000]
                    numbers = np.frombuffer(b"".join(batch["numbers"]), dtype=np.int32)
                    seen = current.emissions(numbers, _joined(batch["sums"], np.float32).reshape(-1, states))
                    first, moved, each = learn(current, seen, np.array([len(n) // 4 for n in batch["numbers"]]))
                    start += first
                    moves += moved
                    for k in range(states):
                        sums[:, k] += np.bincount(numbers, each[:, k], held + 1)
                    out = pd.DataFrame(each[numbers == held], columns=columns)
                    out.insert(0, "row", -1)
                    out.insert(1, "word", _joined(batch["rare"], np.int64))
                    yield out
            # The last row has the words that aren't held, for the totals.
            out = pd.DataFrame(np.vstack([start[None, :], moves, sums]), columns=columns)
            out.insert(0, "row", np.arange(len(out)))
            out.insert(1, "word", 0)
            yield out[out[columns].any(axis=1)]

        schema = "row int, word long, " + ", ".join(f"{c} double" for c in columns)
        expected = with_emissions(texts, emissions, states).select("numbers", "rare", "sums").mapInPandas(expect, schema)
        expected = stored(expected.groupBy("row", "word").agg(F.count("*").alias("count"), *[F.sum(c).alias(c) for c in columns]), "language-emissions")
        own = expected.where("row >= 0").toPandas()
        table = np.zeros((1 + states + len(model.sums), states))
        table[own["row"].to_numpy(dtype=int)] = own[columns].to_numpy(dtype=float)
        sums = table[1 + states :]
        totals = sums.sum(axis=0)
        sums[-1] = 0
        model = improve(model, table[0], table[1 : 1 + states], sums, totals)
        emissions = expected.where("row < 0").select("word", "count", F.array(*[F.col(c).cast("float") for c in columns]).alias("sums"))
        shared.destroy()
    texts.unpersist()
    return model, emissions


def forward(model: Model, seen: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact log10 likelihood of texts, by the scaled forward recursion.

    ``seen`` holds the emission probabilities of one text after the other, none of them empty.
    """
    order, running, places = _in_step(lengths)
    result = np.zeros(len(lengths))
    now = np.repeat(model.start[None, :], len(lengths), axis=0)
    end = 0
    for t, n in enumerate(running.tolist()):
        now = (now[:n] @ model.move if t else now) * seen[places[end : end + n]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        result[:n] += np.log10(scale)
        end += n
    out = np.empty(len(lengths))
    out[order] = result
    return out


def score(encoded: DataFrame, model: Model, emissions: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every document.

    ``score`` is the model's log10 probability of the text with its end,
    ``base_score`` that of a smoothed unigram model, ``n_known`` the tokens with
    a count.  A null text is empty and has its end only.  Words that the model
    doesn't hold get their counts and emissions by a join, so the whole
    vocabulary takes part, whatever its size.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        own = np.array([*m.counts.values(), 0])
        whole_log = math.log10(m.total + SMOOTHING * (m.distinct + 1))
        for whole in batches:
            for i in range(0, len(whole), 2_000):
                batch = whole.iloc[i : i + 2_000]
                numbers = np.frombuffer(b"".join(batch["numbers"]), dtype=np.int32)
                lengths = np.array([len(n) // 4 for n in batch["numbers"]])
                begins = np.cumsum(lengths) - lengths
                counts = own[numbers]
                counts[numbers == len(m.counts)] = _joined(batch["counts"], np.int64)
                seen = m.emissions(numbers, _joined(batch["sums"], np.float32).reshape(-1, len(m.start)))
                out = pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n_tokens": lengths})
                out["n_known"] = np.add.reduceat((counts > 0).astype(np.int64), begins)
                out["base_score"] = np.add.reduceat(np.log10(counts + SMOOTHING), begins) - lengths * whole_log
                out["score"] = forward(m, seen, lengths)
                yield out

    kind = encoded.schema["doc_id"].dataType.simpleString()
    rows = with_emissions(encoded, emissions, len(model.start)).select("doc_id", "numbers", "counts", "sums")
    return rows.mapInPandas(scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
