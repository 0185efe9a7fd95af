"""Tokenize documents and pack them into training sequences of a fixed length."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyedflow.llm.tables import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that one task packs on its own.  Each such group leaves a few
#: sequences partly empty, which is nothing beside the thousands it fills.
GROUP_PIECES = 200_000
#: How byte-level tokenizers cut text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers.
_MEMORY = 250_000


def _byte_alphabet() -> dict[str, int]:
    """Byte of each character that byte-level tokenizers write it as: itself if printable, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids (little-endian, 32 bits each) of words, the space before them included.

    A byte-level tokenizer that keeps a space with the word after it never has
    a token across such a space, so a text's ids are those of its words.  Words
    are merged by rank, which takes a quarter of the time; this needs ids that
    rise in the order of the merges, and is checked.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        ranks = [model["vocab"][m.replace(" ", "", 1)] for m in merges]
        if any(a >= b for a, b in zip(ranks, ranks[1:])):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        alphabet = _byte_alphabet()
        vocabulary = {bytes(map(alphabet.__getitem__, w)): i for w, i in model["vocab"].items() if w not in self.added}
        self.ranked = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary, special_tokens={})

    def _ids(self, text: str) -> bytes:
        if any(t in text for t in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.ranked.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _MEMORY:
            self.clear()
        found = self[word] = self._ids(f" {word}")
        return found

    def encode(self, text: str) -> bytes:
        if "  " in text:  # tokens can cross a run of spaces
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


def tokenize(docs: DataFrame, tokenizer_json: str, max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``max_tokens`` tokens of every document.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (binary, little-endian unsigned 32-bit).
    A document is its text's ids and then ``end_id``; a null text is empty, so
    every row gives at least one piece.  Only documents of more than
    ``max_tokens`` are cut, into full pieces after a first one that takes the
    remainder.  ``tokenizer_json`` holds a byte-level tokenizer that keeps a
    space with the word after it; the text reaches the workers with the job.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds(shared.value)
        for batch in (b.iloc[i : i + 1_000] for b in batches for i in range(0, len(b), 1_000)):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = known.encode(text or "") + end
                total = len(ids) // 4
                start, stop = 0, total % max_tokens or min(total, max_tokens)
                piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                    start, stop, piece = stop, stop + max_tokens, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class SumOfSquares:
    """Places items so that open bins stay spread over all residual gaps.

    Each item goes where the sum of the squared numbers of open bins per gap
    becomes smallest, which keeps a fitting gap for whatever comes next.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, dtype=np.int64)  # open bins by residual gap; full ones don't count
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def place(self, size: int) -> tuple[int, int]:
        """Bin number and offset in it for an item."""
        gaps = np.flatnonzero(self.open[size:]) + size
        gap = self.capacity
        if len(gaps):
            left = gaps - size
            growth = 2 * (np.where(left > 0, self.open[left] + 0.5, 0) - self.open[gaps] + 0.5)
            gap = int(gaps[growth.argmin()])
        if gap == self.capacity and not self.bins[gap]:
            number, self.count = self.count, self.count + 1
        else:
            number = self.bins[gap].pop()
            self.open[gap] -= 1
        if gap > size:
            self.bins[gap - size].append(number)
            self.open[gap - size] += 1
        return number, self.capacity - gap


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` (long) and ``offset`` (long) to every row of ``pieces``.

    ``length`` must lie in 1 to ``capacity``.  Rows of a sequence follow each
    other from offset 0 without gaps.  Rows are spread evenly over groups by a
    hash, and each group is packed on its own, the longest first, keeping only
    open sequences in memory.  Packing sees nothing but lengths; the places
    are joined back to the rows, which can hold token ids.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = pieces.select(F.struct(*columns).alias("item"), F.monotonically_increasing_id().alias("row"))
    rows = stored(numbered, "packing-pieces")
    groups = max(1, -(-rows.count() // group_pieces))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, current = None, None
        for batch in batches:
            places = []
            for group, size in zip(batch["packing_group"].tolist(), batch["length"].tolist()):
                if group != current:  # a task can get several groups, one after another
                    packer, current = SumOfSquares(capacity), group
                number, at = packer.place(size)
                places.append(((group << 40) + number, at))
            yield pd.DataFrame({"row": batch["row"], **dict(zip(("sequence_id", "offset"), np.array(places, dtype=np.int64).reshape(-1, 2).T))})

    lengths = rows.select("row", F.col("item.length").alias("length"), F.pmod(F.xxhash64("item.doc_id", "item.piece"), F.lit(groups)).alias("packing_group"))
    dealt = lengths.repartition(groups, "packing_group").sortWithinPartitions("packing_group", F.desc("length"), "row")
    placed = dealt.mapInPandas(fill, "row long, sequence_id long, offset long")
    return rows.join(placed, "row").select("item.*", "sequence_id", "offset")
