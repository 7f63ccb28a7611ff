"""Packs tokenised documents into training sequences by repeated length patterns.

Documents become pieces of at most ``capacity`` tokens; only longer documents
are cut. What is packed is the histogram of piece lengths, which has at most
``capacity`` entries however large the corpus is:

1. patterns of a few lengths that fill a sequence exactly are enumerated;
2. repeat counts for them are fitted to the histogram by non-negative least
   squares and rounded down;
3. what is left is packed by best fit, again as patterns with repeat counts.

A piece finds its place from its length and its rank among the pieces of that
length, so no list of documents ever reaches the driver or a single task.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import table_path
from .staging import staged
from .text import text_chunks, words_of

CAPACITY = 2048
SEPARATOR = 0
# Words whose ids a worker keeps, at about 200 bytes each.
KNOWN_WORDS = 1_500_000

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, "
                "task int, nth long")


class WordEncoder:
    """Ids of whole texts, put together from the ids of their words.

    The tokenizer must split at white space and drop it, so that a word's ids do not
    depend on its neighbours. Ids are kept as little-endian 32-bit bytes.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [words_of(t) for t in texts]
        known = self.known
        new = [w for w in set().union(*split) if w not in known]
        coded = self.tokenizer.encode_batch([w.decode("utf-8") for w in new], add_special_tokens=False)
        found = {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(new, coded)}
        if len(known) + len(found) <= KNOWN_WORDS:
            known.update(found)
            return [b"".join([known[w] for w in words]) for words in split]
        return [b"".join([known.get(w) or found.get(w, b"") for w in words]) for words in split]


@lru_cache(maxsize=2)
def _encoder(model: str) -> WordEncoder:
    return WordEncoder(model)


def _cut(model: str, capacity: int, separator: int, with_ids: bool):
    end = np.array([separator], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, encoder = TaskContext.get().partitionId(), [0] * (capacity + 1), _encoder(model)
        for b in batches:
            doc_ids, texts = b.column("doc_id").to_pylist(), b.column("text").to_pylist()
            for i, j in text_chunks(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[i:j], encoder.encode(texts[i:j])):
                    ids += end
                    for k in range(0, len(ids), 4 * capacity):
                        part = ids[k:k + 4 * capacity]
                        n = len(part) // 4
                        rows.append((doc_id, k // (4 * capacity), k // 4, n, zlib.crc32(part),
                                     np.frombuffer(part, "<i4") if with_ids else None, task, seen[n]))
                        seen[n] += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(),
                         pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "ids",
                                                        "task", "nth"])
    return run


def exact_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int, tries: int = 6,
                   longest: int = 12) -> list[tuple[int, ...]]:
    """Patterns of at most ``longest`` lengths that fill ``capacity`` exactly. Each length
    starts some; the others are drawn by how often they occur, with a fixed seed."""
    rng, present, out = np.random.default_rng(0), np.zeros(capacity + 1, bool), set()
    present[lengths] = True
    total = np.cumsum(counts)
    for a in lengths.tolist():
        for _ in range(tries):
            pattern, rest = [a], capacity - a
            while rest and not present[rest] and len(pattern) < longest - 1:
                top = np.searchsorted(lengths, rest)
                if not top:
                    break
                pattern.append(int(lengths[np.searchsorted(total, rng.random() * total[top - 1], side="right")]))
                rest -= pattern[-1]
            if rest and present[rest]:
                pattern.append(rest)
                rest = 0
            if not rest:
                out.add(tuple(sorted(pattern, reverse=True)))
    return sorted(out, reverse=True)


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeat counts x that bring sum(x * pattern) close to the histogram in
    least squares, by multiplicative updates."""
    which = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.fromiter((v for p in patterns for v in p), np.int64)
    target = np.bincount(which, histogram[length])
    x = np.full(len(patterns), histogram.sum() / max(1, len(length)))
    for _ in range(rounds):
        made = np.bincount(length, x[which], len(histogram))
        x *= target / np.maximum(np.bincount(which, made[length]), 1e-9)
    return x


def pack_lengths(histogram: np.ndarray) -> list[tuple[Counter, int]]:
    """(lengths of a sequence with their multiplicity, how many such sequences) such that
    every length is used as often as ``histogram`` says; its last index is the capacity."""
    left, capacity, plan = histogram.astype(np.int64), len(histogram) - 1, []

    def use(pattern: Counter, most: int) -> None:
        n = min([most, *(int(left[v]) // k for v, k in pattern.items())])
        if n > 0:
            plan.append((pattern, n))
            for v, k in pattern.items():
                left[v] -= k * n

    if left[capacity]:
        use(Counter([capacity]), int(left[capacity]))
    lengths = np.flatnonzero(left)
    patterns = exact_patterns(lengths, left[lengths], capacity)
    if patterns:
        for pattern, x in zip(patterns, fit_repeats(patterns, left)):
            use(Counter(pattern), int(x))
    while left.any():
        free, pattern, rest = left.copy(), Counter(), capacity
        while len(fits := np.flatnonzero(free[:rest + 1])):
            v = int(fits[-1])
            k = min(int(free[v]), rest // v)
            pattern[v] += k
            free[v] -= k
            rest -= k * v
        use(pattern, int(left.sum()))
    return plan


def _places(plan: list[tuple[Counter, int]], capacity: int) -> dict[str, np.ndarray]:
    """For runs of ranks within a length: the first rank (offset by the length's start in a
    common order), first sequence, place in the sequence and multiplicity."""
    used, rows, sequence = Counter(), [], 0
    for pattern, n in plan:
        place = 0
        for v, k in sorted(pattern.items(), reverse=True):
            rows.append((v, used[v], sequence, place, k))
            used[v] += k * n
            place += k * v
        sequence += n
    begins = np.zeros(capacity + 2, np.int64)
    for v, n in used.items():
        begins[v + 1] = n
    begins = np.cumsum(begins)
    length, rank, first, place, k = (np.array(x, np.int64) for x in (zip(*rows) if rows else [()] * 5))
    at = begins[length] + rank
    order = np.argsort(at)
    return {"begins": begins, "at": at[order], "sequence": first[order], "place": place[order], "k": k[order]}


def pack_documents(docs: DataFrame, model: str, capacity: int = CAPACITY, separator: int = SEPARATOR,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): doc_id, piece, start, length, ids_crc32,
    sequence_id, offset and ids (the token ids if ``with_ids``, else NULL).

    ``model`` is the tokenizer's JSON. Every document ends with the ``separator`` id, so
    a NULL or empty text is one piece of length 1. Repeated rows are packed like others.
    """
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(model, capacity, separator, with_ids), PIECE_SCHEMA)
    pieces = staged(pieces, "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = staged(counts, "piece-lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    places = _places(pack_lengths(histogram), capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(F.col("task").alias("of_task"), F.col("length").alias("of_length"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length = length.to_numpy()
        at = places["begins"][length] + rank.to_numpy()
        run = np.searchsorted(places["at"], at, side="right") - 1
        nth, k = at - places["at"][run], places["k"][run]
        return pd.DataFrame({"sequence_id": places["sequence"][run] + nth // k,
                             "offset": places["place"][run] + nth % k * length})

    return (pieces.join(ranks, (F.col("task") == F.col("of_task")) & (F.col("length") == F.col("of_length")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids",
                    place("length", F.col("before") + F.col("nth")).alias("at"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset", "ids"))


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """JSON of a tokenizer file in ``folder`` (default: the TOKENIZER_DIR variable)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents of the ``documents`` table in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")), read_tokenizer()).drop("ids")
