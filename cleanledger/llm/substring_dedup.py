"""Removes passages that occur more than once in a corpus, by relative
Lempel-Ziv factoring against an index of the corpus's own blocks.

Every document is cut into reference blocks at content-defined anchors: the
anchor of a window (35 words by default) is its smallest 16-word hash, and a
block is the run of windows that share an anchor, so equal passages are cut
alike wherever they stand. The index holds every block under its anchor. A
document is then factored from left to right:

- a block whose anchor occurs nowhere else ends the current factor: none of
  its windows can be repeated;
- a block whose anchor is always surrounded by the same words extends the
  factor whole;
- at a factor boundary, where the same anchor stands in different blocks, the
  windows are looked up one by one among those of the other blocks.

Factors are at least a window long, and their words are the duplicate spans.
The outcome equals marking every window whose words also start elsewhere.
Sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .staging import staged
from .text import hash_words, text_chunks, with_row_key, words_of

WINDOW = 35
ANCHOR = 16

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S, _T = np.uint64(32), np.uint64(29)

BLOCK_SCHEMA = "row_id long, row_text_hash long, start int, windows int, anchor long, block long"
WINDOW_SCHEMA = "row_id long, row_text_hash long, start int, window long"


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two adjoining sequences from their hashes."""
    return (a ^ (a >> _S)) * _A + (b ^ (b >> _T)) * _B


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes."""
    out, done, power, size, rest = None, 0, words, 1, width
    while rest:
        if rest & 1:
            if out is None:
                out, done = power, size
            else:
                out, done = _join(out[:len(words) - done - size + 1], power[done:]), done + size
        rest >>= 1
        if rest:
            power, size = _join(power[:-size], power[size:]), 2 * size
    return out


def _leftmost_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest value of each run of ``width`` values, and where it first stands."""
    v, at, size = values, np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        left = v[:-step] <= v[step:]
        v, at = np.where(left, v[:-step], v[step:]), np.where(left, at[:-step], at[step:])
        size += step
    return v, at


def _hashed(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and where each text ends."""
    words = [words_of(t) for t in texts]
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    return hash_words((x for w in words for x in w), int(ends[-1])), ends


def _blocks(texts: list[str | None], window: int):
    """(row, start in its text, windows, anchor, block) of every block, as arrays."""
    h, ends = _hashed(texts)
    if len(h) < window:
        return None
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends, prepend=0))
    whole = sequence_hashes(h, window)
    low, at = _leftmost_minimum(sequence_hashes(h, ANCHOR), window - ANCHOR + 1)
    inside = row[:len(whole)] == row[window - 1:]
    start = np.flatnonzero(inside)
    if not len(start):
        return None
    new = np.ones(len(start), bool)
    new[1:] = (at[start[1:]] != at[start[:-1]]) | (row[start[1:]] != row[start[:-1]])
    first = np.flatnonzero(new)
    n = np.diff(first, append=len(start))
    head = start[first]
    block = _join(whole[head], whole[head + n - 1]) + n.astype(np.uint64)
    begin = np.concatenate([[0], ends[:-1]])[row[head]]
    return row[head], (head - begin).astype(np.int32), n.astype(np.int32), low[head], block


def _emit_blocks(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, keys = (b.column(c).to_numpy(zero_copy_only=False) for c in ("row_id", "row_text_hash"))
            texts = b.column("text").to_pylist()
            for i, j in text_chunks(texts):
                found = _blocks(texts[i:j], window)
                if found:
                    row, start, n, anchor, block = found
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (ids[i:j][row], keys[i:j][row], start, n, anchor.view(np.int64),
                                               block.view(np.int64))],
                        names=["row_id", "row_text_hash", "start", "windows", "anchor", "block"])
    return run


def _emit_boundary_windows(window: int):
    """Hashes of the windows of the blocks listed in ``at`` (starts) and ``n`` (counts)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for rid, key, text, at, n in zip(*(b.column(c).to_pylist() for c in
                                               ("row_id", "row_text_hash", "text", "at", "n"))):
                words = words_of(text)
                whole = sequence_hashes(hash_words(words, len(words)), window)
                start = np.unique(np.concatenate([np.arange(s, s + k) for s, k in zip(at, n)]))
                out.append((np.full(len(start), rid), np.full(len(start), key), start.astype(np.int32),
                            whole[start].view(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                                 names=["row_id", "row_text_hash", "start", "window"])
    return run


def _keep(window: int):
    @F.pandas_udf("n_words long, n_removed long, kept string, factors array<struct<start:int,length:int>>")
    def keep(text: pd.Series, at: pd.Series, n: pd.Series, single: pd.Series) -> pd.DataFrame:
        out = []
        for t, starts, counts, ones in zip(text, at, n, single):
            words = words_of(t)
            edge = np.zeros(len(words) + 1, np.int32)
            if starts is not None and len(starts):
                np.add.at(edge, starts, 1)
                np.add.at(edge, np.asarray(starts) + np.asarray(counts) + window - 1, -1)
            if ones is not None and len(ones):
                np.add.at(edge, ones, 1)
                np.add.at(edge, np.asarray(ones) + window, -1)
            gone = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
            turns = np.flatnonzero(gone[1:] != gone[:-1])
            spans = list(zip(turns[::2].tolist(), (turns[1::2] - turns[::2]).tolist()))
            kept, last = [], 0
            for s, k in spans:
                kept += words[last:s]
                last = s + k
            kept += words[last:]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8"),
                        [{"start": s, "length": k} for s, k in spans]))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept", "factors"])
    return keep


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept and factors.

    ``kept`` holds the words outside duplicate spans, joined by one space, and
    ``factors`` the spans themselves (first word, number of words). Every occurrence
    of a repeated passage goes, the first included. NULL and empty texts have no words;
    texts shorter than a window keep all of theirs; a repeated row counts as another
    occurrence. Other columns are ignored.
    """
    if window < 2 * ANCHOR:
        raise ValueError(f"a window needs at least {2 * ANCHOR} words")
    rows = with_row_key(docs)
    blocks = rows.select("row_id", "row_text_hash", "text").mapInArrow(_emit_blocks(window), BLOCK_SCHEMA)
    index = staged(blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), F.min("block").alias("least"),
                                                F.max("block").alias("most"))
                   .where("times > 1").select(F.col("anchor").alias("known"), (F.expr("least != most")).alias("varies")),
                   "reference-blocks")
    found = staged(blocks.join(index, F.col("anchor") == F.col("known"))
                   .groupBy("row_id", "row_text_hash", "varies").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
                   .select("row_id", "row_text_hash", "varies", F.col("spans.start").alias("at"), F.col("spans.windows").alias("n")),
                   "factors")
    edges = found.where("varies").drop("varies")
    windows = staged(rows.select("row_id", "row_text_hash", "text").join(edges, ["row_id", "row_text_hash"])
                     .select("row_id", "row_text_hash", "text", "at", "n")
                     .mapInArrow(_emit_boundary_windows(window), WINDOW_SCHEMA), "boundary-windows")
    twice = staged(windows.groupBy("window").count().where("count > 1").select(F.col("window").alias("again")),
                   "repeated-windows")
    single = (windows.join(twice, F.col("window") == F.col("again")).groupBy("row_id", "row_text_hash")
              .agg(F.collect_set("start").alias("single")))
    spans = found.where("not varies").drop("varies").join(single, ["row_id", "row_text_hash"], "full")
    done = rows.join(spans, ["row_id", "row_text_hash"], "left").select(
        "doc_id", _keep(window)("text", "at", "n", "single").alias("out"))
    return done.select("doc_id", "out.*")


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: words, words in repeated 35-word
    passages, and the SHA-256 of what is left."""
    out = remove_repeated_passages(spark.read.parquet(table_path(folder, "documents")))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
                      "factors")
