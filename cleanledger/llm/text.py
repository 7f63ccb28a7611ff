"""Shared text helpers: the word rule, word hashes and row keys.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; other Unicode spaces are ordinary characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD_BREAKS = r"[\x20\x09-\x0D]+"
WORD_BREAK_CHARS = " \t\n\x0b\x0c\r"

# Rows are handed to vectorised code in runs of about this many characters.
CHUNK_CHARS = 1_000_000


def word_count(text: Column) -> Column:
    """Number of words of a text column; NULL counts as none."""
    trimmed = F.btrim(text, F.lit(WORD_BREAK_CHARS))
    return (F.when(text.isNull() | (trimmed == ""), F.lit(0))
            .otherwise(F.size(F.split(trimmed, WORD_BREAKS)))).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words of a text; bytes.split breaks at exactly the six word breaks."""
    return text.encode("utf-8").split() if text else []


def hash_words(words: Iterable[bytes], n: int) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, n)


def text_chunks(texts: list[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges [from, to) of rows holding about ``limit`` characters together."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns row_id, row_text_hash and text: a key under which results of a row are
    joined back. Rows that share both are repeated rows, whose results are the same; a
    NULL id stands as the smallest long."""
    return docs.select(
        F.coalesce(F.col(id_col), F.lit(-(2 ** 63))).alias("row_id"),
        F.xxhash64(F.col(text_col)).alias("row_text_hash"),
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def in_training_fold(doc_id: Column) -> Column:
    """True for ids whose CRC-32 (of the id as text) leaves 0 or 2 modulo 3; the
    rest, about a third, is held out for measuring. A NULL id is in neither."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 != 1, F.lit(False))


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
