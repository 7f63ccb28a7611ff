"""Quality rules for documents: counting rules first, then how far a document's
make-up diverges from its language.

Two histograms of a document, of character classes and of the language's most
common words, are compared with the same histograms of all documents in the
language by Jensen-Shannon distance (0: equal, 1: nothing in common). Short texts
have uneven histograms by chance, so each comparison has a minimum length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .text import WORD_BREAK_CHARS, WORD_BREAKS, hash_words, words_of

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

COMMON_WORDS = 50
LEAST_CHARS_COMPARED = 200
LEAST_WORDS_COMPARED = 100
MOST_CHAR_DISTANCE = 0.27
MOST_WORD_DISTANCE = 0.37

# Classes of UTF-8 bytes: lower case, upper case, digits, blanks, sentence marks, other
# ASCII characters, and bytes of all other characters.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", WORD_BREAK_CHARS, ".,;:!?'\"()-")
CLASS_OF_BYTE = np.array([next((i for i, c in enumerate(CLASSES) if chr(b) in c), 5) if b < 128 else 6
                          for b in range(256)], np.uint8)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words covered by a run of ``window`` words that the text has at least twice."""
    if len(words) <= window:
        return 0
    h = hash_words(words, len(words))
    runs = np.zeros(len(h) - window + 1, np.uint64)
    for i in range(window):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + h[i:i + len(runs)]
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    edge = np.zeros(len(h) + 1, np.int32)
    edge[again] += 1
    edge[again + window] -= 1
    return int((np.cumsum(edge) > 0).sum())


def base_counts(text: str | None, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    lines = [x for x in text.split("\n") if x.strip(WORD_BREAK_CHARS)]
    return (len(words), len(text) - sum(map(text.count, WORD_BREAK_CHARS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``p`` from the row of ``q``; rows are
    counts and need not add up to one."""
    p, q = (x / np.maximum(x.sum(axis=1, keepdims=True), 1e-12) for x in (p, q))
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1))


@dataclass
class Reference:
    """Per language: counts of character classes, numbers of the common words (from 1) and
    their counts, with those of all other words first."""

    chars: dict[str, np.ndarray]
    words: dict[str, dict[bytes, int]]
    word_counts: dict[str, np.ndarray]


def language_reference(docs: DataFrame, common: int = COMMON_WORDS) -> Reference:
    """Histograms over all ``docs`` (text, lang) that have a language. The most common words
    come from a frequent-items sketch, whose counts are off by less than 0.1 % of all."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())

    @F.pandas_udf("array<long>")
    def classes(texts: pd.Series) -> pd.Series:
        return pd.Series([np.bincount(CLASS_OF_BYTE[np.frombuffer(t.encode("utf-8"), np.uint8)], minlength=7)
                          for t in texts], dtype=object)

    sums = known.select("lang", classes("text").alias("c")).groupBy("lang").agg(
        *[F.sum(F.col("c")[i]).alias(f"c{i}") for i in range(7)]).collect()
    words = known.select("lang", F.explode(F.split(F.btrim("text", F.lit(WORD_BREAK_CHARS)), WORD_BREAKS)).alias("w"))
    top = words.groupBy("lang").agg(F.count(F.lit(1)).alias("n"),
                                    F.expr(f"approx_top_k(w, {common}, 5000)").alias("top")).collect()
    counts = {r["lang"]: np.array([max(0, r["n"] - sum(t["count"] for t in r["top"])), *(t["count"] for t in r["top"])],
                                  float) for r in top}
    return Reference({r["lang"]: np.array(r[1:], float) for r in sums},
                     {r["lang"]: {t["item"].encode("utf-8"): i + 1 for i, t in enumerate(r["top"])} for r in top}, counts)


def measure(text: Column, lang: Column, reference: Reference) -> Column:
    """Struct of the counts, the two distances (NULL where the text is too short for one)
    and the language compared with: the document's own, or the nearest by character
    classes and words if it has none that the reference knows."""
    names = sorted(set(reference.chars) & set(reference.words))

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "char_distance double, word_distance double")
    def run(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        base, chars, tallies = [], [], []
        for t, lang in zip(texts, langs):
            words = words_of(t)
            base.append(base_counts(t, words))
            chars.append(np.bincount(CLASS_OF_BYTE[np.frombuffer((t or "").encode("utf-8"), np.uint8)], minlength=7))
            tally = {}
            for name in [lang] if lang in names else names:
                number = reference.words[name]
                tally[name] = np.bincount([number.get(w, 0) for w in words] or [0], minlength=len(number) + 1)
            tallies.append(tally)
        out = pd.DataFrame(base, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
        near = np.full((len(texts), 2), np.inf)
        for name in names:
            rows = np.array([i for i, t in enumerate(tallies) if name in t], int)
            if len(rows):
                c = js_distance(np.stack([chars[i] for i in rows]), reference.chars[name][None])
                w = js_distance(np.stack([tallies[i][name] for i in rows]), reference.word_counts[name][None])
                closer = c + w < near[rows].sum(axis=1)
                near[rows[closer]] = np.column_stack([c, w])[closer]
        near[~np.isfinite(near)] = np.nan
        out["char_distance"] = np.where(out["word_chars"] >= LEAST_CHARS_COMPARED, near[:, 0], np.nan)
        out["word_distance"] = np.where(out["n_words"] >= LEAST_WORDS_COMPARED, near[:, 1], np.nan)
        return out
    return run(text, lang)


def judge_documents(docs: DataFrame, reference: Reference | None = None) -> DataFrame:
    """doc_id, the counts, base_failed, kept and both distances for every row of ``docs``
    (doc_id, text, lang).

    base_failed: fewer than 10 words, or over 20 % of the words in repeated five-word runs;
    so NULL and empty texts fail. Other documents are kept unless a distance from the
    language is above its limit. Repeated rows are judged alike.
    """
    reference = reference or language_reference(docs)
    out = docs.select("doc_id", measure(F.col("text"), F.col("lang"), reference).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    far = (F.coalesce(F.col("char_distance") > MOST_CHAR_DISTANCE, F.lit(False))
           | F.coalesce(F.col("word_distance") > MOST_WORD_DISTANCE, F.lit(False)))
    distances = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("char_distance", "word_distance")]
    return (out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *distances)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~far)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "char_distance", "word_distance"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of ``documents``."""
    return judge_documents(spark.read.parquet(table_path(folder, "documents")))
