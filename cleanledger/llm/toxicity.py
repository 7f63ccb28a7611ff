"""Scores texts for toxicity with two Kneser-Ney language models.

One model is counted on toxic documents and one on ordinary documents, over word
stems (the first letters of each word), so that inflected forms share counts.
Each discounts its bigrams and backs off to the class's continuation counts (in
how many contexts a stem occurs), and those to continuation counts shared by
both classes, which smooth expressions that are rare in one of them. A document counts
a pair of successive stems once, so a text that repeats itself teaches no more than others.
Every pair counts from its first document on: the more documents have it, the more its own
probabilities count against those of its second stem.

A text's evidence is the log-likelihood ratio of the two models per word, where a
word counts only by how far its ratio exceeds a margin: smaller differences say
which language or topic a text has rather than whether it is toxic. A logistic
curve, fitted on labelled documents that were not counted, turns it into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .staging import staged
from .text import in_training_fold, is_held_out, text_chunks, words_of

# The score is calibrated on a fifth of the labelled documents, about this many at most;
# all others are counted.
CALIBRATION_DOCUMENTS = 4_000
THRESHOLD = 0.7
STEM_LETTERS = 4
DISCOUNT = 0.75
MARGIN = 1.5
# A pair found in this many documents counts half by itself, half by its second stem.
PAIR_TRUST = 20
PUNCTUATION = ".,;:!?\"'()[]"
# Words whose stem a worker remembers.
KNOWN_WORDS = 400_000


def stem(word: bytes) -> str:
    return word.decode("utf-8").lower().strip(PUNCTUATION)[:STEM_LETTERS]


@dataclass
class ToxicityModel:
    """``ratio``: log ratio of each stem's class probabilities, without regard to what
    precedes it; ``pair_ratio``: the same for the bigrams ``pairs`` (first, second) whose evidence
    differs from that of their second stem."""

    stems: dict[str, int]
    ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    known: dict[bytes, int] = field(default_factory=dict, repr=False)

    def numbers(self, text: str | None) -> np.ndarray:
        """The stem number of every word; 0 for stems never counted."""
        known, out = self.known, []
        for w in words_of(text):
            n = known.get(w)
            if n is None:
                n = self.stems.get(stem(w), 0)
                if len(known) < KNOWN_WORDS:
                    known[w] = n
            out.append(n)
        return np.array(out, np.int64)

    def evidence(self, text: str | None) -> float:
        n = self.numbers(text)
        if not len(n):
            return 0.0
        ratio = self.ratio[n]
        if len(n) > 1 and len(self.pairs):
            codes = n[:-1] * len(self.ratio) + n[1:]
            at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            ratio[1:] = np.where(self.pairs[at] == codes, self.pair_ratio[at], ratio[1:])
        return float(np.maximum(ratio - MARGIN, 0).mean())

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -500, 500)))


def count_pairs(texts: DataFrame) -> DataFrame:
    """(first, second, toxic, ordinary): how many ``texts`` (text, toxic) of either class have each
    pair of successive stems. The first word follows an empty stem."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, toxic = b.column("text").to_pylist(), b.column("toxic").to_pylist()
            for i, j in text_chunks(texts):
                counts: tuple[Counter, Counter] = (Counter(), Counter())
                for t, label in zip(texts[i:j], toxic[i:j]):
                    stems = [stem(w) for w in words_of(t)]
                    counts[label].update(set(zip(["", *stems], stems)))
                rows = [(*p, counts[1][p], counts[0][p]) for p in counts[0].keys() | counts[1].keys()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                                     names=["first", "second", "toxic", "ordinary"])

    return (texts.mapInArrow(run, "first string, second string, toxic long, ordinary long")
            .groupBy("first", "second").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def kneser_ney(pairs: DataFrame, discount: float = DISCOUNT, trust: float = PAIR_TRUST) -> ToxicityModel:
    """The two class models of ``pairs`` as counted by ``count_pairs``, as log ratios.

    Tasks work out the ratio of every pair; only pairs that change a text's evidence leave them.
    """
    def kinds(name: str) -> Column:
        return F.count(F.when(F.col(name) > 0, 1))

    after = pairs.groupBy("second").agg(kinds("toxic").alias("toxic"), kinds("ordinary").alias("ordinary"),
                                        F.count(F.lit(1)).alias("shared")).orderBy("second").toPandas()
    stems = {s: i + 1 for i, s in enumerate(after["second"])}
    size = len(stems) + 1
    shared = np.concatenate([[1.0], after["shared"].to_numpy() + 1.0])
    shared /= shared.sum()
    before = pairs.groupBy("first").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
                                        kinds("toxic").alias("toxic_kinds"), kinds("ordinary").alias("ordinary_kinds")).toPandas()
    first = np.array([stems.get(s, 0) for s in before["first"]], np.int64)
    models = {}
    for name in ("toxic", "ordinary"):
        n = np.concatenate([[0.0], after[name].to_numpy()])
        total = max(n.sum(), 1.0)
        lower = np.maximum(n - discount, 0) / total + max(discount * (n > 0).sum(), 1.0) / total * shared
        followed, weight = np.ones(size), np.ones(size)
        followed[first] = np.maximum(before[name], 1.0)
        weight[first] = np.where(before[name] > 0, discount * before[f"{name}_kinds"] / followed[first], 1.0)
        models[name] = lower, followed, weight
    ratio = np.log(models["toxic"][0]) - np.log(models["ordinary"][0])
    ratio[0] = 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            i, j = (np.array([stems.get(s, 0) for s in b.column(c).to_pylist()], np.int64) for c in ("first", "second"))
            seen, own = np.zeros(len(i)), []
            for name, (lower, followed, weight) in models.items():
                n = b.column(name).to_numpy()
                seen += n
                own.append(np.log(np.maximum(n - discount, 0) / followed[i] + weight[i] * lower[j]))
            mixed = ratio[j] + (own[0] - own[1] - ratio[j]) * seen / (seen + trust)
            changed = np.maximum(mixed, MARGIN) != np.maximum(ratio[j], MARGIN)
            yield pa.RecordBatch.from_arrays([pa.array((i * size + j)[changed]), pa.array(mixed[changed])], names=["pair", "ratio"])

    two = pairs.mapInArrow(run, "pair long, ratio double").toPandas().sort_values("pair")
    return ToxicityModel(stems, ratio, two["pair"].to_numpy(np.int64), two["ratio"].to_numpy(float))


def calibrate(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
    """Logistic regression of the label on the evidence, by Newton steps with a small ridge, each
    document standing for ``weight`` others; without documents of both classes every score is
    their common label's."""
    if len(set(toxic.tolist())) < 2:
        model.slope, model.offset = 0.0, 5.0 if toxic.any() else -5.0
        return
    spread, weight = evidence.std() or 1.0, weight / weight.mean()
    x, beta = np.column_stack([evidence / spread, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (weight * (toxic - p)) - 0.01 * beta)
        beta += step / max(1.0, np.abs(step).max() / 2)
    model.slope, model.offset = max(0.0, float(beta[0] / spread)), float(beta[1])


def evidence_column(model: ToxicityModel, text: Column) -> Column:
    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(t) for t in texts], dtype=float)
    return run(text)


def calibration_share(n: int, most: int) -> float:
    """Share of a class's ``n`` documents that calibrates the score: a fifth, about half of ``most``
    documents at most, and more of a rare class, so that its few documents serve both uses."""
    return min(0.2, most / 2 / max(1, n)) if n >= 100 else 0.5 if n < 40 else 20 / n


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = CALIBRATION_DOCUMENTS) -> ToxicityModel:
    """Fit on the documents (doc_id, text) of the training fold that ``labels`` (doc_id, toxic)
    marks 0 or 1. Some of each class, about ``most`` in all, calibrate the score, weighted back to
    the share of their class, and all others are counted."""
    labelled = labels.where(in_training_fold(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(
        F.col("doc_id").alias("of_id"), F.col("toxic").cast("int").alias("toxic"))
    sizes = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    share = {c: calibration_share(n, most) for c, n in sizes.items()}
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), F.col("of_id")), F.lit(1_000_000)) / 1_000_000
    counted = draw < 1 - F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    known = docs.select("doc_id", "text").where(in_training_fold(F.col("doc_id")))
    # Labels grow with the documents, so their join never relies on one side being small.
    texts = known.join(labelled.where(counted).hint("merge"), F.col("doc_id") == F.col("of_id")).select("text", "toxic")
    model = kneser_ney(staged(count_pairs(texts), "stem-pairs"))
    rest = (known.join(F.broadcast(labelled.where(~counted)), F.col("doc_id") == F.col("of_id"))
            .select(evidence_column(model, F.col("text")).alias("e"), "toxic").toPandas())
    toxic = rest["toxic"].to_numpy()
    calibrate(model, rest["e"].to_numpy(), toxic, np.array([1 / share[c] for c in toxic.tolist()]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for its ``text``, in one pass without a shuffle.

    A text without words (NULL, empty or blank) has no evidence and gets the score of a
    text without any toxic word. A column that already has the name is replaced.
    """
    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([model.evidence(t) for t in texts], float)))
    return docs.withColumn(column, run("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document of ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = train_toxicity(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = score_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
