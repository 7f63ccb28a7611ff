"""Language identification in two steps: the language family first, then the
language within it.

Texts are described by hashed counts of three-byte runs of their lower-case
UTF-8, as square roots on the unit sphere. At either step every two classes have
a linear support vector machine of their own and the class that wins most of its
duels is chosen, so machines for closely related languages only learn what
separates those.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .text import in_training_fold, is_held_out

BUCKETS = 2048
# The machines are fitted on about this many documents over all languages at most.
TRAINING_DOCUMENTS = 6000
UNDETERMINED = "und"

# Families of common languages by ISO 639-1 code; a language not listed is in "other".
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg mi ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def profile(text: str | None) -> np.ndarray:
    """Unit vector of the square roots of hashed three-byte counts; zero for short texts."""
    raw = np.frombuffer((text or "").lower().encode("utf-8"), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(BUCKETS, np.float32)
    runs = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761) >> np.uint32(21)
    return np.sqrt(np.bincount(runs, minlength=BUCKETS) / len(runs)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 100.0, rounds: int = 200) -> np.ndarray:
    """Weights (the last is the offset) of a linear SVM with squared hinge loss for labels
    -1 and 1, both weighted alike, by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    step = 1 / (1 + 4 * penalty)
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (ahead - 2 * penalty * (x.T @ (share * y * slack)))
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


@dataclass
class Duels:
    """One linear SVM for every two of ``classes``."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS + 1), np.float32))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Duels:
        classes = sorted(set(y.tolist()))
        found = []
        for a, b in combinations(classes, 2):
            both = (y == a) | (y == b)
            found.append(linear_svm(x[both], np.where(y[both] == a, 1, -1).astype(np.float32)))
        return cls(classes, np.array(found)) if found else cls(classes)

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the number of the winning class and how clearly it won (0 to 1)."""
        if len(self.classes) < 2:
            return np.zeros(len(x), int), np.ones(len(x))
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        wins = np.zeros((len(x), len(self.classes)))
        closest = np.full((len(x), len(self.classes)), np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            m = margins[:, k]
            wins[:, a] += m >= 0
            wins[:, b] += m < 0
            closest[:, a] = np.minimum(closest[:, a], m)
            closest[:, b] = np.minimum(closest[:, b], -m)
        best = np.argmax(wins + 0.5 * np.tanh(closest) / len(self.classes), axis=1)
        return best, 1 / (1 + np.exp(-3 * closest[np.arange(len(x)), best]))


@dataclass
class LanguageModel:
    families: Duels
    languages: dict[str, Duels]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if has_letter(t)]
        if not known or not self.families.classes:
            return names, scores
        x = np.stack([profile(texts[i]) for i in known])
        family, sure = self.families.decide(x)
        for f, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == f)
            if len(rows):
                lang, clear = self.languages[name].decide(x[rows])
                for r, k, s in zip(rows, lang, clear * sure[rows]):
                    names[known[r]], scores[known[r]] = self.languages[name].classes[k], s
        return names, scores


def profile_column(text: Column) -> Column:
    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([profile(t).tobytes() for t in texts], dtype=object)
    return run(text)


def train_languages(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on the documents (doc_id, text, lang) of the training fold that have a language
    and a text. Beyond ``most`` documents, a seeded share of each language is used, about
    as many of each. Rows that share an id count as one document."""
    known = docs.where(in_training_fold(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r[0]: r[1] for r in known.groupBy("lang").agg(F.countDistinct("doc_id")).collect()}
    if not counts:
        return LanguageModel(Duels([]), {})
    each = max(20, most // len(counts))
    shares = docs.sparkSession.createDataFrame([(k, min(1.0, each / n)) for k, n in counts.items()],
                                               "of_lang string, share double")
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col("doc_id")), F.lit(1_000_000)) / 1_000_000
    sample = (known.join(F.broadcast(shares), F.col("lang") == F.col("of_lang")).where(draw < F.col("share"))
              .dropDuplicates(["doc_id", "lang"]).select("lang", profile_column(F.col("text")).alias("profile")).toPandas())
    x = np.stack([np.frombuffer(p, np.float32) for p in sample["profile"]])
    lang = sample["lang"].to_numpy(str)
    family = np.array([FAMILY_OF.get(v, "other") for v in lang])
    return LanguageModel(Duels.fit(x, family), {f: Duels.fit(x[family == f], lang[family == f]) for f in set(family)})


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) for whole texts. A NULL text or one without a letter is "und"
    with score 0."""
    @F.pandas_udf("lang string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for i in range(0, len(texts), 1000):
            n, s = model.predict(texts.iloc[i:i + 1000].tolist())
            names += n
            scores.append(s)
        return pd.DataFrame({"lang": names, "score": np.concatenate(scores) if scores else np.zeros(0)})
    return run(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = docs.select("doc_id", predict_language(F.col("text"), train_languages(docs)).alias("p"))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("p.lang").alias("lang_pred"),
                        "p.score")
