"""Small document tables for the training-data tests. All texts are made up here."""

from __future__ import annotations

import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, row_id string, size string"


def made_up_text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    marks = [" ", " ", " ", "  ", "\n", "\t", ". "]
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice(marks)}" for _ in range(words))


def made_up_rows() -> list[tuple]:
    """Passages shared by documents, copies, near copies, repeated rows, NULLs in every column,
    empty and blank texts, one very long text and columns whose names clash with the library's."""
    rng = random.Random(5)
    shared = [made_up_text(rng, 60) for _ in range(3)]
    rows = []
    for i in range(60):
        text = made_up_text(rng, rng.randrange(1, 120))
        if i % 4 == 0:
            text += shared[i % 3] + made_up_text(rng, 20)
        rows.append((i, text, "en" if i % 2 else "fr", f"s{i % 4}", "x", None))
    rows += [(100 + i, rows[8][1], "en", "s0", None, "y") for i in range(5)]
    rows += [(200 + i, rows[12][1].replace("w1", "v1", 1), None, None, None, None) for i in range(3)]
    rows += [rows[4], rows[4], (None, rows[4][1], "en", "s1", None, None), (300, None, None, None, None, None),
             (None, None, None, None, None, None), (301, "", "en", "s2", None, None), (302, " \n\t ", "en", "s2", None, None),
             (303, "  ", "fr", "s3", None, None), (304, made_up_text(rng, 20000, 5000), "fr", "s3", None, None),
             (305, "echo " * 90, "en", "s1", None, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOC_SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
