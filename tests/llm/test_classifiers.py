"""Toxicity, language and quality: held-out accuracy on given tables and odd rows."""

from __future__ import annotations

import random

from cleanledger.llm.language_id import document_languages, predict_language, train_languages
from cleanledger.llm.quality import document_quality, judge_documents
from cleanledger.llm.text import in_training_fold
from cleanledger.llm.toxicity import THRESHOLD, count_pairs, document_toxicity, score_toxicity, train_toxicity
from tests.conftest import sf_dir


def test_toxicity_on_held_out_documents(spark):
    got = document_toxicity(spark, sf_dir("sf0.1")).where("held_out").toPandas()
    labels = spark.read.parquet(sf_dir("sf0.1") + "/labels.parquet").toPandas()
    both = got.merge(labels, on="doc_id")
    assert both["score"].between(0, 1).all()
    assert both["predicted"][both["toxic"] == 1].mean() > 0.6
    assert both["predicted"][both["toxic"] == 0].mean() < 0.01


def test_toxicity_of_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(40)] + [(None, 1, 1), (41, None, 1)],
                                   "doc_id long, toxic int, toxicity string")
    scored = score_toxicity(docs, train_toxicity(docs, labels), "size")
    assert scored.columns == docs.columns
    assert scored.where("size between 0 and 1").count() == docs.count()
    nothing = train_toxicity(no_docs, labels.limit(0))
    assert score_toxicity(docs, nothing).where("toxicity < 0.5").count() == docs.count()


def test_rare_toxic_documents_are_flagged(spark):
    """One document in 500 is marked toxic, by words made up here."""
    rng = random.Random(17)
    words = [f"{a}{b}word" for a in "bcdfghjklm" for b in "aeiou"]
    rows = [(i, " ".join(rng.choices(words, k=40) + (["grubbel", "snorfit", "dwazzle"] * 4 if i % 500 == 0 else [])), int(i % 500 == 0))
            for i in range(12000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = score_toxicity(table, model).where(~in_training_fold(table["doc_id"])).toPandas()
    flagged = scored["toxicity"] >= THRESHOLD
    assert scored["toxic"].sum() >= 4
    assert (flagged == (scored["toxic"] == 1)).all()


def test_toxic_expressions_of_harmless_words_are_flagged(spark):
    """All texts have the same words; in those marked toxic, two of them follow each other. The texts are made up here."""
    rng = random.Random(5)
    words, rows = [f"{a}{b}word" for a in "bcdfghjklm" for b in "aeiou"], []
    for i in range(1200):
        text = rng.choices(words, k=12)
        text[3:3] = ["green", "ladder"] if i % 4 == 0 else ["ladder", rng.choice(words), "green"]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(table, train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    held = scored.where(~in_training_fold(scored["doc_id"])).toPandas()
    flagged = held["toxicity"] >= THRESHOLD
    assert flagged[held["toxic"] == 1].mean() > 0.95
    assert flagged[held["toxic"] == 0].mean() < 0.05


def test_a_document_counts_a_pair_of_words_once(spark):
    texts = spark.createDataFrame([("one two " * 50, 1), ("one two", 0), ("one two", 0)], "text string, toxic int")
    assert {tuple(r) for r in count_pairs(texts).collect()} == {("", "one", 1, 2), ("one", "two", 1, 2), ("two", "one", 1, 0)}


def test_toxicity_counts_all_labelled_documents(spark):
    rows = [(i, f"{i:04d} word", i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    trained = table.where(in_training_fold(table["doc_id"])).count()
    model = train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), most=20)
    assert len(model.stems) > trained - 60


def test_language_on_held_out_documents(spark):
    got = document_languages(spark, sf_dir("sf0.1")).where("held_out").toPandas()
    both = got.merge(spark.read.parquet(sf_dir("sf0.1") + "/documents.parquet").toPandas(), on="doc_id")
    assert (both["lang"] == both["lang_pred"]).mean() > 0.99
    assert both["score"].between(0, 1).all()


def test_language_of_odd_rows(spark, docs, no_docs):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "12 _ 34"), (4, "a")], "doc_id long, text string")

    def found(model):
        return {r[0]: r[1] for r in texts.select("doc_id", predict_language(texts["text"], model).lang).collect()}

    got = found(train_languages(docs))
    assert [got[i] for i in (1, 2, 3)] == ["und"] * 3 and got[4] in ("en", "fr")
    assert set(found(train_languages(no_docs)).values()) == {"und"}


def plain_counts(text):
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.encode().split()]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    many = {r for r in set(runs) if runs.count(r) > 1} if len(runs) < 2000 else set()
    covered = {j for i, r in enumerate(runs) if r in many for j in range(i, i + 5)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_brute_force(docs, no_docs):
    texts = {(r.doc_id, plain_counts(r.text)) for r in docs.collect()}
    got = judge_documents(docs).collect()
    assert {(r.doc_id, tuple(r[1:6])) for r in got} == texts
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert judge_documents(no_docs).count() == 0


def test_quality_keeps_good_documents_and_drops_junk(spark):
    got = document_quality(spark, sf_dir("sf0.1")).toPandas()
    both = got.merge(spark.read.parquet(sf_dir("sf0.1") + "/labels.parquet").toPandas(), on="doc_id")
    judged = both[~both["base_failed"]]
    assert judged["kept"][judged["quality"] == 1].mean() > 0.99
    assert judged["kept"][judged["quality"] == 0].mean() < 0.1
