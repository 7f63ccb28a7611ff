"""The corpus pipeline on small tables: what each stage keeps, and that given columns stay.
All texts are made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Columns whose names the stages use for results of their own.
CLASHING = ["size", "copies", "copy", "toxicity", "score", "removed_lines", "taken", "target", "source_size", "given", "row_id"]


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    given = docs.select("doc_id", "text", "lang", "source", F.length("text").cast("int").alias("n_chars"))
    for c in CLASHING:
        given = given.withColumn(c, F.concat(F.lit(f"{c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))))
    given.write.parquet(f"{path}/documents.parquet")
    docs.where("doc_id < 50").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_given_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names, name
        for c in CLASHING:
            want = F.concat(F.lit(f"{c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none")))
            assert out.where(F.col(c) != want).count() == 0, (name, c)
        assert 0 < out.count(), name
        assert out.where(F.length("text") != F.col("n_chars")).count() == 0, name
        docs = out


def test_every_document_left_is_packed(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("piece = 0").count() == docs.count()


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
