"""Prepares a document table for training: toxic documents go, repeated lines go,
one document of each near-duplicate group stays, sources are mixed to their target
weights, and what is left is packed into sequences.

``run`` applies the stages to ``documents``; each result is written as Parquet and
read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanledger.llm.line_dedup import remove_repeated_lines
from cleanledger.llm.packing import pack_documents, read_tokenizer
from cleanledger.llm.simhash_dedup import keep_one_per_group
from cleanledger.llm.source_mix import mix_sources
from cleanledger.llm.staging import staged
from cleanledger.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from cleanledger.sources.tables import table_path


def aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns a stage works on, and all of ``docs`` in one column out of its way, so that
    columns a stage adds never replace given ones."""
    return docs.select(*used, F.struct("*").alias("given"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score, learnt from ``labels``, is below the threshold. NULL and empty
    texts have no toxic word and stay; repeated rows stay or go together."""
    model = train_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_toxicity(aside(docs, "text"), model, "score").where(F.col("score") < THRESHOLD).select("given.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each line group kept once; n_chars follows the new text. NULL texts stay NULL,
    and a text of nothing but repeated lines is left empty."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return remove_repeated_lines(aside(docs, "doc_id", "text")).select(
        *[new.get(c, F.col("given")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Texts without words are one group."""
    return keep_one_per_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's target asks for: not at all to three times. Texts without
    words add nothing to a target and go; documents without a source are a source of their own."""
    mixed = mix_sources(aside(docs, "doc_id", "text", "source")).where("copies > 0")
    return mixed.select("given", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("given.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 2048 tokens. NULL texts count as empty."""
    return pack_documents(docs, read_tokenizer()).drop("ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` after all stages. An empty table gives an empty result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
