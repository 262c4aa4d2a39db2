"""From raw documents to training sequences: toxicity, passages, near-duplicates, mix, packing.

Each stage is a function ``(spark, docs, tables_dir)`` that returns a DataFrame. Its result
is written as Parquet and read again as the next stage's documents. All but the last return
the columns that the documents came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.jobs import TOKENIZER, toxicity_model
from vaultline.llm.line_dedup import without_repeats
from vaultline.llm.mixing import mixed_documents
from vaultline.llm.near_dedup import near_duplicates
from vaultline.llm.packing import pack_documents
from vaultline.llm.steps import stored
from vaultline.llm.toxicity import toxicity_of


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars``, where the documents have it, brought up to date with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half; null and empty texts stay."""
    return docs.filter(toxicity_of(F.col("text"), toxicity_model(spark, tables_dir)) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occurred before; those made of nothing else go."""
    cleaned = without_repeats(docs).filter(~F.col("emptied"))
    return _recounted(cleaned.select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of a mix in which each source has its target share of the words."""
    return _recounted(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written out before the next."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
