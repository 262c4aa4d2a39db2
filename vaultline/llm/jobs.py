"""The corpus operators applied to stored tables: one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.byte_bpe import decoded, encoded
from vaultline.llm.exact_dedup import exact_duplicates
from vaultline.llm.language import fit_language_model, language_of
from vaultline.llm.line_dedup import without_repeats
from vaultline.llm.mixing import mix_plan
from vaultline.llm.near_dedup import near_duplicates
from vaultline.llm.neighbours import nearest_neighbours
from vaultline.llm.packing import pack_documents
from vaultline.llm.quality import fit_quality_model, quality_of
from vaultline.llm.steps import remainder
from vaultline.llm.toxicity import ToxicityModel, fit_toxicity_model, toxicity_of
from vaultline.llm.url_rules import ALLOW, BLOCK, judge_urls

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Which parts of the crawled sites may be used: host, start of the path, verdict.
SITE_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _labelled(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Texts with one of their labels: ``doc_id, text`` and ``label``."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", label).filter(F.col(label).isNotNull())
    return _table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the tagged ones.

    ``held_out`` marks the quarter that the model never saw, for measuring accuracy.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    model = fit_language_model(documents.filter(~held_out & F.col("lang").isNotNull()))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.confident").alias("confident"),
    )


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model learned from four fifths of the labelled documents."""
    return fit_toxicity_model(_labelled(spark, tables_dir, "toxic").filter(remainder("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; ``held_out`` marks those kept from learning."""
    held_out = remainder("doc_id", 5) == 0
    model = toxicity_model(spark, tables_dir)
    scored = _table(spark, tables_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    held_out = remainder("doc_id", 4) == 2
    model = fit_quality_model(_labelled(spark, tables_dir, "quality").filter(~held_out))
    scored = _table(spark, tables_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that occurred before."""
    return without_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all words takes of each document."""
    return mix_plan(_table(spark, tables_dir, "documents"))[0].withColumnRenamed("id", "doc_id")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which URLs of the crawled pages the site rules allow or block."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-level ids, and of the text they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    texts = _table(spark, tables_dir, "documents").select("doc_id", encoded(F.col("text"), file).alias("ids"))
    found = texts.withColumn("decoded", decoded(F.col("ids"), file))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
