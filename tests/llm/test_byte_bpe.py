"""Byte-level BPE against the tokenizer library; the texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm.byte_bpe import ByteBpe, decoded, encoded


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(file)


def _ids(library, text: str) -> bytes:
    return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_random_texts_have_the_librarys_ids(file, library):
    r = random.Random(1)
    parts = [*"ab  \n\t'st re ve12٣²é中文ไท\u0085 \U0010ffff՘﻿\0", "<|endoftext|>", "'ll", "   ", "aaaa", "日本", "the"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 40))) for _ in range(20_000)]
    bpe = ByteBpe(open(file, encoding="utf-8").read())
    found = list(bpe.encode(texts))
    assert found == [_ids(library, t) for t in texts]
    assert [bpe.decode(i) for i in found] == texts


def test_very_long_texts_and_words(file, library):
    r = random.Random(2)
    texts = ["a" * 1_200_000, "word  \n" * 300_000, "".join(r.choices("abcdefgh", k=20_000)), "x <|endoftext|>" * 90_000]
    found = list(ByteBpe(open(file, encoding="utf-8").read()).encode(texts))
    assert found == [_ids(library, t) for t in texts]


def test_columns_hold_ids_and_their_text(spark, file, library):
    texts = ["It's 12 o'clock.", "", None, "same", "same", "Größe\r\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")
    pairs = table.select("doc_id", encoded(F.col("text"), file).alias("i")).withColumn("back", decoded(F.col("i"), file))
    rows = sorted(pairs.collect())
    assert [bytes(r.i) for r in rows] == [_ids(library, t or "") for t in texts]
    assert [r.back for r in rows] == [t or "" for t in texts]
    assert pairs.limit(0).count() == 0
    unknown = spark.createDataFrame([(None,), (bytes([162, 0, 0, 0]),)], "i binary")  # a lone byte of a longer character
    assert [r.back for r in unknown.select(decoded(F.col("i"), file).alias("back")).collect()] == ["", "�"]
