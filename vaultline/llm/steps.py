"""Shared steps of the corpus operators: written intermediates, buffers and fitting samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.config import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    It cuts the lineage: later steps read files that outlive any executor, and an
    expensive step that several others use runs once.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array as one uint8 array, and the offsets of its rows in it.

    No copy is made. A null row has no bytes.
    """
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if ends is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def windows(start: int, end: int, size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``size`` that cover ``start`` to ``end``, each ``overlap`` into the next."""
    at = start
    while at < end:
        yield at, min(at + size, end)
        if at + size >= end:
            return
        at += size - overlap


def remainder(id_column: str, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``: a split that ids alone decide."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % modulus


def excerpt(text: str, size: int) -> Column:
    """A text of at most about ``size`` characters for fitting: four pieces spread over all of it."""
    part = size // 4
    step = (F.length(text) - part) / 3
    pieces = [F.substring(F.col(text), (step * i + 1).cast("int"), F.lit(part)) for i in range(4)]
    return F.when(F.length(text) <= size, F.col(text)).otherwise(F.concat(*pieces))


def fitting_rows(
    labelled: DataFrame, id_column: str, text_column: str, label_column: str, rows: int, chars: int
) -> tuple[list[str], np.ndarray]:
    """Texts and labels to fit on: about ``rows`` rows, each cut to an excerpt of ``chars``.

    Rows are chosen by a hash of their id, so the choice is the same in every run and
    needs no sort. Both bounds hold only for fitting; predictions read whole texts.
    """
    total = labelled.select(label_column).count()
    pick = F.pmod(F.xxhash64(F.col(id_column), F.lit(17)), F.lit(1 << 30))
    some = labelled.filter(pick < int((1 << 30) * min(1.0, rows / max(total, 1))))
    table = (
        some.select(F.col(id_column).alias("id"), excerpt(text_column, chars).alias("text"), F.col(label_column).alias("label"))
        .filter("text is not null and label is not null")
        .toArrow()
        .sort_by("id")
    )
    return table["text"].to_pylist(), np.array(table["label"].to_pylist())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps that are halved until they help.

    ``ridge`` keeps the weights finite where the labels can be told apart perfectly.
    """
    w = np.zeros(x.shape[1])

    def loss(v: np.ndarray) -> float:
        z = x @ v
        return float(np.sum(np.logaddexp(0, z) - y * z) + ridge / 2 * v @ v)

    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        now, step = loss(w), 1.0
        while loss(w - step * move) > now and step > 1e-4:
            step /= 2
        w = w - step * move
        if np.abs(step * move).max() < 1e-6:
            break
    return w
