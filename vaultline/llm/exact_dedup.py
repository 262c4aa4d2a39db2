"""Exact duplicates, found by polynomial fingerprints that can be computed in parts.

The fingerprint of a text is its bytes read as the digits of a number, modulo two primes.
The fingerprint of two parts in a row follows from those of the parts: shift the first by
the length of the second, and add. So chunks are hashed on their own, those of very long
texts by different tasks, and combined by a sum.

Texts with equal fingerprints are then compared chunk by chunk, so that a chance collision
never drops a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.steps import stored, utf8

PRIMES = (2147483647, 2147483629)
BASES = (1000003, 915488749)
CHUNK = 1 << 16
SPACES = r"[\x20\x09-\x0D]+"

_POWERS = []
for _prime, _base in zip(PRIMES, BASES, strict=True):
    _row = np.ones(CHUNK, np.uint64)
    for _i in range(1, CHUNK):
        _row[_i] = int(_row[_i - 1]) * _base % _prime
    _POWERS.append(_row[::-1].copy())


def normalised(text: bytes) -> bytes:
    """The text with every run of ASCII white space replaced by one space."""
    if not text:
        return text
    inner = b" ".join(text.split())
    if not inner:
        return b" "
    return (b" " if text[:1].isspace() else b"") + inner + (b" " if text[-1:].isspace() else b"")


def combine(first: tuple[int, int], second: tuple[int, int], length: int) -> tuple[int, int]:
    """Fingerprint of two parts in a row, the second of which is ``length`` bytes long."""
    a, b = ((f * pow(base, length, p) + s) % p for f, s, base, p in zip(first, second, BASES, PRIMES, strict=True))
    return a, b


def fingerprint(text: bytes) -> tuple[int, int]:
    """The two remainders of a text, combined from those of its chunks.

    Bytes count from 1, so that leading zero bytes matter.
    """
    total = (0, 0)
    for at in range(0, len(text), CHUNK):
        digits = np.frombuffer(text, np.uint8, min(CHUNK, len(text) - at), at).astype(np.uint64) + np.uint64(1)
        part = tuple(int(digits @ powers[CHUNK - len(digits) :]) % p for powers, p in zip(_POWERS, PRIMES, strict=True))
        total = combine(total, part, len(digits)) if at else part
    return total


def _rows(texts: pa.Array) -> Iterator[bytes]:
    data, offsets = utf8(texts)
    view = memoryview(data)
    for i in range(len(texts)):
        yield bytes(view[offsets[i] : offsets[i + 1]])


def _whole(texts: pa.Array) -> pa.Array:
    """Fingerprint, length and SHA-256 of whole texts."""
    out = []
    for raw in _rows(texts):
        text = normalised(raw)
        a, b = fingerprint(text)
        out.append({"a": a, "b": b, "size": len(text), "sha256": hashlib.sha256(text).hexdigest()})
    return pa.array(out, pa.struct([("a", pa.int64()), ("b", pa.int64()), ("size", pa.int64()), ("sha256", pa.string())]))


def _part(parts: pa.Array, following: pa.Array) -> pa.Array:
    """Fingerprint of one part of a text, shifted by the number of bytes that follow it."""
    out = []
    for text, after in zip(_rows(parts), following.to_pylist(), strict=True):
        a, b = combine(fingerprint(text), (0, 0), after)
        out.append({"a": a, "b": b})
    return pa.array(out, pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def _same(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts are equal after normalising, compared chunk by chunk."""
    out = []
    for a, b in zip(_rows(left), _rows(right), strict=True):
        a, b = memoryview(normalised(a)), memoryview(normalised(b))
        out.append(len(a) == len(b) and all(a[i : i + CHUNK] == b[i : i + CHUNK] for i in range(0, len(a), CHUNK)))
    return pa.array(out, pa.bool_())


def _in_parts(long_texts: DataFrame, part_bytes: int) -> DataFrame:
    """``id, a, b, size, sha256`` of very long texts, their parts hashed by different tasks."""
    clean = long_texts.select("id", F.encode(F.regexp_replace("text", SPACES, " "), "UTF-8").alias("bytes"))
    starts = F.sequence(F.lit(0), F.length("bytes") - 1, F.lit(part_bytes))
    whole = clean.select("id", F.length("bytes").cast("long").alias("size"), F.sha2("bytes", 256).alias("sha256"))
    parts = (
        clean.select("id", "bytes", F.length("bytes").alias("size"), F.explode(starts).alias("start"))
        .select(
            "id",
            "start",
            F.substring(F.col("bytes"), F.col("start") + 1, F.lit(part_bytes)).alias("part"),
            F.greatest(F.col("size") - F.col("start") - part_bytes, F.lit(0)).cast("long").alias("after"),
        )
        .repartition("id", "start")
        .select("id", F.arrow_udf(_part, "struct<a: long, b: long>")("part", "after").alias("f"))
        .groupBy("id")
        .agg((F.sum("f.a") % PRIMES[0]).alias("a"), (F.sum("f.b") % PRIMES[1]).alias("b"))
    )
    return parts.join(whole, "id").select("id", "a", "b", "size", "sha256")


def exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_bytes: int = 1 << 24
) -> DataFrame:
    """``<id>, keep_id, group_size, kept, text_sha256``, one row per document.

    Two texts are equal when they are identical after each run of ASCII white space is
    replaced by one space; a null text counts as empty, and empty texts are equal to each
    other. ``keep_id`` is the smallest id among equal texts. Texts of over ``part_bytes``
    bytes are hashed in parts. Ids must be unique; other columns play no part.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = F.octet_length("text")
    short = texts.filter(size <= part_bytes).select("id", F.arrow_udf(_whole, "struct<a: long, b: long, size: long, sha256: string>")("text").alias("f")).select("id", "f.*")
    prints = stored(short.unionByName(_in_parts(texts.filter(size > part_bytes), part_bytes)), "fingerprints")

    # Copies of one text may be a large part of all rows: each task sends one row per group.
    alike = ["a", "b", "size"]
    groups = prints.groupBy(*alike).agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    groups = stored(groups, "fingerprint-groups")  # the join then shuffles both sides and can split a common key
    repeated = prints.join(groups, alike).select("id", "first", "sha256")
    compared = stored(repeated.join(texts, "id"), "repeated-texts")
    firsts = compared.filter("id = first").select("first", F.col("text").alias("first_text"))
    differs = F.when(~F.arrow_udf(_same, "boolean")("text", "first_text"), F.col("sha256"))
    # A text that only shares the fingerprint of the first one forms a group by its digest.
    classes = stored(compared.join(firsts, "first").select("id", "first", differs.alias("other")), "compared")
    kept = classes.groupBy("first", "other").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    kept = stored(kept, "kept-texts")
    members = classes.join(kept, (classes["first"] == kept["first"]) & classes["other"].eqNullSafe(kept["other"])).select(
        "id", "keep_id", "group_size"
    )
    keep = F.coalesce("keep_id", "id")
    return prints.join(members, "id", "left").select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def normalised_text(text: Column) -> Column:
    """The column form of :func:`normalised`, with null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")
