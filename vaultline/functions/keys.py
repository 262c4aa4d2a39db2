"""Deterministic surrogate keys for hubs and links.

A key is the first 64 bits of the MD5 digest of the business key's text, read as an
unsigned number with the top bit cleared, so it fits a signed BIGINT and is never
negative. Several inputs are joined with ``|`` before hashing, in the given order, so
``hash_key(a, b) != hash_key(b, a)``. Any NULL input gives a NULL key, because
``concat`` propagates NULL (``concat_ws`` and ``xxhash64`` would silently skip it).

Everything stays a built-in expression, so key derivation runs inside whole-stage
codegen and gives the same value in every run, engine and cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mask that clears the sign bit of a 64-bit value.
SIGN_MASK = 0x7FFFFFFFFFFFFFFF
# Separator between the parts of a composite key.
KEY_SEPARATOR = "|"


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(*parts: str | Column) -> Column:
    """Text that is hashed: the parts as decimal text, joined by ``|``; NULL if any is NULL."""
    cols = [_as_column(p).cast("string") for p in parts]
    text = cols[0]
    for c in cols[1:]:
        text = F.concat(text, F.lit(KEY_SEPARATOR), c)
    return text


def hash_key(*parts: str | Column) -> Column:
    """Non-negative 64-bit key of one business key, or of several in order."""
    if not parts:
        raise ValueError("hash_key needs at least one column")
    digest_prefix = F.substring(F.md5(key_text(*parts)), 1, 16)
    # conv to base -10 reads the 16 hex digits as a signed 64-bit two's complement value.
    return F.conv(digest_prefix, 16, -10).cast("bigint").bitwiseAND(F.lit(SIGN_MASK))


def hash_key_sql(expr: str) -> str:
    """The same key as a DuckDB SQL expression over ``expr`` (used by the SQL cross-checks)."""
    return (
        f"CAST(('0x' || substr(md5(CAST(({expr}) AS VARCHAR)), 1, 16))::UBIGINT "
        f"& 9223372036854775807::UBIGINT AS BIGINT)"
    )


def pair_key_sql(left: str, right: str) -> str:
    """DuckDB form of ``hash_key`` over two key columns, left first."""
    return hash_key_sql(f"CAST(({left}) AS VARCHAR) || '|' || CAST(({right}) AS VARCHAR)")
