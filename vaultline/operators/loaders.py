"""Rows of any hub, link or satellite, made from a source by the table's definition.

A definition names the hubs that a row belongs to and the columns it carries, so one loader
serves all tables. Duplicates go before any join or hash: partial aggregation collapses a hot key
where the rows lie, and each distinct value is hashed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.audit import DEFAULT_SOURCE, with_audit
from vaultline.functions.keys import hash_key
from vaultline.model import TableSpec


def row_key(spec: TableSpec) -> Column:
    """The key of a row over its members' hub keys; a missing optional member counts as no text."""
    if len(spec.members) == 1:
        return F.col(spec.members[0].key)
    return hash_key(*(F.col(m.key) if m.required else F.coalesce(F.col(m.key).cast("string"), F.lit("")) for m in spec.members))


def vault_rows(
    source: DataFrame,
    spec: TableSpec,
    load_dt: dt.datetime,
    load_src: str = DEFAULT_SOURCE,
    *,
    known: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Distinct rows of ``spec`` made from ``source``, NULLs equal, with audit columns.

    ``known`` maps a hub key to the keys that exist, each once; rows with any other are left out.
    """
    # An inner join with distinct keys means the same as a semi join, but Spark doesn't push it
    # below the distinct: rows are reduced before any is shuffled by the joined key.
    names = dict.fromkeys([m.business_key for m in spec.members] + [column for _, column in spec.attributes])
    rows = source.select(*names).distinct().withColumns({m.key: hash_key(m.business_key) for m in spec.members})
    for key, keys in (known or {}).items():
        rows = rows.join(keys.select(key), key, "inner")
    made = {m.key: F.col(m.key) for m in spec.members} | {c: F.col(s) for c, s in spec.attributes} | {spec.row_key: row_key(spec)}
    return with_audit(rows.select(*(made[c].alias(c) for c in spec.columns if c in made)), load_dt, load_src)


def new_rows(rows: DataFrame, stored: DataFrame, on: list[str], never_null: tuple[str, ...] = ()) -> DataFrame:
    """Rows without an equal among ``stored`` in the columns ``on``, NULLs equal.

    Columns that are ``never_null`` are compared plainly, so that a side stored in buckets of one
    of them stays where it is.
    """
    there = stored.select(*(F.col(c).alias(f"_{c}") for c in on))
    same = [F.col(c) == F.col(f"_{c}") if c in never_null else F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on]
    return rows.join(there, same, "left_anti")
