"""Compare an existing vault with a rebuild: which keys exist in one, the other or both."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUSES = ("both", "only_existing", "only_rebuild")


def compare_keys(existing: DataFrame, rebuilt: DataFrame, key_columns: Sequence[str], table_name: str) -> DataFrame:
    """``table_name, status, key_count`` for the three statuses, zero counts included.

    Both sides are tagged and grouped once on the key columns (NULLs compare equal in a
    grouping), which replaces two ``distinct`` and a full outer join with one shuffle.
    """
    cols = list(key_columns)
    tagged = existing.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_r")).unionByName(
        rebuilt.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_r"))
    )
    per_key = tagged.groupBy(*cols).agg(F.max("_e").alias("_e"), F.max("_r").alias("_r"))
    totals = per_key.agg(
        F.count_if((F.col("_e") == 1) & (F.col("_r") == 1)).alias("both"),
        F.count_if((F.col("_e") == 1) & (F.col("_r") == 0)).alias("only_existing"),
        F.count_if((F.col("_e") == 0) & (F.col("_r") == 1)).alias("only_rebuild"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(s).alias("status"), F.col(s).cast("bigint").alias("key_count")) for s in STATUSES]
            )
        ).alias("r")
    ).select(F.lit(table_name).alias("table_name"), "r.status", "r.key_count")


def reconcile_vault(
    existing: Mapping[str, DataFrame], rebuilt: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Key comparison for every table named in ``keys``."""
    parts = [compare_keys(existing[t], rebuilt[t], cols, t) for t, cols in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
