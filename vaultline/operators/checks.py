"""Integrity checks that Parquet tables do not enforce: NOT NULL, keys and lengths.

Each check returns its violations as a DataFrame and never fails or changes a table.
Group-by checks aggregate partially before the shuffle; foreign-key checks count child
keys first, so each distinct key crosses the network once however often it repeats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.model import TableSpec


def null_rows(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (row, listed column that is NULL in it): ``column_name`` and ``keep``.

    One pass: the NULL test is pushed to the scan, then each failing row is exploded into
    one row per NULL column.
    """
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        df.where(any_null)
        .select(F.explode(F.array_compact(names)).alias("column_name"), *keep)
    )


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys held by two or more rows, or NULL: ``table_name, key_value, row_count``."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col("key_value").isNull()).select(
        F.lit(table_name).alias("table_name"), "key_value", "row_count"
    )


def dangling_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, table_name: str
) -> DataFrame:
    """Non-NULL child keys with no parent row: ``table_name, column_name, key_value, row_count``."""
    counts = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_column).alias("key_value")).where(F.col("key_value").isNotNull())
    return counts.join(parents, "key_value", "left_anti").select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "row_count"
    )


def over_length(df: DataFrame, column: str, limit: int, table_name: str) -> DataFrame:
    """Distinct values longer than ``limit`` characters, with their length and row count."""
    return (
        df.where(F.length(column) > limit)
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            F.length("value").cast("int").alias("char_length"),
            "row_count",
        )
    )


def _report_row(table: str, check: str, column: str, violations) -> F.Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        violations.cast("bigint").alias("violations"),
    )


def integrity_report(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], names: Mapping[str, str] | None = None
) -> DataFrame:
    """One violation count per declared constraint, zero counts included.

    ``tables`` maps each spec name to its DataFrame; ``names`` maps spec names to the
    names shown in the report. Per table, NOT NULL and length counts come from one global
    aggregate (no shuffle) and the primary-key count from one grouped aggregate;
    foreign keys use one anti join each on pre-counted child keys.
    """
    names = names or {s.name: s.name for s in specs}
    parts: list[DataFrame] = []
    for spec in specs:
        df = tables[spec.name]
        label = names[spec.name]
        rows = []
        for c in spec.not_null:
            rows.append(_report_row(label, "not_null", c, F.count_if(F.col(c).isNull())))
        for c, limit in spec.max_lengths:
            rows.append(_report_row(label, "length", c, F.count_if(F.length(c) > limit)))
        if rows:
            parts.append(df.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*"))
        if spec.primary_key:
            pk = spec.primary_key
            per_key = df.groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
            bad = F.sum(F.when((F.col("n") > 1) | F.col(pk).isNull(), F.col("n")).otherwise(F.lit(0)))
            parts.append(
                per_key.agg(_report_row(label, "primary_key", pk, F.coalesce(bad, F.lit(0))).alias("r")).select("r.*")
            )
        for ref in spec.references:
            parent = tables[ref.parent]
            dangling = dangling_keys(df, ref.column, parent, ref.parent_column, label)
            parts.append(
                dangling.agg(
                    _report_row(label, "foreign_key", ref.column, F.coalesce(F.sum("row_count"), F.lit(0))).alias("r")
                ).select("r.*")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, all rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
