"""Layout jobs: store the existing vault tables partitioned, bucketed, sorted or compacted.

Each job writes copies into a new folder under the shared work folder and reports what
it reads back; the source tables are never modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.config import fresh_folder
from vaultline.functions.calendar import partition_date
from vaultline.jobs.common import AS_OF, EXISTING_VAULT, TIER_MONTHS, TIER_YEARS, existing_vault, read, union_all
from vaultline.model import VAULT
from vaultline.plans import layout as Y


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each vault table partitioned by date; rows per stored date, read back."""
    root = fresh_folder(spark, "partitioned")
    tables = existing_vault(spark, tables_dir)
    parts = []
    for spec in VAULT:
        path = f"{root}/{spec.name}"
        Y.write_partitioned(tables[spec.name], path, spec.partition_source)
        stored = spark.read.parquet(path)
        parts.append(
            stored.groupBy("partition_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(EXISTING_VAULT[spec.name]).alias("table_name"), "partition_date", "row_count")
        )
    return union_all(parts)


def write_bucketed(spark: SparkSession, tables_dir: str, num_buckets: int | None = None) -> DataFrame:
    """Store each vault table bucketed by its hash key (the link by its user key)."""
    root = fresh_folder(spark, "bucketed")
    run = uuid.uuid4().hex[:8]
    tables = existing_vault(spark, tables_dir)
    parts = []
    for spec in VAULT:
        name = f"{EXISTING_VAULT[spec.name]}_bucketed_{run}"
        buckets = num_buckets or Y.file_count(tables[spec.name])
        Y.write_bucketed(spark, tables[spec.name], name, f"{root}/{spec.name}", spec.bucket_column, buckets, spec.sort_column)
        parts.append(
            spark.table(name)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(EXISTING_VAULT[spec.name]).alias("table_name"),
                F.lit(spec.bucket_column).alias("bucket_column"),
                "row_count",
            )
        )
    return union_all(parts)


def write_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each vault table in time-ordered files; row count and time range read back."""
    root = fresh_folder(spark, "sorted")
    tables = existing_vault(spark, tables_dir)
    parts = []
    for spec in VAULT:
        path = f"{root}/{spec.name}"
        tiebreak = spec.primary_key or spec.bucket_column
        Y.write_sorted(tables[spec.name], path, spec.sort_column, tiebreak, Y.file_count(tables[spec.name]))
        stored = spark.read.parquet(path)
        parts.append(
            stored.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.min(spec.sort_column).alias("min_value"),
                F.max(spec.sort_column).alias("max_value"),
            ).select(
                F.lit(EXISTING_VAULT[spec.name]).alias("table_name"),
                F.lit(spec.sort_column).alias("sort_column"),
                "row_count",
                "min_value",
                "max_value",
            )
        )
    return union_all(parts)


def calendar_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage period of each event date of the existing satellite."""
    dates = (
        read(spark, tables_dir, "vault_s_auth_history")
        .select(partition_date("event_dt").alias("event_date"))
        .where(F.col("event_date").isNotNull())
        .distinct()
    )
    return Y.with_period(dates, "event_date", AS_OF, TIER_MONTHS, TIER_YEARS).select("event_date", "tier", "period")


def compact_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the satellite into day, month and year partitions by age; rows per period."""
    path = fresh_folder(spark, "compacted") + "/s_auth_history"
    Y.compact_by_age(read(spark, tables_dir, "vault_s_auth_history"), path, "event_dt", AS_OF, TIER_MONTHS, TIER_YEARS)
    return Y.period_counts(spark, path, AS_OF, TIER_MONTHS, TIER_YEARS)


def compact_vault_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact all four vault tables by age into a new location; rows per table and period."""
    root = fresh_folder(spark, "compacted")
    tables = existing_vault(spark, tables_dir)
    parts = []
    for spec in VAULT:
        path = f"{root}/{spec.name}"
        Y.compact_by_age(tables[spec.name], path, spec.partition_source, AS_OF, TIER_MONTHS, TIER_YEARS)
        parts.append(
            Y.period_counts(spark, path, AS_OF, TIER_MONTHS, TIER_YEARS).select(
                F.lit(EXISTING_VAULT[spec.name]).alias("table_name"), "tier", "period", "row_count"
            )
        )
    return union_all(parts)


def satellite_month(spark: SparkSession, satellite_path: str, month_start, month_end) -> DataFrame:
    """Satellite rows of one month from a satellite stored partitioned by event date."""
    return Y.read_date_range(spark, satellite_path, month_start, month_end)


# DuckDB statements of the same results ------------------------------------------------

_TIER = """CASE WHEN d IS NULL THEN NULL
     WHEN 2024 - year(d) >= 2 THEN 'year'
     WHEN 12 * (2024 - year(d)) + 7 - month(d) >= 3 THEN 'month' ELSE 'day' END"""
_PERIOD = """CASE WHEN 2024 - year(d) >= 2 THEN date_trunc('year', d)
     WHEN 12 * (2024 - year(d)) + 7 - month(d) >= 3 THEN date_trunc('month', d) ELSE d END"""

CALENDAR_TIER_SQL = f"""
SELECT d AS event_date, {_TIER} AS tier, CAST({_PERIOD} AS DATE) AS period
FROM (SELECT DISTINCT CAST(event_dt AS DATE) AS d FROM vault_s_auth_history WHERE event_dt IS NOT NULL)"""

COMPACT_BY_AGE_SQL = f"""
SELECT {_TIER} AS tier, CAST({_PERIOD} AS DATE) AS period, count(*) AS row_count
FROM (SELECT CAST(event_dt AS DATE) AS d FROM vault_s_auth_history) GROUP BY 1, 2"""


def _compact_sql(table: str, ts: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {_TIER} AS tier, CAST({_PERIOD} AS DATE) AS period, count(*) AS row_count
FROM (SELECT CAST({ts} AS DATE) AS d FROM {table}) GROUP BY 2, 3"""


COMPACT_VAULT_TABLES_SQL = " UNION ALL ".join(
    _compact_sql(EXISTING_VAULT[s.name], s.partition_source) for s in VAULT
)

WRITE_PARTITIONED_SQL = " UNION ALL ".join(
    f"SELECT '{EXISTING_VAULT[s.name]}' AS table_name, CAST({s.partition_source} AS DATE) AS partition_date, "
    f"count(*) AS row_count FROM {EXISTING_VAULT[s.name]} GROUP BY 2"
    for s in VAULT
)

WRITE_BUCKETED_SQL = " UNION ALL ".join(
    f"SELECT '{EXISTING_VAULT[s.name]}' AS table_name, '{s.bucket_column}' AS bucket_column, count(*) AS row_count "
    f"FROM {EXISTING_VAULT[s.name]}"
    for s in VAULT
)

WRITE_SORTED_SQL = " UNION ALL ".join(
    f"SELECT '{EXISTING_VAULT[s.name]}' AS table_name, '{s.sort_column}' AS sort_column, count(*) AS row_count, "
    f"min({s.sort_column}) AS min_value, max({s.sort_column}) AS max_value FROM {EXISTING_VAULT[s.name]}"
    for s in VAULT
)

SATELLITE_DATE_RANGE_SQL = """
SELECT * FROM vault_s_auth_history
WHERE CAST(event_dt AS DATE) BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'"""
