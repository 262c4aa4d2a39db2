"""Shared pieces of the jobs: table reading and the fixed load settings of reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vaultline.config import configure

# Load time and source stamped by the report jobs, fixed so that reruns give equal rows.
REPORT_LOAD_DT = dt.datetime(2024, 7, 1, 0, 0, 0)
REPORT_LOAD_SRC = "s3"
# Reference date of age-based periods, and their thresholds.
AS_OF = dt.date(2024, 7, 1)
TIER_MONTHS = 3
TIER_YEARS = 2

# Stored tables of an existing warehouse, by the names the jobs read them under.
EXISTING_VAULT = {
    "h_users": "vault_h_users",
    "h_groups": "vault_h_groups",
    "l_user_group_activity": "vault_l_user_group",
    "s_auth_history": "vault_s_auth_history",
}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def existing_vault(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The existing vault tables keyed by their logical names."""
    return {logical: read(spark, tables_dir, stored) for logical, stored in EXISTING_VAULT.items()}


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
