"""Tables that stay readable by name while they are rebuilt.

A rebuild writes into a new folder beside the old one. Only when every table is written and
checked are the names switched over, one catalog change each. A rebuild that fails on the way
leaves all names on the old rows. Old folders stay until someone removes them, so queries that
still read them can finish.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.audit import DEFAULT_SOURCE
from vaultline.model import H_USERS, LOG_COLUMNS, VAULT, ddl
from vaultline.plans.held import QUARANTINE_TABLE
from vaultline.plans.tables import publish, table_ddl, table_path
from vaultline.plans.vault_load import load_incremental, refresh_vault

TABLE_COLUMN = "table"


def new_version(root: str) -> str:
    """A folder under ``root`` for one rebuild; names sort by time."""
    return f"{root.rstrip('/')}/version-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def refresh_named_vault(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    names: dict[str, str],
    load_dt: dt.datetime,
    load_src: str = DEFAULT_SOURCE,
    **options,
) -> dict[str, int]:
    """Rebuild the vault from ``log`` and switch the named tables over to it; returns rows per table.

    ``names`` gives each vault table, and ``quarantine``, the name to read it by. ``options`` are
    those of :func:`~vaultline.plans.vault_load.refresh_vault`.
    """
    version = new_version(root)
    counts = refresh_vault(spark, log, version, load_dt, load_src, **options)
    for spec in VAULT:
        publish(spark, names[spec.name], table_path(version, spec.name), table_ddl(spec))
    held = ddl((*LOG_COLUMNS, "reason")) + ", load_id bigint, load_name string"
    publish(spark, names[QUARANTINE_TABLE], table_path(version, QUARANTINE_TABLE), held)
    return counts


def named_vault_folder(spark: SparkSession, names: dict[str, str]) -> str:
    """The folder that the named vault tables read at present."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {names[H_USERS.name]}")
    return posixpath.dirname(details.where("col_name = 'Location'").first()["data_type"].rstrip("/"))


def load_named_vault(
    spark: SparkSession, log: DataFrame, names: dict[str, str], load_dt: dt.datetime, load_src: str = DEFAULT_SOURCE
) -> dict[str, int]:
    """Append the new rows of ``log`` to the vault that the names read; returns rows added."""
    added = load_incremental(spark, log, named_vault_folder(spark, names), load_dt, load_src)
    for name in names.values():
        spark.catalog.refreshTable(name)
    return added


@dataclass(frozen=True)
class WrittenTables:
    """Tables written side by side in one pass: their folder, columns (DDL) and row counts."""

    folder: str
    columns: dict[str, str]
    counts: dict[str, int]

    def path(self, table: str) -> str:
        return f"{self.folder}/{TABLE_COLUMN}={table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if not self.counts[table]:  # a table without rows has no folder
            return spark.createDataFrame([], self.columns[table])
        return spark.read.schema(self.columns[table]).parquet(self.path(table))

    def publish(self, spark: SparkSession, names: dict[str, str]) -> None:
        """Make each name read its table; ``names`` maps tables to names."""
        for table, name in names.items():
            publish(spark, name, self.path(table), self.columns[table])


def write_tables(rows: DataFrame, root: str, table: Column, columns: dict[str, str]) -> WrittenTables:
    """Write the rows of several tables into a new version under ``root``, reading their source once.

    ``table`` tells which of the tables a row belongs to. ``columns`` maps each table to the DDL of
    the columns it is read with; the others are NULL there and take no room.
    """
    version, seen = new_version(root), Observation()
    named = rows.withColumn(TABLE_COLUMN, table)
    # No shuffle lies between this count and the write, so a repeated task counts once.
    counted = named.observe(seen, *(F.count_if(F.col(TABLE_COLUMN) == F.lit(t)).alias(t) for t in columns))
    counted.write.partitionBy(TABLE_COLUMN).parquet(version)
    return WrittenTables(version, columns, {t: int(seen.get[t]) for t in columns})
