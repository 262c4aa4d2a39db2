"""The log of staging rows held back because they can't resolve to both hubs.

A row is written down once, by the load that first held it. When a group turns up, the load that
brings it writes down the group; the group's rows are then released. Nothing is rewritten, so the
log grows only with newly held rows and newly released groups. Rows without a user can never
resolve and are never tried again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key
from vaultline.model import LOG_COLUMNS, ddl
from vaultline.operators.vault import REASON_UNKNOWN_GROUP
from vaultline.plans.tables import read_parquet_or_empty, table_path

QUARANTINE_TABLE = "quarantine"
RELEASED_TABLE = "released_groups"
_LOAD = "load_id bigint, load_name string"


@dataclass(frozen=True)
class HeldRows:
    """What loads before number ``before`` wrote down, or all of them."""

    spark: SparkSession
    root: str
    before: int | None = None

    def _table(self, name: str, columns: str) -> DataFrame:
        stored = read_parquet_or_empty(self.spark, table_path(self.root, name), f"{columns}, {_LOAD}")
        return stored if self.before is None else stored.where(F.col("load_id") < self.before)

    def log(self) -> DataFrame:
        """Every row ever held, with its reason and the load that held it."""
        return self._table(QUARANTINE_TABLE, ddl((*LOG_COLUMNS, "reason")))

    def releases(self) -> DataFrame:
        """Groups that turned up after rows of theirs were held, with the load that brought them."""
        return self._table(RELEASED_TABLE, "hk_group_id bigint")

    def waiting(self) -> DataFrame:
        """Held rows that resolve as soon as their group is created."""
        unknown = self.log().where(F.col("reason") == F.lit(REASON_UNKNOWN_GROUP)).withColumn("hk_group_id", hash_key("group_id"))
        return unknown.join(self.releases().select("hk_group_id").distinct(), "hk_group_id", "left_anti").select(*LOG_COLUMNS, "reason")

    def unresolved(self) -> DataFrame:
        """All rows still held: those waiting for a group and those without a user."""
        no_user = self.log().where(F.col("reason") != F.lit(REASON_UNKNOWN_GROUP))
        return self.waiting().unionByName(no_user.select(*LOG_COLUMNS, "reason"))


def load_number(spark: SparkSession, root: str, load_name: str | None = None) -> int:
    """The number of the load to come; a load repeated under its name keeps the number it had."""
    held = HeldRows(spark, root)
    loads = held.log().select("load_id", "load_name").distinct().unionByName(held.releases().select("load_id", "load_name").distinct())
    numbers = {r["load_name"]: r["load_id"] for r in loads.collect()}
    return numbers.get(load_name, max(numbers.values(), default=-1) + 1)


def _write(rows: DataFrame, root: str, table: str, load_id: int, load_name: str, mode: str) -> None:
    """Store what one load writes down, replacing only what the same load stored."""
    (
        rows.withColumns({"load_id": F.lit(load_id).cast("bigint"), "load_name": F.lit(load_name)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("load_id", "load_name")
        .parquet(table_path(root, table))
    )


def hold(rows: DataFrame, root: str, load_id: int, load_name: str) -> None:
    """Write down the rows that one load holds for the first time."""
    _write(rows.select(*LOG_COLUMNS, "reason"), root, QUARANTINE_TABLE, load_id, load_name, "dynamic")


def release(groups: DataFrame, root: str, load_id: int, load_name: str) -> None:
    """Write down the groups whose held rows one load has taken up."""
    _write(groups.select("hk_group_id"), root, RELEASED_TABLE, load_id, load_name, "dynamic")


def start_anew(rows: DataFrame, root: str) -> None:
    """Begin the log again with the rows that a rebuild holds; numbers of loads start anew."""
    _write(rows.select(*LOG_COLUMNS, "reason"), root, QUARANTINE_TABLE, 0, "rebuild", "static")
    _write(rows.sparkSession.createDataFrame([], "hk_group_id bigint"), root, RELEASED_TABLE, 0, "rebuild", "static")
