"""A vault stored in buckets of its hash keys, loaded without moving the stored rows.

Rows with one key lie in one bucket, the link's by its user key. Finding out which rows of a batch are
new, and grouping a table by its key, then reads the stored buckets in place; only the batch is
shuffled. Loads append to the buckets, so the tables stay spread by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key
from vaultline.model import GROUP, H_GROUPS, H_USERS, LOG_COLUMNS, USER, VAULT, Member, TableSpec, ddl
from vaultline.operators.loaders import new_rows
from vaultline.plans.layout import file_count, write_bucketed
from vaultline.plans.tables import read_parquet_or_empty, required, table_path

COLLISIONS_TABLE = "key_collisions"


class BucketedVault:
    """The vault tables stored under ``names`` in hash buckets."""

    def __init__(self, spark: SparkSession, names: dict[str, str]):
        self.spark = spark
        self.names = names

    @classmethod
    def store(cls, tables: dict[str, DataFrame], root: str, names: dict[str, str]) -> BucketedVault:
        """Store vault tables in buckets under ``root``, each registered by its name."""
        spark = tables[H_USERS.name].sparkSession
        for spec in VAULT:
            rows = required(tables[spec.name].select(*spec.columns), spec)
            buckets = file_count(tables[spec.name])
            write_bucketed(spark, rows, names[spec.name], table_path(root, spec.name), spec.bucket_column, buckets, spec.sort_column)
        return cls(spark, names)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.names[spec.name]).select(*spec.columns)

    def new_rows(
        self, rows: DataFrame, spec: TableSpec, dates: list[dt.date | None] | None = None, *, few: bool = True
    ) -> DataFrame:
        """Rows that the stored table lacks. The bucket column takes part, so stored rows stay in place."""
        if spec.primary_key:
            on = list(dict.fromkeys([spec.bucket_column, spec.primary_key]))
            return new_rows(rows, self.read(spec), on, never_null=tuple(on))
        return new_rows(rows, self.read(spec), [spec.row_key, *(c for c, _ in spec.attributes)], never_null=(spec.row_key,))

    def buckets(self, spec: TableSpec) -> int:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.names[spec.name]}")
        return int(details.where("col_name = 'Num Buckets'").first()["data_type"])

    def append(self, rows: DataFrame, spec: TableSpec) -> int:
        """Add rows to the buckets that hold their keys; returns their number."""
        seen, buckets = Observation(), self.buckets(spec)
        shaped = required(rows.select(*spec.columns), spec).repartition(buckets, spec.bucket_column)
        shaped = shaped.observe(seen, F.count(F.lit(1)).alias("rows"))
        writer = shaped.write.mode("append").format("parquet").bucketBy(buckets, spec.bucket_column).sortBy(spec.sort_column)
        writer.saveAsTable(self.names[spec.name])
        return int(seen.get["rows"])


def shared_keys(log: DataFrame, hub: DataFrame, member: Member) -> DataFrame:
    """Hash keys that stand for more than one business key in the hub and the log, with both.

    ``<key>, first_key, other_key``: the smallest and the largest business key. Normally empty.
    """
    business = F.col(member.business_key)
    own = log.where(business.isNotNull()).select(member.business_key).distinct().select(hash_key(member.business_key).alias(member.key), business)
    both = own.unionByName(hub.where(business.isNotNull()).select(member.key, member.business_key))
    lowest, highest = F.min(business).alias("first_key"), F.max(business).alias("other_key")
    return both.groupBy(member.key).agg(lowest, highest).where("first_key <> other_key")


def separate_collisions(log: DataFrame, users: DataFrame, groups: DataFrame, root: str) -> DataFrame:
    """The log without the rows whose user or group shares its hash key with another one.

    Merging them would give one user the other's history. They are written to the side table
    ``key_collisions`` under ``root`` with the kind of key and both business keys; a replay adds
    nothing there.
    """
    rest, found = log, []
    for kind, hub, member in (("user", users, USER), ("group", groups, GROUP)):
        shared = shared_keys(log, hub, member).checkpoint()
        if shared.isEmpty():
            continue
        keyed = rest.withColumn(member.key, hash_key(member.business_key))
        hit = keyed.join(shared, member.key)
        found.append(hit.select(*LOG_COLUMNS, F.lit(kind).alias("kind"), "first_key", "other_key"))
        rest = keyed.join(shared, member.key, "left_anti").select(*LOG_COLUMNS)
    columns = ddl(LOG_COLUMNS) + ", kind string, first_key bigint, other_key bigint"
    path = table_path(root, COLLISIONS_TABLE)
    for rows in found:
        rows.exceptAll(read_parquet_or_empty(log.sparkSession, path, columns)).write.mode("append").parquet(path)
    return rest
