"""Reading and writing the warehouse tables stored as Parquet folders under one root.

Each vault table lives at ``<root>/<table name>``, partitioned by the date of its
partition timestamp (``load_date`` for hubs and link, ``event_date`` for the satellite) or,
once rolled up by age, by ``period``, and sorted by that timestamp inside each file. A missing
table reads as empty, so the first load on an empty warehouse needs no set-up step.

Required columns are checked inside the plan that writes them: a NULL there fails the write
before Spark publishes any of its files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.calendar import partition_date, period_start
from vaultline.model import COLUMN_TYPES, TableSpec, ddl

PERIOD_COLUMN = "period"


def partition_column(spec: TableSpec) -> str:
    """Name of the derived date column that partitions ``spec``."""
    source = spec.partition_source or ""
    return source[: -len("_dt")] + "_date" if source.endswith("_dt") else source + "_date"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, in whatever store its path names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_parquet_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if none exists.

    The schema is given, so a folder without files reads as empty and no file is opened to infer it.
    Partition columns that it doesn't name are added.
    """
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(path)


def stored_partition(stored: DataFrame, spec: TableSpec) -> str:
    """The column by which a stored table is partitioned: its period once rolled up, else its date."""
    return PERIOD_COLUMN if PERIOD_COLUMN in stored.columns else partition_column(spec)


def read_table(spark: SparkSession, root: str, spec: TableSpec, *, with_partition: bool = False) -> DataFrame:
    """The logical columns of a stored vault table.

    With ``with_partition`` the partition column is kept, so that filters on it
    prune directories; otherwise it is dropped.
    """
    stored = read_parquet_or_empty(spark, table_path(root, spec.name), ddl(spec.columns) + f", {partition_column(spec)} date")
    return stored.select(*spec.columns, stored_partition(stored, spec)) if with_partition else stored.select(*spec.columns)


def partition_values(dates: list[dt.date | None]) -> list[dt.date | None]:
    """Every partition that may hold rows of ``dates``: their day, month and year, whatever the table's age rule."""
    known = [d for d in dates if d is not None]
    found = {d for day in known for d in (day, day.replace(day=1), day.replace(month=1, day=1))}
    return sorted(found) + ([None] if len(known) < len(dates) else [])


def required(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with its NOT NULL columns guarded: reading a NULL there fails the query."""
    return df.withColumns(
        {c: F.coalesce(c, F.raise_error(F.lit(f"NULL in {spec.name}.{c}")).cast(COLUMN_TYPES[c])) for c in spec.not_null}
    )


def write_table(df: DataFrame, root: str, spec: TableSpec, mode: str, *, as_of: dt.date | None = None) -> int:
    """Write rows of ``spec`` partitioned by date and sorted by time within each file; returns their number.

    ``mode='overwrite'`` replaces the whole table; ``'append'`` adds files. With ``as_of`` the
    rows go to the periods of a table that is rolled up by age. ``rebalance``
    lets adaptive execution cut a large date (one load date holds a whole full refresh)
    into several files and merge small ones, instead of one task per date.
    """
    part = PERIOD_COLUMN if as_of else partition_column(spec)
    date = partition_date(spec.partition_source)
    # Rows are counted after the shuffle, in the stage that writes them, where a task counts once.
    seen = Observation()
    shaped = (
        required(df.select(*spec.columns), spec)
        .withColumn(part, period_start(date, as_of) if as_of else date)
        .hint("rebalance", part)
        .sortWithinPartitions(part, spec.sort_column)
        .observe(seen, F.count(F.lit(1)).alias("rows"))
    )
    (
        shaped.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(part)
        .parquet(table_path(root, spec.name))
    )
    return int(seen.get["rows"])


def write_by_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition ``batch_id=<id>``, replacing only that partition.

    A replayed batch rewrites its own partition and nothing else, so writes keyed by
    batch are idempotent.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def table_ddl(spec: TableSpec) -> str:
    """DDL columns of a stored table, its partition column last."""
    return f"{ddl(spec.columns)}, {partition_column(spec)} date"


def publish(spark: SparkSession, name: str, path: str, columns: str) -> None:
    """Make ``name`` read the Parquet folder ``path``; a table of that name is created if absent.

    The table is external and its columns are declared, so an empty folder is a readable empty
    table. Switching the location is one catalog change: readers see the old rows or the new ones.
    """
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def ensure_table(spark: SparkSession, name: str, root: str, spec: TableSpec) -> None:
    """Register ``name`` over the stored table of ``spec`` if no table of that name exists."""
    if not spark.catalog.tableExists(name):
        publish(spark, name, table_path(root, spec.name), table_ddl(spec))


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Forget the catalog entry ``name``; the stored files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def bind_by_position(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Name the columns of ``df`` after the table's columns, by position, as an insert does."""
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name} has {len(spec.columns)} columns, the rows have {len(df.columns)}")
    return df.toDF(*spec.columns)


def clear_table(spark: SparkSession, root: str, spec: TableSpec) -> None:
    """Remove every row of the stored table and keep the table (its schema stays readable)."""
    empty = spark.createDataFrame([], ddl(spec.columns))
    write_table(empty, root, spec, "overwrite")
