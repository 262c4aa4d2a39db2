"""Physical layout of stored tables: date partitions, buckets, sorted files, compaction.

* :func:`write_partitioned` gives one directory per date, so a date filter prunes whole
  directories before any file is opened.
* :func:`write_bucketed` stores a table in hash buckets of one key and registers it, so
  joins and groupings on that key read buckets in place instead of shuffling.
* :func:`write_sorted` range-partitions and sorts rows by a timestamp, so every file
  covers a narrow, disjoint time range and Parquet min/max statistics skip the rest.
* :func:`compact_by_age` rewrites daily partitions into month and year partitions as
  they age, into a new location; rows do not change.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.calendar import partition_date, period_start, period_tier
from vaultline.plans.tables import PERIOD_COLUMN


def write_partitioned(df: DataFrame, path: str, ts_column: str, partition: str = "partition_date") -> None:
    """Store ``df`` with one directory per date of ``ts_column`` (NULL dates in their own)."""
    (
        df.withColumn(partition, partition_date(ts_column))
        .hint("rebalance", partition)
        .sortWithinPartitions(partition, ts_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition)
        .parquet(path)
    )


def read_date_range(
    spark: SparkSession, path: str, start: dt.date, end: dt.date, partition: str = "partition_date"
) -> DataFrame:
    """Rows of a date-partitioned table from ``start`` to ``end`` inclusive.

    The filter is on the partition column, so only those dates' directories are listed
    and read; the partition column is dropped from the result.
    """
    stored = spark.read.parquet(path)
    wanted = stored.where(F.col(partition).between(F.lit(start), F.lit(end)))
    return wanted.drop(partition)


def write_bucketed(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    path: str,
    bucket_column: str,
    num_buckets: int,
    sort_column: str | None = None,
) -> None:
    """Store ``df`` as table ``table`` at ``path`` in ``num_buckets`` hash buckets.

    The rows are first hash-partitioned on the bucket column with the same function the
    bucketed writer uses, so each task writes exactly one bucket file.
    """
    writer = (
        df.repartition(num_buckets, bucket_column)
        .write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .bucketBy(num_buckets, bucket_column)
    )
    if sort_column:
        writer = writer.sortBy(sort_column)
    writer.saveAsTable(table)


def file_count(df: DataFrame, rows_per_file: int = 4_000_000) -> int:
    """Files or buckets for ``df``: a power of two that grows with its rows.

    Bucket counts that are powers of two divide each other, so tables of different sizes
    can still be joined without a shuffle.
    """
    wanted = -(-df.count() // rows_per_file)
    return 1 << max(wanted - 1, 0).bit_length()


def write_sorted(df: DataFrame, path: str, sort_column: str, tiebreak: str, num_files: int) -> None:
    """Store ``df`` in ``num_files`` range-partitioned files, ascending by ``sort_column``.

    The tie-breaker spreads rows that share one timestamp (a whole full load has one
    ``load_dt``) over several files instead of one.
    """
    (
        df.repartitionByRange(num_files, F.col(sort_column).asc_nulls_first(), F.col(tiebreak))
        .sortWithinPartitions(F.col(sort_column).asc_nulls_first(), F.col(tiebreak))
        .write.mode("overwrite")
        .parquet(path)
    )


def with_period(df: DataFrame, date_column, as_of: dt.date, months: int = 3, years: int = 2) -> DataFrame:
    """Add ``tier`` and ``period`` (start of the storage period) for ``date_column``."""
    d = partition_date(date_column)
    return df.withColumns(
        {"tier": period_tier(d, as_of, months, years), PERIOD_COLUMN: period_start(d, as_of, months, years)}
    )


def compact_by_age(
    df: DataFrame,
    path: str,
    ts_column: str,
    as_of: dt.date,
    months: int = 3,
    years: int = 2,
) -> None:
    """Write ``df`` to the new location ``path`` partitioned by storage ``period``.

    Refuses to write over any file the input reads: overwriting a table that the same
    plan reads would delete it first. ``rebalance`` splits large periods (old years hold
    the most rows) into several files.
    """
    target = _normalized(path)
    for f in df.inputFiles():
        source = _normalized(f)
        if source == target or source.startswith(target + "/"):
            raise ValueError(f"compaction target {path} overlaps its input {f}")
    shaped = with_period(df, ts_column, as_of, months, years).drop("tier")
    (
        shaped.hint("rebalance", PERIOD_COLUMN)
        .sortWithinPartitions(PERIOD_COLUMN, ts_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PERIOD_COLUMN)
        .parquet(path)
    )


def _normalized(path: str) -> str:
    """A path without a ``file:`` scheme, redundant slashes or a trailing slash."""
    parsed = urlparse(path)
    clean = posixpath.normpath(parsed.path) if parsed.path else ""
    if parsed.scheme in ("", "file"):
        return clean
    return f"{parsed.scheme}://{parsed.netloc}{clean}"


def period_counts(
    spark: SparkSession, path: str, as_of: dt.date, months: int = 3, years: int = 2
) -> DataFrame:
    """Rows per stored period of a compacted table, with the tier each period belongs to.

    A period's start has the same tier as every date in it, so the tier is recomputed
    from the directory value.
    """
    stored = spark.read.parquet(path)
    counts = stored.groupBy(PERIOD_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(period_tier(PERIOD_COLUMN, as_of, months, years).alias("tier"), PERIOD_COLUMN, "row_count")
