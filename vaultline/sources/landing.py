"""Landing objects: raw lines of the CSV objects of each feed, tagged by object.

Two entry points give the same shape, ``(feed, file_name, line_no, line)``:

* :func:`select_feeds` works on lines already held in a table
  (``file_name, line_no, line``), as landed by an ingestion service;
* :func:`read_landing_objects` reads the objects themselves, in parallel, straight from
  a file system or bucket path (``s3a://...`` with the usual Hadoop settings).

Reading text in parallel splits large objects across tasks. Line numbers are then
restored without moving any object into one task: each split counts its lines, a small
per-split table turns those counts into offsets, and each line adds its position in the
split. Hadoop's line reader drops a UTF-8 byte-order mark at the start of an object; the
per-object byte total shows whether one was there, and it is put back on line 1 so the
lines are exactly as stored. Lines are split on ``\\n`` only, so a stray ``\\r`` stays
part of its line.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# The four feeds fetched from the bucket; only the group log is parsed into staging.
FEEDS = ("group_log", "users", "groups", "dialogs")
GROUP_LOG_FEED = "group_log"
OBJECT_PATTERN = "^(.+)_[0-9]+\\.csv$"
BYTE_ORDER_MARK = "\ufeff"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def feed_name(file_name) -> F.Column:
    """Feed of an object name: the name up to its last underscore."""
    return F.regexp_extract(file_name, "^(.*)_[^_]*$", 1)


def select_feeds(lines: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Lines of the objects of ``feeds``, chosen by object name, tagged with their feed."""
    prefixes = [F.col("file_name").startswith(f + "_") for f in feeds]
    wanted = prefixes[0]
    for p in prefixes[1:]:
        wanted = wanted | p
    tagged = lines.where(wanted).withColumn("feed", feed_name(F.col("file_name")))
    return tagged.where(F.col("feed").isin(*feeds)).select("feed", "file_name", "line_no", "line")


def group_log_lines(lines: DataFrame) -> DataFrame:
    """Lines of the group-log objects only, as ``file_name, line_no, line``."""
    return select_feeds(lines, (GROUP_LOG_FEED,)).drop("feed")


def object_paths(base: str, feeds: Iterable[str] = FEEDS) -> str:
    """One glob pattern matching the objects of all ``feeds`` under ``base``.

    A single pattern lets a feed with no object yet match nothing instead of failing.
    """
    base = base.rstrip("/")
    return f"{base}/{{{','.join(feeds)}}}_*.csv"


def number_lines(raw: DataFrame) -> DataFrame:
    """Turn a text scan with file metadata into ``file_name, line_no, line``.

    ``raw`` has ``value``, ``file_name``, ``block_start``, ``file_size`` and ``row_id``
    (``monotonically_increasing_id`` taken right after the scan, so rows of one split are
    consecutive within one partition).
    """
    row_in_part = F.col("row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    lines = raw.withColumns(
        {"_row": row_in_part}
    )
    # One row per split: a handful per object, never the lines themselves.
    splits = lines.groupBy("file_name", "block_start").agg(
        F.min("_row").alias("_first_row"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.octet_length("value")).alias("_bytes"),
        F.first("file_size").alias("_file_size"),
    )
    per_file = Window.partitionBy("file_name")
    ordered = per_file.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumns(
        {
            "_offset": F.coalesce(F.sum("_lines").over(ordered), F.lit(0)),
            # Bytes not accounted for by lines and newlines: 0 or 1 normally, 3 or 4
            # when the reader dropped a byte-order mark at the start of the object.
            "_missing": F.first("_file_size").over(per_file)
            - F.sum("_bytes").over(per_file)
            - (F.sum("_lines").over(per_file) - 1),
        }
    )
    numbered = lines.join(splits, ["file_name", "block_start"]).withColumn(
        "line_no", F.col("_offset") + F.col("_row") - F.col("_first_row") + 1
    )
    restore_bom = (F.col("line_no") == 1) & F.col("_missing").isin(3, 4) & ~F.col("value").startswith(BYTE_ORDER_MARK)
    return numbered.select(
        "file_name",
        "line_no",
        F.when(restore_bom, F.concat(F.lit(BYTE_ORDER_MARK), F.col("value"))).otherwise(F.col("value")).alias("line"),
    )


def scan_text(spark: SparkSession, paths: str | list[str], *, stream: bool = False, **options) -> DataFrame:
    """Text scan of landing objects with the metadata that :func:`number_lines` needs."""
    reader = spark.readStream if stream else spark.read
    reader = reader.option("lineSep", "\n")
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.text(paths)
    return df.select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_size").alias("file_size"),
    )


def with_row_ids(scanned: DataFrame) -> DataFrame:
    """Attach the per-partition row position right after the scan."""
    return scanned.withColumn("row_id", F.monotonically_increasing_id())


def read_landing_objects(spark: SparkSession, base: str, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Read every object of ``feeds`` under ``base`` as ``feed, file_name, line_no, line``."""
    paths = object_paths(base, feeds)
    scanned = scan_text(spark, paths)
    return select_feeds(number_lines(with_row_ids(scanned)), feeds)
