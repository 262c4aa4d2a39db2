"""Structured Streaming loads of newly arriving group-log landing objects.

The file source picks up only objects it has not processed, and records each
micro-batch's objects in its checkpoint before running it, so a restart resumes after
the last committed batch and a replayed batch sees exactly the same objects. Every write
of a batch is keyed by its batch id (staging and rejects are partitioned by
``batch_id`` and a batch overwrites only its own partition), and the vault load is an
incremental append guarded by anti joins: replaying a batch adds nothing.

There is no stream state besides the stored tables. Log rows whose group is not known
yet are held in the quarantine table and retried with every later batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.audit import DEFAULT_SOURCE, load_timestamp
from vaultline.model import GROUP_LOG, LOG_COLUMNS, ddl
from vaultline.plans.tables import read_parquet_or_empty, write_by_batch
from vaultline.plans.vault_load import load_incremental
from vaultline.sources.delimited import accepted_rows, parse_delimited, rejected_lines
from vaultline.sources.landing import GROUP_LOG_FEED, group_log_lines, number_lines, scan_text, with_row_ids


@dataclass(frozen=True)
class StreamPaths:
    """Where a landing stream reads from and writes to."""

    source: str  # folder the landing objects arrive in
    staging: str
    rejects: str
    checkpoint: str
    vault: str | None = None  # set to also keep a vault current

    @classmethod
    def under(cls, source: str, root: str, with_vault: bool = False) -> StreamPaths:
        root = root.rstrip("/")
        return cls(
            source=source,
            staging=f"{root}/group_log",
            rejects=f"{root}/group_log_rej",
            checkpoint=f"{root}/_checkpoint",
            vault=f"{root}/vault" if with_vault else None,
        )


def _batch_handler(spark: SparkSession, paths: StreamPaths, load_dt: dt.datetime | None, load_src: str):
    # The checkpoint identifies a stream, so its batches add up across restarts.
    series = "stream-" + hashlib.md5(paths.checkpoint.encode()).hexdigest()[:12]

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch if "line_no" in batch.columns else number_lines(with_row_ids(batch))
        parsed = parse_delimited(lines, GROUP_LOG)
        write_by_batch(accepted_rows(parsed, GROUP_LOG), paths.staging, batch_id)
        write_by_batch(rejected_lines(parsed), paths.rejects, batch_id)
        if paths.vault is None:
            return
        # Re-read the batch just written: the vault load then starts from stored rows. The
        # schema is given, since a batch without an accepted line leaves no file to infer it from.
        staged = spark.read.schema(ddl(LOG_COLUMNS) + ", batch_id bigint").parquet(paths.staging)
        staged = staged.where(F.col("batch_id") == F.lit(batch_id)).select(*LOG_COLUMNS)
        stamp = load_dt or load_timestamp(spark)
        load_incremental(spark, staged, paths.vault, stamp, load_src, series=series, part=batch_id)

    return handle


def start_landing_stream(
    spark: SparkSession,
    paths: StreamPaths,
    *,
    load_dt: dt.datetime | None = None,
    load_src: str = DEFAULT_SOURCE,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    lines: DataFrame | None = None,
):
    """Start the stream; returns the running query.

    By default it processes everything that has arrived and stops
    (``trigger(availableNow=True)``); with ``processing_time`` (e.g. ``"15 minutes"``) it
    keeps running and picks up new objects on that schedule. ``load_dt`` fixes the load
    time stamped on vault rows; by default each batch reads the clock once. ``lines``, a
    stream of ``file_name, line_no, line``, takes the place of the objects in the source folder.
    """
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    source = f"{paths.source.rstrip('/')}/{GROUP_LOG_FEED}_*.csv"
    scanned = scan_text(spark, source, stream=True, **options) if lines is None else group_log_lines(lines)
    writer = (
        scanned.writeStream.foreachBatch(_batch_handler(spark, paths, load_dt, load_src))
        .option("checkpointLocation", paths.checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_landing_stream(spark: SparkSession, paths: StreamPaths, **kwargs) -> None:
    """Process every object that has arrived, then stop."""
    query = start_landing_stream(spark, paths, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def line_outcomes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each streamed line once: ``file_name, line_no, status, reason``, from the stored tables."""
    staged = read_parquet_or_empty(spark, paths.staging, "file_name string, line_no bigint")
    refused = read_parquet_or_empty(spark, paths.rejects, "file_name string, line_no bigint, reason string")
    accepted = staged.select(
        "file_name", "line_no", F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason")
    )
    rejected = refused.select(
        "file_name", "line_no", F.lit("rejected").alias("status"), "reason"
    )
    return accepted.unionByName(rejected)
