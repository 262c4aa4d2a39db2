"""Stream jobs: staging and vault kept current from landing objects as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.jobs.common import REPORT_LOAD_DT
from vaultline.plans.held import QUARANTINE_TABLE, HeldRows
from vaultline.plans.tables import read_parquet_or_empty
from vaultline.plans.vault_load import stored_counts
from vaultline.streaming.landing_stream import StreamPaths, line_outcomes, run_landing_stream


def stream_staging_report(spark: SparkSession, source_dir: str, root: str, **stream_options) -> DataFrame:
    """Stream the group-log objects under ``source_dir`` into staging and rejects under
    ``root``; returns every line's outcome, read back from the stored tables."""
    paths = StreamPaths.under(source_dir, root)
    run_landing_stream(spark, paths, **stream_options)
    return line_outcomes(spark, paths)


def stream_vault_report(
    spark: SparkSession,
    source_dir: str,
    root: str,
    load_dt: dt.datetime = REPORT_LOAD_DT,
    **stream_options,
) -> DataFrame:
    """Stream the group-log objects under ``source_dir`` into staging and the vault under
    ``root/vault``; returns rows added per vault table, rows still held and lines refused."""
    paths = StreamPaths.under(source_dir, root, with_vault=True)
    before = stored_counts(spark, paths.vault)
    run_landing_stream(spark, paths, load_dt=load_dt, **stream_options)
    after = stored_counts(spark, paths.vault)
    rows = [(name, int(after[name] - before[name])) for name in before]
    rows.append((QUARANTINE_TABLE, HeldRows(spark, paths.vault).unresolved().count()))
    rejects = read_parquet_or_empty(spark, paths.rejects, "reason string")
    rows.append(("rejects", rejects.count()))
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Lines per status and reason, for monitoring a stream."""
    return outcomes.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("line_count"))
