"""Staging loads: landing lines parsed once into typed tables and tables of refused lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.model import GROUP_LOG, LOG_COLUMNS, ddl
from vaultline.plans.published import WrittenTables, write_tables
from vaultline.sources.delimited import STATUS_ACCEPTED, STATUS_HEADER, parse_delimited
from vaultline.sources.landing import group_log_lines
from vaultline.sources.side_feeds import SIDE_FEEDS, parse_side_feeds, side_feed_fields

STAGING_TABLE = "group_log"
REJECT_TABLE = "group_log_rej"
REJECT_COLUMNS = "file_name string, line_no bigint, line string, reason string"


def parse_group_log(lines: DataFrame, *, on_overlong: str = "truncate", skip_header: bool = False) -> DataFrame:
    """Parse the group-log objects among ``lines`` (``file_name, line_no, line``)."""
    return parse_delimited(group_log_lines(lines), GROUP_LOG, on_overlong=on_overlong, skip_header=skip_header)


def refresh_staging(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    *,
    names: dict[str, str] | None = None,
    on_overlong: str = "truncate",
    skip_header: bool = False,
) -> WrittenTables:
    """Replace the staging table with the accepted rows and the reject table with refused lines.

    Both come from one pass over the lines. A refused line never fails the load, and accepted plus
    refused lines equal the input, headers that are skipped apart. With ``names`` for ``group_log``
    and ``group_log_rej``, these names read the new tables once both are complete.
    """
    parsed = parse_group_log(lines, on_overlong=on_overlong, skip_header=skip_header)
    parsed = parsed.where(F.col("status") != F.lit(STATUS_HEADER))
    accepted = F.col("status") == F.lit(STATUS_ACCEPTED)
    rows = parsed.select(
        accepted.alias("accepted"),
        *(F.when(accepted, F.col(c)).alias(c) for c in LOG_COLUMNS),
        *(F.when(~accepted, F.col(c)).alias(c) for c in ("file_name", "line_no", "line", "reason")),
    )
    table = F.when(F.col("accepted"), F.lit(STAGING_TABLE)).otherwise(F.lit(REJECT_TABLE))
    written = write_tables(rows, root, table, {STAGING_TABLE: ddl(LOG_COLUMNS), REJECT_TABLE: REJECT_COLUMNS})
    written.publish(spark, names or {})
    return written


def load_side_feeds(
    spark: SparkSession, lines: DataFrame, root: str, *, names: dict[str, str] | None = None
) -> WrittenTables:
    """Replace the typed tables of the users, groups and dialogs feeds and their reject tables.

    One pass over the lines writes all six: ``users``, ``users_rej`` and so on. Every row keeps the
    object and position it came from.
    """
    types = side_feed_fields()
    columns = {}
    for feed, spec in SIDE_FEEDS.items():
        columns[feed] = "file_name string, line_no bigint, " + ", ".join(f"{n} {types[n]}" for n in spec.names)
        columns[f"{feed}_rej"] = REJECT_COLUMNS
    table = F.when(F.col("reason").isNull(), F.col("feed")).otherwise(F.concat("feed", F.lit("_rej")))
    written = write_tables(parse_side_feeds(lines), root, table, columns)
    written.publish(spark, names or {})
    return written
