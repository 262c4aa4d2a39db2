"""Ingestion jobs over the landing lines: reading, parsing, rejects and feed monitoring.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds ``landing_lines.parquet``
(``file_name, line_no, line``: one row per stored line of each landing object). The
``*_SQL`` constants state the same results in DuckDB SQL over tables of the same names;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.config import fresh_folder
from vaultline.jobs.common import read, union_all
from vaultline.model import GROUP_LOG
from vaultline.plans.staging import REJECT_TABLE, load_side_feeds, parse_group_log, refresh_staging
from vaultline.sources.delimited import STATUS_REJECTED, accepted_rows
from vaultline.sources.landing import FEEDS, select_feeds
from vaultline.sources.side_feeds import SIDE_FEEDS, parse_side_feed, side_feed_fields, side_feed_table


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "landing_lines")


def landing_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the four feeds' objects, unchanged, tagged with feed and object."""
    return select_feeds(landing(spark, tables_dir), FEEDS)


def landing_feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per landing object and its longest line in characters, for feed monitoring."""
    lines = select_feeds(landing(spark, tables_dir), FEEDS)
    return lines.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.max(F.length("line")).cast("bigint").alias("max_line_chars"),
    )


def csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of the group-log lines that pass validation, with their origin."""
    return accepted_rows(parse_group_log(landing(spark, tables_dir)), GROUP_LOG)


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-log lines that fail validation, exactly as stored, with the first reason.

    They are read back from the reject table, which every run replaces along with staging.
    """
    staged = refresh_staging(spark, landing(spark, tables_dir), fresh_folder(spark, "staging"), names={REJECT_TABLE: "latest_group_log_rej"})
    return staged.read(spark, REJECT_TABLE)


def csv_load_header_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`csv_load`, but a header on line 1 of an object is skipped, not refused."""
    return accepted_rows(parse_group_log(landing(spark, tables_dir), skip_header=True), GROUP_LOG)


def csv_load_reject_overlong(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each group-log line when over-long events are refused as ``too_long``."""
    parsed = parse_group_log(landing(spark, tables_dir), on_overlong="reject")
    return parsed.select("file_name", "line_no", "reason", F.when(F.col("reason").isNull(), F.col("event")).alias("event"))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected group-log lines per object and reason."""
    parsed = parse_group_log(landing(spark, tables_dir))
    return (
        parsed.where(F.col("status") == F.lit(STATUS_REJECTED))
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group-log object: input lines, accepted lines and rejected lines, in one pass."""
    parsed = parse_group_log(landing(spark, tables_dir))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
    )


def side_feeds_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the users, groups and dialogs feeds, with their feed and origin.

    A row has the columns of all three feeds; those of the other feeds are NULL.
    """
    lines = landing(spark, tables_dir)
    users, groups, dialogs = (side_feed_table(lines, feed).select(F.lit(feed).alias("feed"), "*") for feed in SIDE_FEEDS)
    return users.unionByName(groups, allowMissingColumns=True).unionByName(dialogs, allowMissingColumns=True)


def all_side_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all users, groups and dialogs objects, early and late."""
    columns = ("file_name", "line_no", "line")
    return landing(spark, tables_dir).select(*columns).unionByName(read(spark, tables_dir, "side_feed_lines").select(*columns))


def side_feed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three feeds into typed tables and tables of refused lines; every stored row, with its feed."""
    written = load_side_feeds(spark, all_side_feed_lines(spark, tables_dir), fresh_folder(spark, "side-feeds"))
    types = side_feed_fields()
    order = ("id", "chat_name", "country", "age", "admin_id", "group_name", "is_private", "registration_dt")
    order += ("message_id", "message_ts", "message_from", "message_to", "message", "message_group")
    columns = {"file_name": "string", "line_no": "bigint", "reason": "string", "line": "string"} | {n: types[n] for n in order}
    parts = []
    for table in written.columns:
        rows = written.read(spark, table)
        there = (F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items())
        parts.append(rows.select(F.lit(table.removesuffix("_rej")).alias("feed"), *there))
    return union_all(parts)


def side_feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and refused lines of the users, groups and dialogs feeds, for feed monitoring."""
    lines = landing(spark, tables_dir)
    parts = []
    for feed in SIDE_FEEDS:
        parsed = parse_side_feed(lines, feed)
        parts.append(
            parsed.groupBy(F.lit(feed).alias("feed"), "status", "reason").agg(F.count(F.lit(1)).alias("line_count"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of the same results ------------------------------------------------

_INT_OK = "({f} IS NULL OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL))"
_TS_PATTERN = (
    "[0-9]{{4}}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{{1,6}})?"
)
_TS_OK = (
    "({f} IS NULL OR (regexp_full_match({f}, '" + _TS_PATTERN + "') "
    "AND TRY_CAST({f} AS TIMESTAMP) IS NOT NULL AND substr({f}, 1, 4) <> '0000'))"
)


def parsed_group_log_sql(on_overlong: str = "truncate") -> str:
    """DuckDB query: every group-log line with ``reason`` (NULL if accepted) and typed fields."""
    too_long = "WHEN length(f4) > 50 THEN 'too_long'" if on_overlong == "reject" else ""
    ints = " AND ".join(_INT_OK.format(f=f) for f in ("f1", "f2", "f3"))
    return f"""
WITH split AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS p
  FROM landing_lines WHERE starts_with(file_name, 'group_log_')
), fields AS (
  SELECT file_name, line_no, line, len(p) AS n,
         NULLIF(p[1], '') AS f1, NULLIF(p[2], '') AS f2, NULLIF(p[3], '') AS f3,
         NULLIF(p[4], '') AS f4, NULLIF(p[5], '') AS f5
  FROM split
), checked AS (
  SELECT *, CASE WHEN n <> 5 THEN 'field_count'
                 WHEN f1 IS NULL THEN 'not_null'
                 WHEN NOT ({ints}) THEN 'bad_integer'
                 {too_long}
                 WHEN NOT {_TS_OK.format(f="f5")} THEN 'bad_timestamp'
            END AS reason
  FROM fields
)
SELECT file_name, line_no, line, reason,
       CASE WHEN reason IS NULL THEN CAST(f1 AS BIGINT) END AS group_id,
       CASE WHEN reason IS NULL THEN CAST(f2 AS BIGINT) END AS user_id,
       CASE WHEN reason IS NULL THEN CAST(f3 AS BIGINT) END AS user_id_from,
       CASE WHEN reason IS NULL THEN substr(f4, 1, 50) END AS event,
       CASE WHEN reason IS NULL THEN CAST(f5 AS TIMESTAMP) END AS datetime
FROM checked"""


LANDING_READ_SQL = """
SELECT regexp_extract(file_name, '^(.*)_[^_]*$', 1) AS feed, file_name, line_no, line
FROM landing_lines
WHERE regexp_extract(file_name, '^(.*)_[^_]*$', 1) IN ('group_log', 'users', 'groups', 'dialogs')"""

LANDING_FEED_COUNTS_SQL = f"""
SELECT feed, file_name, count(*) AS line_count, max(length(line)) AS max_line_chars
FROM ({LANDING_READ_SQL}) GROUP BY feed, file_name"""

CSV_LOAD_SQL = f"""
SELECT file_name, line_no, group_id, user_id, user_id_from, event, datetime
FROM ({parsed_group_log_sql()}) WHERE reason IS NULL"""

CSV_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({parsed_group_log_sql()}) WHERE reason IS NOT NULL"""

CSV_LOAD_HEADER_SKIP_SQL = f"""
SELECT file_name, line_no, group_id, user_id, user_id_from, event, datetime
FROM ({parsed_group_log_sql()})
WHERE reason IS NULL
  AND NOT (line_no = 1
           AND regexp_replace(line, '^' || chr(65279), '') = 'group_id,user_id,user_id_from,event,datetime')"""

CSV_LOAD_REJECT_OVERLONG_SQL = f"""
SELECT file_name, line_no, reason, event FROM ({parsed_group_log_sql("reject")})"""

REJECT_SUMMARY_SQL = f"""
SELECT file_name, reason, count(*) AS line_count
FROM ({parsed_group_log_sql()}) WHERE reason IS NOT NULL GROUP BY file_name, reason"""

LOAD_RECONCILIATION_SQL = f"""
SELECT file_name, count(*) AS input_lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines
FROM ({parsed_group_log_sql()}) GROUP BY file_name"""
