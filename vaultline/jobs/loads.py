"""Load jobs that write: staging refresh, vault rebuilds, incremental and batched loads.

Each job writes into a new folder under the session's shared work folder (see
:mod:`vaultline.config`) and returns a report. Table sizes are the row counts observed
while writing, so a report costs no extra pass over the stored tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.config import fresh_folder
from vaultline.functions.keys import hash_key
from vaultline.jobs.ingest import parsed_group_log_sql as _parsed_sql
from vaultline.jobs.common import AS_OF, REPORT_LOAD_DT, REPORT_LOAD_SRC, existing_vault, read, union_all
from vaultline.jobs.vault import group_log
from vaultline.model import COLUMN_TYPES, H_GROUPS, H_USERS, L_USER_GROUP, LOG_COLUMNS, VAULT
from vaultline.operators.vault import REASON_UNKNOWN_GROUP
from vaultline.plans import layout as Y
from vaultline.plans.bucketed import BucketedVault, separate_collisions
from vaultline.plans.held import HeldRows
from vaultline.plans.published import refresh_named_vault
from vaultline.plans.side_load import load_side_vault
from vaultline.plans.staging import STAGING_TABLE, load_side_feeds, refresh_staging
from vaultline.plans.tables import table_path
from vaultline.plans.vault_load import (
    REPORT_NAMES,
    UnresolvedRowsError,
    load_in_batches,
    load_incremental,
    refresh_vault,
)


def counts_report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """``table_name, row_count`` from the row counts observed while the tables were written."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "table_name string, row_count bigint")


def stage_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace staging and rejects from the group-log landing lines; report both sizes."""
    staged = refresh_staging(spark, read(spark, tables_dir, "landing_lines"), fresh_folder(spark, "staging"))
    return counts_report(spark, staged.counts)


def vault_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the vault from staging, quarantining unresolved rows; report table sizes."""
    root = fresh_folder(spark, "vault")
    counts = refresh_vault(
        spark, group_log(spark, tables_dir), root, REPORT_LOAD_DT, REPORT_LOAD_SRC, on_unresolved="quarantine"
    )
    return counts_report(spark, counts)


def vault_refresh_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the vault only if every staging row resolves; report unresolved rows by reason.

    When rows are unresolved the rebuild is refused before anything is written and the
    report lists them; otherwise the rebuild runs and the report is empty.
    """
    root = fresh_folder(spark, "vault")
    unresolved: dict[str, int] = {}
    try:
        refresh_vault(spark, group_log(spark, tables_dir), root, REPORT_LOAD_DT, REPORT_LOAD_SRC, on_unresolved="fail")
    except UnresolvedRowsError as err:
        unresolved = err.counts
    return spark.createDataFrame(list(unresolved.items()), "reason string, row_count bigint")


def stage_and_vault_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging refresh, then a full vault rebuild from the staging just written."""
    root = fresh_folder(spark, "warehouse")
    staged = refresh_staging(spark, read(spark, tables_dir, "landing_lines"), f"{root}/staging")
    log = staged.read(spark, STAGING_TABLE)
    loaded = refresh_vault(spark, log, f"{root}/vault", REPORT_LOAD_DT, REPORT_LOAD_SRC, on_unresolved="quarantine")
    return counts_report(spark, staged.counts | loaded)


# The names that the vault with one row per group is read by.
EARLIEST_NAMES = {name: f"earliest_{name}" for name in REPORT_NAMES}


def vault_refresh_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the named vault whose groups have one hub row each, at their earliest creation.

    Returns every row of its four tables, read back by name, with ``table_name``.
    """
    root = fresh_folder(spark, "earliest-vault")
    log = group_log(spark, tables_dir)
    refresh_named_vault(
        spark, log, root, EARLIEST_NAMES, REPORT_LOAD_DT, REPORT_LOAD_SRC, on_unresolved="quarantine", dedupe="earliest"
    )
    columns = ["hk_user_id", "user_id", "hk_group_id", "group_id", "registration_dt", "hk_l_user_group_activity"]
    columns += ["user_id_from", "event", "event_dt", "load_dt", "load_src"]
    return union_all(
        [
            spark.table(EARLIEST_NAMES[spec.name]).select(
                F.lit(spec.name).alias("table_name"),
                *(F.col(c) if c in spec.columns else F.lit(None).cast(COLUMN_TYPES[c]).alias(c) for c in columns),
            )
            for spec in VAULT
        ]
    )


def vault_rollup_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the existing vault up by age, load staging into it, and count old and new rows per period."""
    root = fresh_folder(spark, "rolled-up-vault")
    stored = existing_vault(spark, tables_dir)
    for spec in VAULT:
        Y.compact_by_age(stored[spec.name].select(*spec.columns), table_path(root, spec.name), spec.partition_source, AS_OF)

    def periods() -> DataFrame:
        return union_all(
            [Y.period_counts(spark, table_path(root, s.name), AS_OF).withColumn("table_name", F.lit(s.name)) for s in VAULT]
        )

    before = periods().checkpoint()
    load_incremental(spark, group_log(spark, tables_dir), root, REPORT_LOAD_DT, REPORT_LOAD_SRC)
    both = periods().withColumn("kept", F.lit(0).cast("long")).unionByName(
        before.withColumns({"kept": F.col("row_count"), "row_count": F.lit(0).cast("long")})
    )
    return both.groupBy("table_name", "tier", "period").agg(
        F.sum("kept").alias("kept_rows"), (F.sum("row_count") - F.sum("kept")).alias("added_rows")
    )


def incremental_load_report(
    spark: SparkSession, log: DataFrame, root: str, load_dt: dt.datetime = REPORT_LOAD_DT
) -> DataFrame:
    """Append the new rows of ``log`` to the vault under ``root``; rows added per table."""
    added = load_incremental(spark, log, root, load_dt, REPORT_LOAD_SRC)
    return spark.createDataFrame([(name, int(added[name])) for name in REPORT_NAMES], "table_name string, rows_added bigint")


def vault_distributed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the existing vault in buckets by key, load staging into it, and count each user's old and new groups.

    Staging rows whose user or group shares its hash key with another one are set aside first.
    """
    root, run = fresh_folder(spark, "vault-by-key"), uuid.uuid4().hex[:8]
    names = {spec.name: f"{spec.name}_by_key_{run}" for spec in VAULT}
    vault = BucketedVault.store(existing_vault(spark, tables_dir), root, names)

    def links() -> DataFrame:
        return vault.read(L_USER_GROUP).groupBy("hk_user_id").agg(F.count(F.lit(1)).alias("links"))

    before = links().checkpoint()
    log = separate_collisions(group_log(spark, tables_dir), vault.read(H_USERS), vault.read(H_GROUPS), root)
    load_incremental(spark, log, root, REPORT_LOAD_DT, REPORT_LOAD_SRC, vault=vault)
    users = vault.read(H_USERS).select("hk_user_id").distinct()
    both = users.join(before.withColumnRenamed("links", "kept_links"), "hk_user_id", "left").join(links(), "hk_user_id", "left")
    both = both.na.fill(0, ["kept_links", "links"])
    return both.select("hk_user_id", "kept_links", (F.col("links") - F.col("kept_links")).alias("added_links"))


def quarters(log: DataFrame) -> list[dt.date]:
    """The calendar quarters of the log by their first days."""
    return sorted(r["q"] for r in log.select(F.trunc("datetime", "quarter").alias("q")).distinct().collect() if r["q"])


def held_rows_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staging quarter by quarter; every row ever held, when and why, and when it was released."""
    root = fresh_folder(spark, "quarterly-vault")
    log = group_log(spark, tables_dir)
    found = quarters(log) or [REPORT_LOAD_DT.date()]
    # Split by plain bounds on the time, so that each load reads only the parts of the log that may hold its rows.
    for day, batch in zip(found, time_batches(log, [dt.datetime(d.year, d.month, 1) for d in found[1:]]), strict=True):
        load_incremental(spark, batch, root, REPORT_LOAD_DT, REPORT_LOAD_SRC, load_name=day.isoformat())
    held = HeldRows(spark, root)
    rows = held.log().groupBy(*LOG_COLUMNS, "reason", "load_name").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("hk_group_id", F.when(F.col("reason") == REASON_UNKNOWN_GROUP, hash_key("group_id")))
    released = held.releases().groupBy("hk_group_id").agg(F.min("load_name").alias("released"))
    return rows.join(released, "hk_group_id", "left").select(
        *LOG_COLUMNS,
        "copies",
        "reason",
        F.col("load_name").cast("date").alias("held_quarter"),
        F.col("released").cast("date").alias("released_quarter"),
    )


def side_feeds_report(spark: SparkSession, lines: DataFrame, root: str, load_dt: dt.datetime = REPORT_LOAD_DT) -> DataFrame:
    """Parse the side feeds among ``lines`` into typed tables, then load these into the vault under ``root``."""
    typed = load_side_feeds(spark, lines, f"{root}/side-feeds")
    feeds = (typed.read(spark, feed) for feed in ("users", "groups", "dialogs"))
    added = load_side_vault(spark, *feeds, root, load_dt, REPORT_LOAD_SRC)
    return spark.createDataFrame(list(added.items()), "table_name string, rows_added bigint")


# Time boundaries of the three ordered batches: before 2022, before mid-2023, the rest.
BATCH_BOUNDS = (dt.datetime(2022, 1, 1), dt.datetime(2023, 7, 1))


def time_batches(log: DataFrame, bounds=BATCH_BOUNDS) -> list[DataFrame]:
    """Split the log by time into ordered batches; NULL times go to the last batch."""
    ts = F.col("datetime")
    batches = []
    lower = None
    for b in bounds:
        cond = ts < F.lit(b)
        if lower is not None:
            cond = cond & (ts >= F.lit(lower))
        batches.append(log.where(cond))
        lower = b
    batches.append(log if lower is None else log.where(ts.isNull() | (ts >= F.lit(lower))))
    return batches


def vault_batches_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staging into an empty vault in three time-ordered batches; sizes after each."""
    root = fresh_folder(spark, "batched-vault")
    sizes = load_in_batches(spark, time_batches(group_log(spark, tables_dir)), root, REPORT_LOAD_DT, REPORT_LOAD_SRC)
    rows = [
        (i, name, int(counts[name]))
        for i, counts in enumerate(sizes, start=1)
        for name in ("h_users", "h_groups", "l_user_group_activity", "s_auth_history", "unresolved")
    ]
    return spark.createDataFrame(rows, "batch int, table_name string, row_count bigint")


# DuckDB statements of the same results ------------------------------------------------

STAGE_REFRESH_SQL = f"""
SELECT CASE WHEN reason IS NULL THEN 'group_log' ELSE 'group_log_rej' END AS table_name, count(*) AS row_count
FROM ({_parsed_sql()}) GROUP BY 1"""


def _vault_counts_sql(log: str) -> str:
    return f"""
WITH log AS ({log}),
known AS (SELECT DISTINCT group_id FROM log WHERE event = 'create')
SELECT 'h_users' AS table_name, count(DISTINCT user_id) AS row_count FROM log
UNION ALL SELECT 'h_groups', count(*) FROM (SELECT DISTINCT group_id, datetime FROM log WHERE event = 'create')
UNION ALL SELECT 'l_user_group_activity', count(*) FROM (
  SELECT DISTINCT user_id, group_id FROM log WHERE user_id IS NOT NULL AND group_id IN (SELECT group_id FROM known))
UNION ALL SELECT 's_auth_history', count(*) FROM (
  SELECT DISTINCT user_id, group_id, user_id_from, event, datetime FROM log
  WHERE user_id IS NOT NULL AND group_id IN (SELECT group_id FROM known))
UNION ALL SELECT 'quarantine', count(*) FROM log
  WHERE user_id IS NULL OR group_id NOT IN (SELECT group_id FROM known)"""


VAULT_REFRESH_SQL = _vault_counts_sql("SELECT * FROM group_log")

VAULT_REFRESH_STRICT_SQL = """
SELECT CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'unknown_group' END AS reason, count(*) AS row_count
FROM group_log
WHERE user_id IS NULL OR group_id NOT IN (SELECT group_id FROM group_log WHERE event = 'create')
GROUP BY 1"""

STAGE_AND_VAULT_REFRESH_SQL = (
    f"SELECT * FROM ({STAGE_REFRESH_SQL}) UNION ALL SELECT * FROM ("
    + _vault_counts_sql(
        f"SELECT group_id, user_id, user_id_from, event, datetime FROM ({_parsed_sql()}) WHERE reason IS NULL"
    )
    + ")"
)
