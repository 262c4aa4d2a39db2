"""Loading the vault: full rebuild, incremental append and ordered batches.

Full rebuild (the default mode) empties and rewrites the four tables from the log, hubs
first, then the link, then the satellite, plus a quarantine side table of unresolved log
rows. Everything that can refuse the load is checked before the first write, so a refused
load leaves every table as it was.

Incremental loads append only rows whose key (or, for the satellite, whose whole payload,
NULLs equal) is not yet stored; existing rows keep their ``load_dt``, and a replay adds
nothing. Rows that can't resolve yet are written to a log once and taken up by the load that
brings their group (see :mod:`vaultline.plans.held`). Each write re-reads its targets, which
also cuts the lineage between loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.audit import DEFAULT_SOURCE
from vaultline.functions.keys import hash_key
from vaultline.model import GROUP_LOG, H_GROUPS, H_USERS, L_USER_GROUP, LOG_COLUMNS, S_AUTH_HISTORY, VAULT, TableSpec
from vaultline.operators import vault as V
from vaultline.plans.held import QUARANTINE_TABLE, HeldRows, hold, load_number, release, start_anew
from vaultline.plans.tables import (
    PERIOD_COLUMN,
    partition_values,
    read_parquet_or_empty,
    read_table,
    stored_partition,
    table_path,
    write_by_batch,
    write_table,
)

SERIES_TABLE = "series_groups"
# Up to this many rows are few enough to broadcast their keys or events.
FEW_ROWS = 500_000
REPORT_NAMES = (*(spec.name for spec in VAULT), QUARANTINE_TABLE)


class NullKeyError(ValueError):
    """Log rows lack a value that every vault row needs; nothing was written."""


class UnresolvedRowsError(RuntimeError):
    """A strict load found log rows that cannot resolve to both hubs; nothing was written."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        detail = ", ".join(f"{k}={v}" for k, v in sorted(counts.items()))
        super().__init__(f"refusing to load the vault: unresolved log rows ({detail})")


def refuse_null_keys(log: DataFrame) -> None:
    """Raise :class:`NullKeyError` if the log has a NULL in a required column, before any write."""
    for f in GROUP_LOG.fields:
        if f.required and not log.where(F.col(f.name).isNull()).isEmpty():
            raise NullKeyError(f"refusing to load the vault: NULL in the log's {f.name}")


def build_vault(
    log: DataFrame,
    load_dt: dt.datetime,
    load_src: str = DEFAULT_SOURCE,
    *,
    dedupe: str | None = None,
    known_keys: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The four vault tables and the quarantine rows built from ``log`` alone (no writes)."""
    known = known_keys if known_keys is not None else V.known_group_keys(log)
    return {
        H_USERS.name: V.hub_users(log, load_dt, load_src),
        H_GROUPS.name: V.hub_groups(log, load_dt, load_src, earliest=dedupe == "earliest"),
        L_USER_GROUP.name: V.link_rows(log, known, load_dt, load_src),
        S_AUTH_HISTORY.name: V.satellite_rows(log, known, load_dt, load_src),
        QUARANTINE_TABLE: V.quarantine_rows(log, known),
    }


def refresh_vault(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    load_dt: dt.datetime,
    load_src: str = DEFAULT_SOURCE,
    *,
    on_unresolved: str = "fail",
    dedupe: str | None = None,
) -> dict[str, int]:
    """Rebuild the whole vault under ``root`` from ``log``; returns rows written per table.

    ``on_unresolved='fail'`` (default) raises :class:`UnresolvedRowsError` before any
    write when a row has a NULL user or a group without a creation row;
    ``'quarantine'`` writes such rows to the quarantine table and loads the rest.
    """
    if on_unresolved not in ("fail", "quarantine"):
        raise ValueError("on_unresolved must be 'fail' or 'quarantine'")
    refuse_null_keys(log)
    # The known-group set (one row per group) feeds three outputs; checkpointing it to
    # the shared folder computes it once and keeps it if an executor is lost.
    known = V.known_group_keys(log).checkpoint()
    if on_unresolved == "fail":
        counts = {r["reason"]: r["row_count"] for r in V.unresolved_counts(log, known).collect()}
        if counts:
            raise UnresolvedRowsError(counts)
    tables = build_vault(log, load_dt, load_src, dedupe=dedupe, known_keys=known)
    written = {spec.name: write_table(tables[spec.name], root, spec, "overwrite") for spec in VAULT}
    start_anew(tables[QUARANTINE_TABLE], root)
    written[QUARANTINE_TABLE] = HeldRows(spark, root).log().count()
    return written


def read_vault(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four stored vault tables (empty where a table does not exist yet)."""
    return {spec.name: read_table(spark, root, spec) for spec in VAULT}


def distinct_dates(rows: DataFrame, ts_column: str) -> list:
    """Distinct dates of ``ts_column``, None included: one value per calendar day at most."""
    return [r["d"] for r in rows.select(F.to_date(ts_column).alias("d")).distinct().collect()]


def _series_groups(batch_groups: DataFrame, stored: DataFrame, root: str, series: str, part: int) -> DataFrame:
    """New group rows of one part of a series that together counts as one load.

    A group that the vault held before the series gets no row; one that an earlier part
    added gets a row for each further creation. Which groups the series added is written
    down before the hub, so that a repeated part finds it.
    """
    spark, path = batch_groups.sparkSession, table_path(root, SERIES_TABLE)
    own = read_parquet_or_empty(spark, path, "hk_group_id bigint, batch_id bigint, series string")
    own = own.where(F.col("series") == F.lit(series)).select("hk_group_id").distinct()
    before = stored.select("hk_group_id").distinct().join(own, "hk_group_id", "left_anti")
    added = batch_groups.select("hk_group_id").distinct().join(before, "hk_group_id", "left_anti").checkpoint()
    write_by_batch(added.withColumn("series", F.lit(series)), path, part)
    rows = batch_groups.join(added, "hk_group_id", "left_semi")
    same = (rows["hk_group_id"] == stored["hk_group_id"]) & rows["registration_dt"].eqNullSafe(stored["registration_dt"])
    return rows.join(stored, same, "left_anti")


class DatedVault:
    """The vault under one folder, its tables partitioned by date or rolled up into periods.

    Each table is listed once per load, and new rows go where its partitioning puts them.
    """

    def __init__(self, spark: SparkSession, root: str, load_dt: dt.datetime, tables: tuple[TableSpec, ...] = VAULT):
        self.root = root
        self.as_of = load_dt.date()
        self.stored = {spec.name: read_table(spark, root, spec, with_partition=True) for spec in tables}

    def read(self, spec: TableSpec) -> DataFrame:
        return self.stored[spec.name].select(*spec.columns)

    def new_rows(
        self, rows: DataFrame, spec: TableSpec, dates: list[dt.date | None] | None = None, *, few: bool = True
    ) -> DataFrame:
        """Rows that the stored table lacks; a satellite of events is read only where their ``dates`` may lie.

        For ``few`` rows the stored table is probed and stays where it is. Many rows are computed
        only once, and they stay in place if few stored ones can match them.
        """
        stored = self.stored[spec.name]
        payload = (spec.row_key, *(c for c, _ in spec.attributes))
        if not spec.primary_key and dates is not None and spec.partition_source in payload:
            stored = V.on_dates(stored, stored_partition(stored, spec), partition_values(dates))
        if not few and stored.count() <= FEW_ROWS:
            stored = F.broadcast(stored)
        if spec.primary_key:
            new_by_key = V.new_by_key_probing if few else V.new_by_key
            return new_by_key(rows, stored, spec.primary_key)
        new_by_payload = V.new_satellite_rows_pruned if few else V.new_satellite_rows
        return new_by_payload(rows, stored, payload=payload)

    def append(self, rows: DataFrame, spec: TableSpec) -> int:
        rolled_up = PERIOD_COLUMN in self.stored[spec.name].columns
        return write_table(rows, self.root, spec, "append", as_of=self.as_of if rolled_up else None)


def load_incremental(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    load_dt: dt.datetime,
    load_src: str = DEFAULT_SOURCE,
    *,
    series: str | None = None,
    part: int = 0,
    load_name: str | None = None,
    vault=None,
) -> dict[str, int]:
    """Append the new rows of ``log`` to the vault under ``root``; returns rows added.

    Hubs take new keys from ``log``. The link and satellite take resolved rows of ``log``
    plus the rows that earlier loads left unresolved, where a group is known if it is
    created in ``log`` or already in the group hub. ``quarantine`` in the result counts the
    rows unresolved after this load, earlier ones included; a row that is held already is
    not held again.

    Parts of one ``series``, such as the batches of a stream, add up to what a single load
    of all their rows gives: each part counts its rows once, however often it is repeated.
    ``load_name`` names the load in the log of held rows. ``vault`` says how the tables are
    stored; by default, as :class:`DatedVault` finds them under ``root``.
    """
    vault = vault or DatedVault(spark, root, load_dt)
    load_name = load_name if series is None else f"{series}-{part}"
    number = load_number(spark, root, load_name)
    load_name = load_name or f"load-{number}"
    held = HeldRows(spark, root, before=number)
    # The batch is read by six sub-plans; keep it for the length of this load (a lost
    # block is recomputed from its lineage).
    batch = log.select(*LOG_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        few = batch.count() <= FEW_ROWS
        refuse_null_keys(batch)
        hub = vault.read(H_GROUPS)
        known = V.known_group_keys(batch, hub).checkpoint()
        waiting = held.waiting().select(*LOG_COLUMNS).withColumn("hk_group_id", hash_key("group_id"))
        released = waiting.select("hk_group_id").distinct().join(known, "hk_group_id", "left_semi").checkpoint()
        candidates = batch.unionByName(waiting.join(released, "hk_group_id", "left_semi").select(*LOG_COLUMNS))
        unresolved = V.quarantine_rows(batch, known)
        if series is None:
            unresolved = unresolved.exceptAll(held.unresolved())
        newly_held = unresolved.checkpoint()
        dates = distinct_dates(batch, "datetime")
        groups = V.hub_groups(batch, load_dt, load_src)
        if series is None:
            groups = vault.new_rows(groups, H_GROUPS, dates, few=few)
        else:
            groups = _series_groups(groups, hub, root, series, part)
        # Rows held earlier may be of any date. Events of their groups are compared on their own, so
        # that all others are compared only with stored events of the batch's dates.
        others = known.join(released, "hk_group_id", "left_anti")
        events = vault.new_rows(V.satellite_rows(batch, others, load_dt, load_src), S_AUTH_HISTORY, dates, few=few)
        if not released.isEmpty():
            late = V.satellite_rows(candidates, released, load_dt, load_src).checkpoint()
            late_dates = distinct_dates(late, S_AUTH_HISTORY.partition_source)
            events = events.unionByName(vault.new_rows(late, S_AUTH_HISTORY, late_dates, few=late.count() <= FEW_ROWS))
        new_rows = {
            H_USERS: vault.new_rows(V.hub_users(batch, load_dt, load_src), H_USERS, dates, few=few),
            H_GROUPS: groups,
            L_USER_GROUP: vault.new_rows(V.link_rows(candidates, known, load_dt, load_src), L_USER_GROUP, dates, few=few),
            S_AUTH_HISTORY: events,
        }
        added = {spec.name: vault.append(rows, spec) for spec, rows in new_rows.items()}
        # Written last: a load that fails midway is repeated with the same held rows.
        hold(newly_held, root, number, load_name)
        release(released, root, number, load_name)
        added[QUARANTINE_TABLE] = HeldRows(spark, root).unresolved().count()
        return added
    finally:
        batch.unpersist()


def append_to_table(
    spark: SparkSession, log: DataFrame, root: str, spec: TableSpec, load_dt: dt.datetime, load_src: str = DEFAULT_SOURCE
) -> DataFrame:
    """Append to one stored vault table the rows of ``log`` that it lacks; returns these rows.

    For loads that refresh a single table; :func:`load_incremental` keeps all four in step. A
    group is known if it is created in ``log`` or in the stored group hub. Rows of the log
    that cannot resolve are passed over. Loading the same log again appends nothing.
    """
    vault = DatedVault(spark, root, load_dt, tuple({H_GROUPS.name: H_GROUPS, spec.name: spec}.values()))
    rows = build_vault(log, load_dt, load_src, known_keys=V.known_group_keys(log, vault.read(H_GROUPS)))[spec.name]
    dates = None if spec.primary_key else distinct_dates(rows, spec.partition_source)
    # Kept in the checkpoint folder: compared once, before the stored table grows.
    added = vault.new_rows(rows, spec, dates, few=log.count() <= FEW_ROWS).select(*spec.columns).checkpoint()
    vault.append(added, spec)
    return added


def stored_counts(spark: SparkSession, root: str) -> dict[str, int]:
    """Rows currently stored in each vault table."""
    return {name: df.count() for name, df in read_vault(spark, root).items()}


def load_in_batches(
    spark: SparkSession,
    batches: list[DataFrame],
    root: str,
    load_dt: dt.datetime,
    load_src: str = DEFAULT_SOURCE,
) -> list[dict[str, int]]:
    """Load ``batches`` in order, each incremental on the last; cumulative sizes after each.

    ``unresolved`` counts the rows currently held in quarantine.
    """
    # Sizes are counted once, then advanced by the rows each append observed writing.
    totals = stored_counts(spark, root)
    sizes = []
    for batch in batches:
        added = load_incremental(spark, batch, root, load_dt, load_src)
        totals = {name: totals[name] + added[name] for name in totals}
        sizes.append({**totals, "unresolved": added[QUARANTINE_TABLE]})
    return sizes
