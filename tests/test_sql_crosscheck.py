"""Every job with a SQL statement gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import pytest

from vaultline.jobs import ingest, layout, loads, quality, vault

# (job, DuckDB statement) for the jobs whose result SQL states exactly.
PAIRS = {
    "landing_read": (ingest.landing_read, ingest.LANDING_READ_SQL),
    "landing_feed_counts": (ingest.landing_feed_counts, ingest.LANDING_FEED_COUNTS_SQL),
    "csv_load": (ingest.csv_load, ingest.CSV_LOAD_SQL),
    "csv_rejects": (ingest.csv_rejects, ingest.CSV_REJECTS_SQL),
    "csv_load_header_skip": (ingest.csv_load_header_skip, ingest.CSV_LOAD_HEADER_SKIP_SQL),
    "csv_load_reject_overlong": (ingest.csv_load_reject_overlong, ingest.CSV_LOAD_REJECT_OVERLONG_SQL),
    "reject_summary": (ingest.reject_summary, ingest.REJECT_SUMMARY_SQL),
    "load_reconciliation": (ingest.load_reconciliation, ingest.LOAD_RECONCILIATION_SQL),
    "hash_keys": (vault.business_keys, vault.HASH_KEY_SQL),
    "pair_keys": (vault.pair_keys, vault.HASH_KEY_COMPOSITE_SQL),
    "hub_users": (vault.hub_users, vault.HUB_USERS_SQL),
    "hub_groups": (vault.hub_groups, vault.HUB_GROUPS_SQL),
    "hub_groups_earliest": (vault.hub_groups_earliest, vault.HUB_GROUPS_EARLIEST_SQL),
    "link_user_group": (vault.link_user_group, vault.LINK_USER_GROUP_SQL),
    "sat_auth_history": (vault.sat_auth_history, vault.SAT_AUTH_HISTORY_SQL),
    "quarantine_unresolved": (vault.quarantine_unresolved, vault.QUARANTINE_UNRESOLVED_SQL),
    "hub_users_incremental": (vault.hub_users_incremental, vault.HUB_USERS_INCREMENTAL_SQL),
    "hub_groups_incremental": (vault.hub_groups_incremental, vault.HUB_GROUPS_INCREMENTAL_SQL),
    "link_incremental": (vault.link_incremental, vault.LINK_INCREMENTAL_SQL),
    "sat_incremental": (vault.sat_incremental, vault.SAT_INCREMENTAL_SQL),
    "filter_event": (vault.filter_event, vault.FILTER_EVENT_SQL),
    "distinct_rows": (vault.distinct_rows, vault.DISTINCT_ROWS_SQL),
    "duplicate_log_rows": (vault.duplicate_log_rows, vault.DUPLICATE_LOG_ROWS_SQL),
    "hub_lookup": (vault.hub_lookup, vault.HUB_LOOKUP_SQL),
    "link_lookup": (vault.link_lookup, vault.LINK_LOOKUP_SQL),
    "user_group_event_history": (vault.user_group_event_history, vault.USER_GROUP_EVENT_HISTORY_SQL),
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_primary_key": (quality.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_key": (quality.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    "check_length": (quality.check_length, quality.CHECK_LENGTH_SQL),
    "vault_integrity_report": (quality.vault_integrity_report, quality.VAULT_INTEGRITY_REPORT_SQL),
    "row_counts": (quality.row_counts, quality.ROW_COUNTS_SQL),
    "groups_created_twice": (quality.groups_created_twice, quality.GROUPS_CREATED_TWICE_SQL),
    "groups_without_create": (quality.groups_without_create, quality.GROUPS_WITHOUT_CREATE_SQL),
    "events_before_create": (quality.events_before_create, quality.EVENTS_BEFORE_CREATE_SQL),
    "unknown_inviters": (quality.unknown_inviters, quality.UNKNOWN_INVITERS_SQL),
    "hash_collision_check": (quality.hash_collision_check, quality.HASH_COLLISION_CHECK_SQL),
    "vault_reconcile": (quality.vault_reconcile, quality.VAULT_RECONCILE_SQL),
    "hot_key_report": (quality.hot_key_report, quality.HOT_KEY_REPORT_SQL),
    "stage_refresh": (loads.stage_refresh, loads.STAGE_REFRESH_SQL),
    "vault_refresh": (loads.vault_refresh, loads.VAULT_REFRESH_SQL),
    "vault_refresh_strict": (loads.vault_refresh_strict, loads.VAULT_REFRESH_STRICT_SQL),
    "stage_and_vault_refresh": (loads.stage_and_vault_refresh, loads.STAGE_AND_VAULT_REFRESH_SQL),
    "calendar_tier": (layout.calendar_tier, layout.CALENDAR_TIER_SQL),
    "compact_by_age": (layout.compact_by_age, layout.COMPACT_BY_AGE_SQL),
    "compact_vault_tables": (layout.compact_vault_tables, layout.COMPACT_VAULT_TABLES_SQL),
    "write_partitioned": (layout.write_partitioned, layout.WRITE_PARTITIONED_SQL),
    "write_bucketed": (layout.write_bucketed, layout.WRITE_BUCKETED_SQL),
    "write_sorted": (layout.write_sorted, layout.WRITE_SORTED_SQL),
}

# Write jobs are slow on many tiny partitions; they run on the smallest tables only.
WRITE_JOBS = {
    "stage_refresh", "vault_refresh", "vault_refresh_strict", "stage_and_vault_refresh",
    "compact_by_age", "compact_vault_tables", "write_partitioned", "write_bucketed", "write_sorted",
}


def _norm(v):
    if isinstance(v, float | decimal.Decimal):
        return round(float(v), 9)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def _duck(tables_dir):
    con = duckdb.connect()
    for f in glob.glob(f"{tables_dir}/*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


@pytest.fixture(scope="module")
def duck_small(small_tables):
    return _duck(small_tables)


@pytest.fixture(scope="module")
def duck_odd(odd_tables):
    return _duck(odd_tables)


def _compare(spark, tables_dir, con, name):
    job, sql = PAIRS[name]
    df = job(spark, tables_dir)
    got = _sorted([tuple(_norm(v) for v in r) for r in df.collect()])
    rel = con.sql(sql)
    want = _sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert got == want


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql_on_small_tables(spark, small_tables, duck_small, name):
    _compare(spark, small_tables, duck_small, name)


@pytest.mark.parametrize("name", sorted(set(PAIRS) - WRITE_JOBS))
def test_matches_sql_on_odd_tables(spark, odd_tables, duck_odd, name):
    _compare(spark, odd_tables, duck_odd, name)
