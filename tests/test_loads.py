"""Loads that write: full rebuild, strict refusal, incremental replays and ordered batches."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from vaultline.jobs.loads import time_batches
from vaultline.model import LOG_COLUMNS, VAULT
from vaultline.operators import vault as V
from vaultline.plans import vault_load
from vaultline.plans.vault_load import (
    UnresolvedRowsError,
    append_to_table,
    load_in_batches,
    load_incremental,
    read_vault,
    refresh_vault,
    stored_counts,
)

LOAD_DT = dt.datetime(2024, 7, 1)
MASK = (1 << 63) - 1


def hk(*parts) -> int | None:
    if any(p is None for p in parts):
        return None
    text = "|".join(str(p) for p in parts)
    return int(hashlib.md5(text.encode()).hexdigest()[:16], 16) & MASK


def _log(spark, rows):
    return spark.createDataFrame(rows, "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz")


T = dt.datetime
# Made-up activity: group 1 is created, group 2 never is, a NULL user acts, a row repeats.
LOG = [
    (1, 10, None, "create", T(2024, 1, 1)),
    (1, 11, 10, "add", T(2024, 1, 2)),
    (1, 11, 10, "add", T(2024, 1, 2)),
    (1, None, None, "leave", T(2024, 1, 3)),
    (2, 12, None, "add", T(2024, 1, 4)),
]


def test_full_refresh_quarantines_and_counts(spark, scratch):
    counts = refresh_vault(spark, _log(spark, LOG), scratch, LOAD_DT, on_unresolved="quarantine")
    assert counts == {"h_users": 3, "h_groups": 1, "l_user_group_activity": 2, "s_auth_history": 2, "quarantine": 2}
    vault = read_vault(spark, scratch)
    link = {r.hk_l_user_group_activity for r in vault["l_user_group_activity"].collect()}
    assert link == {hk(hk(10), hk(1)), hk(hk(11), hk(1))}
    assert vault["h_users"].where(F.col("load_dt") != F.lit(LOAD_DT)).count() == 0


def test_strict_refresh_refuses_and_leaves_tables_untouched(spark, scratch):
    refresh_vault(spark, _log(spark, LOG[:3]), scratch, LOAD_DT, on_unresolved="fail")
    before = stored_counts(spark, scratch)
    with pytest.raises(UnresolvedRowsError) as err:
        refresh_vault(spark, _log(spark, LOG), scratch, dt.datetime(2024, 8, 1), on_unresolved="fail")
    assert err.value.counts == {"null_user": 1, "unknown_group": 1}
    assert stored_counts(spark, scratch) == before
    assert read_vault(spark, scratch)["h_users"].select("load_dt").distinct().collect()[0][0] == LOAD_DT


def test_rerun_gives_same_rows(spark, scratch):
    refresh_vault(spark, _log(spark, LOG), scratch, LOAD_DT, on_unresolved="quarantine")
    first = {k: sorted(map(tuple, v.collect())) for k, v in read_vault(spark, scratch).items()}
    refresh_vault(spark, _log(spark, LOG), scratch, LOAD_DT, on_unresolved="quarantine")
    second = {k: sorted(map(tuple, v.collect())) for k, v in read_vault(spark, scratch).items()}
    assert first == second


def test_incremental_replay_adds_nothing_and_keeps_load_times(spark, scratch):
    first = load_incremental(spark, _log(spark, LOG), scratch, LOAD_DT)
    assert first["h_users"] == 3 and first["s_auth_history"] == 2 and first["quarantine"] == 2
    again = load_incremental(spark, _log(spark, LOG), scratch, dt.datetime(2024, 9, 1))
    assert again == {"h_users": 0, "h_groups": 0, "l_user_group_activity": 0, "s_auth_history": 0, "quarantine": 2}
    times = read_vault(spark, scratch)["h_users"].select("load_dt").distinct().collect()
    assert [r[0] for r in times] == [LOAD_DT]


def test_single_tables_take_new_rows_once(spark, scratch):
    for spec in VAULT:
        assert append_to_table(spark, _log(spark, LOG[:1]), scratch, spec, LOAD_DT).count() == 1
    later = dt.datetime(2024, 9, 1)
    added = {s.name: append_to_table(spark, _log(spark, LOG), scratch, s, later).collect() for s in VAULT}
    assert {r.user_id for r in added["h_users"]} == {11, 12} and added["h_groups"] == []
    assert [r.hk_l_user_group_activity for r in added["l_user_group_activity"]] == [hk(hk(11), hk(1))]
    assert [(r.event, r.load_dt) for r in added["s_auth_history"]] == [("add", later)]
    assert all(append_to_table(spark, _log(spark, LOG), scratch, s, later).isEmpty() for s in VAULT)
    users = {(r.user_id, r.load_dt) for r in read_vault(spark, scratch)["h_users"].collect()}
    assert users == {(10, LOAD_DT), (11, later), (12, later)}


def test_held_rows_resolve_when_their_group_arrives(spark, scratch):
    load_incremental(spark, _log(spark, LOG), scratch, LOAD_DT)
    later = [(2, 13, None, "create", T(2024, 2, 1))]
    added = load_incremental(spark, _log(spark, later), scratch, LOAD_DT)
    # The held row of user 12 in group 2 now resolves; the NULL-user row stays held.
    assert added["l_user_group_activity"] == 2
    assert added["s_auth_history"] == 2
    assert added["quarantine"] == 1


def test_satellite_new_row_test_treats_null_inviters_as_equal(spark, scratch):
    rows = [(1, 10, None, "create", T(2024, 1, 1)), (1, 11, None, "add", None)]
    load_incremental(spark, _log(spark, rows), scratch, LOAD_DT)
    again = load_incremental(spark, _log(spark, rows), scratch, LOAD_DT)
    assert again["s_auth_history"] == 0


def _brute_force_batches(batches):
    """Cumulative sizes of an ordered batch load, computed in plain Python."""
    users, groups, links, sats = set(), set(), set(), set()
    held: list[tuple] = []
    sizes = []
    for batch in batches:
        users |= {hk(r[1]) for r in batch if r[1] is not None}
        before = set(groups)
        groups_rows = {(r[0], r[4]) for r in batch if r[3] == "create" and hk(r[0]) not in before}
        groups |= {hk(g) for g, _ in groups_rows}
        sizes_groups = len(groups_rows)
        candidates = batch + held
        resolved = [r for r in candidates if r[1] is not None and hk(r[0]) in groups]
        held = [r for r in candidates if not (r[1] is not None and hk(r[0]) in groups)]
        links |= {hk(hk(r[1]), hk(r[0])) for r in resolved}
        sats |= {(hk(hk(r[1]), hk(r[0])), r[2], r[3], r[4]) for r in resolved}
        sizes.append((len(users), sizes_groups, len(links), len(sats), len(held)))
    return sizes


def test_ordered_batches_match_brute_force(spark, scratch, small_tables):
    log = spark.read.parquet(f"{small_tables}/group_log.parquet").select(*LOG_COLUMNS)
    batches = time_batches(log)
    sizes = load_in_batches(spark, batches, scratch, LOAD_DT)
    py_batches = [[tuple(r) for r in b.collect()] for b in batches]
    expected = _brute_force_batches(py_batches)
    group_total = 0
    for got, want in zip(sizes, expected, strict=True):
        group_total += want[1]
        assert (got["h_users"], got["h_groups"], got["l_user_group_activity"], got["s_auth_history"], got["unresolved"]) == (
            want[0],
            group_total,
            want[2],
            want[3],
            want[4],
        )


def test_small_batch_probes_stored_tables_without_shuffling_them(spark, scratch):
    from vaultline.model import S_AUTH_HISTORY
    from vaultline.operators import vault as V
    from vaultline.plans.tables import partition_column, read_table

    refresh_vault(spark, _log(spark, LOG), scratch, LOAD_DT, on_unresolved="quarantine")
    stored_users = read_vault(spark, scratch)["h_users"]
    batch = _log(spark, [(1, 99, None, "add", T(2024, 1, 9))])
    new_users = V.new_by_key_probing(V.hub_users(batch, LOAD_DT), stored_users, "hk_user_id")
    plan = new_users._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert [r.user_id for r in new_users.collect()] == [99]

    stored_sat = read_table(spark, scratch, S_AUTH_HISTORY, with_partition=True)
    known = V.known_group_keys(batch, read_vault(spark, scratch)["h_groups"])
    candidates = V.satellite_rows(batch, known, LOAD_DT)
    fresh = V.new_satellite_rows_pruned(
        candidates, stored_sat, date_column=partition_column(S_AUTH_HISTORY), dates=[dt.date(2024, 1, 9)]
    )
    sat_plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in sat_plan and "2024-01-09" in sat_plan
    assert fresh.count() == 1


def test_incremental_after_full_refresh_retries_its_quarantine(spark, scratch):
    refresh_vault(spark, _log(spark, LOG), scratch, LOAD_DT, on_unresolved="quarantine")
    later = [(2, 13, None, "create", T(2024, 2, 1))]
    added = load_incremental(spark, _log(spark, later), scratch, LOAD_DT)
    # User 12's row in group 2 was quarantined by the rebuild and resolves now.
    assert added["l_user_group_activity"] == 2
    assert added["s_auth_history"] == 2
    assert added["quarantine"] == 1


def test_every_held_row_arrives_once_its_group_is_created(spark, scratch):
    refresh_vault(spark, _log(spark, LOG), scratch, LOAD_DT, on_unresolved="quarantine")
    for user in (20, 21):
        load_incremental(spark, _log(spark, [(2, user, None, "add", T(2024, 1, 5))]), scratch, LOAD_DT)
    create = _log(spark, [(2, 13, None, "create", T(2024, 2, 1))])
    added = load_incremental(spark, create, scratch, LOAD_DT)
    assert added["s_auth_history"] == 4 and added["quarantine"] == 1
    links = {r[0] for r in read_vault(spark, scratch)["l_user_group_activity"].select("hk_l_user_group_activity").collect()}
    assert {hk(hk(u), hk(2)) for u in (12, 13, 20, 21)} <= links
    again = load_incremental(spark, create, scratch, LOAD_DT)
    assert again == {"h_users": 0, "h_groups": 0, "l_user_group_activity": 0, "s_auth_history": 0, "quarantine": 1}


def test_large_and_small_batches_give_the_same_vault(spark, tmp_path, monkeypatch):
    """Late creations, resent rows and repeated loads, with every batch taken as few rows and as many."""
    day = [dt.datetime(2022, m, 1) for m in range(1, 7)]
    first = [(1, 10, None, "create", day[0]), (1, 11, 10, "add", day[0]), (2, 10, None, "add", day[0]), (3, None, None, "add", day[1])]
    second = [(2, 12, None, "create", day[2]), (2, 10, None, "add", day[0]), (1, 11, 10, "add", day[0]), (1, 12, None, "add", None)]
    columns = "group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz"
    batches = [spark.createDataFrame(rows, columns) for rows in (first, second, second)]
    joins = []
    monkeypatch.setattr(V, "new_by_key_probing", lambda *a, f=V.new_by_key_probing: joins.append(a[2]) or f(*a))
    for few_rows in (10, -1):
        monkeypatch.setattr(vault_load, "FEW_ROWS", few_rows)
        joins.clear()
        sizes = vault_load.load_in_batches(spark, batches, str(tmp_path / str(few_rows)), LOAD_DT)
        found = [tuple(s[n] for n in ("h_users", "h_groups", "l_user_group_activity", "s_auth_history", "unresolved")) for s in sizes]
        assert found == [(2, 1, 2, 2, 2), (3, 2, 5, 5, 1), (3, 2, 5, 5, 1)]
        # Many rows are not computed a second time to probe the stored tables.
        assert bool(joins) == (few_rows > 0)


def test_a_log_of_one_period_is_one_batch(spark):
    log = spark.createDataFrame([(dt.datetime(2022, 1, 5),), (None,)], "datetime timestamp_ntz")
    assert [batch.count() for batch in time_batches(log, [])] == [2]
