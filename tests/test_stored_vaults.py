"""Vaults that are rolled up, named, or stored by key: loads into them, NULL keys and shared keys.

All activity is made up.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key
from vaultline.model import H_GROUPS, H_USERS, L_USER_GROUP, LOG_COLUMNS, S_AUTH_HISTORY, VAULT, ddl
from vaultline.plans.bucketed import COLLISIONS_TABLE, BucketedVault, separate_collisions
from vaultline.plans.held import HeldRows
from vaultline.plans.layout import compact_by_age
from vaultline.plans.published import load_named_vault, refresh_named_vault
from vaultline.plans.tables import PERIOD_COLUMN, partition_values, read_table, required, table_path, write_table
from vaultline.plans.vault_load import REPORT_NAMES, NullKeyError, load_incremental, read_vault, refresh_vault

T = dt.datetime
LOAD_DT = T(2024, 7, 1)
OLD = [(1, 10, None, "create", T(2021, 3, 1)), (1, 11, 10, "add", T(2024, 2, 2)), (1, 12, 10, "add", T(2024, 6, 20))]
NEW = [(1, 13, 10, "add", T(2021, 5, 5)), (1, 12, 10, "add", T(2024, 6, 20)), (1, 11, None, "leave", T(2024, 6, 21)), (1, 11, 10, "add", None)]


def _log(spark, rows):
    return spark.createDataFrame(rows, ddl(LOG_COLUMNS))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_loads_into_a_rolled_up_vault_keep_old_rows_and_find_periods(spark, scratch):
    refresh_vault(spark, _log(spark, OLD), f"{scratch}/daily", T(2022, 1, 1))
    for spec in VAULT:
        compact_by_age(read_table(spark, f"{scratch}/daily", spec), table_path(scratch, spec.name), spec.partition_source, dt.date(2024, 7, 1))
    before = _rows(read_table(spark, scratch, S_AUTH_HISTORY))
    added = load_incremental(spark, _log(spark, NEW), scratch, LOAD_DT)
    assert added == {"h_users": 1, "h_groups": 0, "l_user_group_activity": 1, "s_auth_history": 3, "quarantine": 0}
    stored = read_table(spark, scratch, S_AUTH_HISTORY, with_partition=True)
    periods = {(r.event_dt, r[PERIOD_COLUMN]) for r in stored.where(F.col("load_dt") == F.lit(LOAD_DT)).collect()}
    assert periods == {(T(2021, 5, 5), dt.date(2021, 1, 1)), (T(2024, 6, 21), dt.date(2024, 6, 21)), (None, None)}
    assert set(before) <= set(_rows(stored.drop(PERIOD_COLUMN)))
    # Three months on, June belongs to a month period; its rows still count as stored.
    again = load_incremental(spark, _log(spark, OLD + NEW), scratch, T(2024, 10, 1))
    assert set(again.values()) == {0}


def test_partition_values_cover_every_age_rule():
    assert partition_values([dt.date(2024, 5, 6), None]) == [dt.date(2024, 1, 1), dt.date(2024, 5, 1), dt.date(2024, 5, 6), None]


def test_names_read_the_vault_after_a_reload_a_failed_load_and_an_append(spark, scratch):
    names = {name: f"named_{name}" for name in REPORT_NAMES}
    for name in names.values():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    refresh_named_vault(spark, _log(spark, OLD), scratch, names, LOAD_DT)
    refresh_named_vault(spark, _log(spark, OLD[:2]), scratch, names, LOAD_DT)
    users = spark.table(names["h_users"])
    assert users.count() == 2 and spark.table(names["quarantine"]).count() == 0
    with pytest.raises(NullKeyError):
        refresh_named_vault(spark, _log(spark, [*OLD, (None, 5, None, "create", LOAD_DT)]), scratch, names, LOAD_DT)
    # A load that breaks off after the hubs were written: the user's event fails when it is read.
    broken = _log(spark, OLD).withColumn("user_id_from", F.when(F.col("user_id") == 12, F.raise_error(F.lit("lost"))).otherwise(F.col("user_id_from")).cast("bigint"))
    with pytest.raises(Exception, match="lost"):
        refresh_named_vault(spark, broken, scratch, names, LOAD_DT)
    assert spark.table(names["h_users"]).count() == 2 and spark.table(names["s_auth_history"]).count() == 2
    assert load_named_vault(spark, _log(spark, OLD), names, LOAD_DT)["h_users"] == 1
    assert spark.table(names["h_users"]).count() == 3


@pytest.mark.parametrize("spec", VAULT, ids=lambda s: s.name)
def test_a_null_key_fails_the_write_and_leaves_the_stored_rows(spark, scratch, spec):
    row = {c: LOAD_DT if c.endswith("_dt") else "s3" if c in ("load_src", "event") else 7 for c in spec.columns}
    good = spark.createDataFrame([tuple(row.values())], ddl(spec.columns))
    assert write_table(good, scratch, spec, "overwrite") == 1
    for key in spec.not_null:
        bad = spark.createDataFrame([tuple((row | {key: None}).values())], ddl(spec.columns))
        with pytest.raises(Exception, match=f"NULL in {spec.name}.{key}"):
            write_table(bad, scratch, spec, "append")
        with pytest.raises(Exception, match=f"NULL in {spec.name}.{key}"):
            required(bad, spec).collect()
    assert read_table(spark, scratch, spec).count() == 1


def test_held_rows_are_stored_once_over_many_loads(spark, scratch):
    rows = [(1, 10, None, "create", T(2024, 1, 1)), (1, None, None, "leave", None), (2, 12, None, "add", T(2024, 1, 4))]
    for _ in range(4):
        assert load_incremental(spark, _log(spark, rows), scratch, LOAD_DT)["quarantine"] == 2
    held = HeldRows(spark, scratch)
    assert held.log().count() == 2 and held.waiting().count() == 1
    assert load_incremental(spark, _log(spark, [(2, 13, None, "create", None)]), scratch, LOAD_DT)["s_auth_history"] == 2
    assert held.log().count() == 2 and held.releases().count() == 1 and _rows(held.unresolved())[0][-1] == "null_user"


def test_vault_by_key_is_loaded_in_place(spark, scratch):
    refresh_vault(spark, _log(spark, OLD), f"{scratch}/daily", T(2022, 1, 1))
    names = {spec.name: f"by_key_{spec.name}" for spec in VAULT}
    for name in names.values():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    vault = BucketedVault.store(read_vault(spark, f"{scratch}/daily"), f"{scratch}/by-key", names)
    batch = _log(spark, NEW)
    added = load_incremental(spark, batch, scratch, LOAD_DT, vault=vault)
    assert added == {"h_users": 1, "h_groups": 0, "l_user_group_activity": 1, "s_auth_history": 3, "quarantine": 0}
    assert set(load_incremental(spark, batch, scratch, LOAD_DT, vault=vault).values()) == {0}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for spec in (L_USER_GROUP, S_AUTH_HISTORY, H_USERS):
            plan = vault.new_rows(vault.read(spec).limit(5), spec)._jdf.queryExecution().executedPlan().toString()
            stored_side = plan[plan.rindex(":- " if plan.count("+- Sort") == 0 else "+- Sort") :]
            assert "LeftAnti" in plan and "Bucketed: true" in stored_side and "Exchange" not in stored_side
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_users_that_share_a_hash_key_are_set_aside(spark, scratch):
    hub = spark.createDataFrame([(99,)], "user_id bigint").select(hash_key(F.lit(11)).alias("hk_user_id"), "user_id")
    groups = spark.createDataFrame([], ddl(H_GROUPS.columns))
    for _ in range(2):
        rest = separate_collisions(_log(spark, OLD), hub, groups, scratch)
        assert {r.user_id for r in rest.collect()} == {10, 12}
        found = spark.read.parquet(table_path(scratch, COLLISIONS_TABLE)).collect()
        assert [(r.user_id, r.kind, r.first_key, r.other_key) for r in found] == [(11, "user", 11, 99)]
