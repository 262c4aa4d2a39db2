"""Catalog registration, positional binding and clearing of stored vault tables."""

from __future__ import annotations

import datetime as dt

import pytest

from vaultline.model import H_USERS
from vaultline.plans.tables import (
    bind_by_position,
    clear_table,
    drop_table_if_exists,
    ensure_table,
    read_table,
    write_table,
)

LOAD_DT = dt.datetime(2024, 7, 1)


def _users(spark):
    return spark.createDataFrame([(1, 10, LOAD_DT, "s3"), (2, 11, LOAD_DT, "s3")], "a bigint, b bigint, c timestamp_ntz, d string")


def test_bind_by_position_and_register(spark, scratch):
    rows = bind_by_position(_users(spark), H_USERS)
    assert rows.columns == list(H_USERS.columns)
    with pytest.raises(ValueError):
        bind_by_position(rows.drop("load_src"), H_USERS)
    write_table(rows, scratch, H_USERS, "overwrite")
    drop_table_if_exists(spark, "users_hub_test")
    ensure_table(spark, "users_hub_test", scratch, H_USERS)
    ensure_table(spark, "users_hub_test", scratch, H_USERS)
    assert spark.table("users_hub_test").count() == 2
    drop_table_if_exists(spark, "users_hub_test")
    assert read_table(spark, scratch, H_USERS).count() == 2


def test_clear_keeps_an_empty_readable_table(spark, scratch):
    write_table(bind_by_position(_users(spark), H_USERS), scratch, H_USERS, "overwrite")
    clear_table(spark, scratch, H_USERS)
    cleared = read_table(spark, scratch, H_USERS)
    assert cleared.count() == 0 and cleared.columns == list(H_USERS.columns)


def test_missing_table_reads_as_empty(spark, scratch):
    assert read_table(spark, scratch, H_USERS).count() == 0
