"""The side feeds as typed tables and in the vault, and chains of invitations; all rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaultline.model import LOG_COLUMNS, ddl
from vaultline.operators.invitations import invitation_origins
from vaultline.plans.side_load import load_side_vault
from vaultline.plans.staging import load_side_feeds

LOAD_DT = dt.datetime(2024, 7, 1)
LINES = [
    ("users_1.csv", 1, "﻿id,chat_name,registration_dt,country,age"),
    ("users_1.csv", 2, "1,Ann,2024-01-01 10:00:00,,30"),
    ("users_1.csv", 3, "1,Ann,2024-01-01 10:00:00,,30"),
    ("users_1.csv", 4, ",Bob,2024-01-01 10:00:00,,30"),
    ("users_1.csv", 5, "2,Bob,2024-02-30 10:00:00,,30"),
    ("users_1.csv", 6, ""),
    ("groups_1.csv", 1, "5,1,Chess,2024-01-02T10:00:00,TRUE"),
    ("groups_1.csv", 2, "6,,Go,,false"),
    ("groups_1.csv", 3, "7,1,Go,never,maybe"),
    ("dialogs_1.csv", 1, '100,2024-01-03 10:00:00,1,3,"Hi, you",5'),
    ("dialogs_1.csv", 2, "101,2024-01-03 10:00:00,1,3,private,"),
    ("dialogs_1.csv", 3, "102,2024-01-03 10:00:00,1,,,"),
    ("dialogs_1.csv", 4, "103,2024-01-03 10:00:00,1,3,who?,99"),
    ("dialogs_1.csv", 5, "104,1,3,short"),
    ("group_log_1.csv", 1, "1,2,3,add,2024-01-01 00:00:00"),
]


def test_feeds_become_typed_tables_and_a_vault(spark, scratch):
    names = {"users": "typed_users", "users_rej": "typed_users_rej", "dialogs_rej": "typed_dialogs_rej"}
    for name in names.values():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    written = load_side_feeds(spark, lines, scratch, names=names)
    assert written.counts == {"users": 2, "users_rej": 3, "groups": 2, "groups_rej": 1, "dialogs": 4, "dialogs_rej": 1}
    refused = {(t, r.line_no, r.reason) for t in written.columns if t.endswith("_rej") for r in written.read(spark, t).collect()}
    assert refused == {
        ("users_rej", 4, "not_null"),
        ("users_rej", 5, "bad_timestamp"),
        ("users_rej", 6, "field_count"),
        ("groups_rej", 3, "bad_boolean"),
        ("dialogs_rej", 5, "field_count"),
    }
    assert {tuple(r)[2:] for r in spark.table("typed_users").collect()} == {(1, "Ann", dt.datetime(2024, 1, 1, 10), None, 30)}
    message = written.read(spark, "dialogs").where("line_no = 1").first()
    assert (message.message, message.message_group, message.message_to) == ('"Hi, you"', 5, 3)
    assert load_side_feeds(spark, lines.where("line_no = 1"), scratch, names=names).counts["users_rej"] == 0
    assert spark.table("typed_users_rej").count() == 0  # the name reads the new, empty table

    feeds = [written.read(spark, f) for f in ("users", "groups", "dialogs")]
    added = load_side_vault(spark, *feeds, scratch, LOAD_DT)
    assert added == {
        "h_users": 2,
        "h_groups": 2,
        "h_dialogs": 4,
        "l_group_admin": 1,
        "l_dialog": 2,
        "s_user_profile": 1,
        "s_group_profile": 2,
        "s_dialog": 4,
        "quarantine": 3,
    }
    assert set(load_side_vault(spark, *feeds, scratch, LOAD_DT).values()) == {0}


def test_one_scan_serves_all_typed_tables(spark, scratch):
    from vaultline.sources.side_feeds import parse_side_feeds

    spark.createDataFrame(LINES, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/lines")
    plan = parse_side_feeds(spark.read.parquet(f"{scratch}/lines"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_chains_of_invitations_of_any_length(spark):
    day = dt.datetime(2024, 1, 1)
    chain = [(1, n, n - 1, "add", day + dt.timedelta(hours=n)) for n in range(1, 1001)]
    popular = [(2, n, 1000, "add", day + dt.timedelta(days=90)) for n in range(2000, 2500)]
    other = [
        (1, 3000, 3001, "add", day),  # two who invited each other: the chain can't go round
        (1, 3001, 3000, "add", day),
        (1, 3002, 3002, "add", day),
        (1, 3003, None, "add", day),
        (1, 3004, 5, "Add", day),
        (1, 3005, 9, "add", day + dt.timedelta(days=99)),
        (1, 3005, 8, "add", day + dt.timedelta(days=99)),
        (1, 3005, 7, "add", None),
    ]
    rows = {r.user_id: r for r in invitation_origins(spark.createDataFrame(chain + popular + other, ddl(LOG_COLUMNS))).collect()}
    assert len(rows) == 1503
    assert (rows[1000].origin_id, rows[1000].steps) == (0, 1000)
    assert all((rows[n].origin_id, rows[n].steps) == (0, 1001) for n in range(2000, 2500))
    assert (rows[3000].origin_id, rows[3001].origin_id, rows[3000].steps) == (3001, 3000, 1)
    assert (rows[3005].inviter_id, rows[3005].steps) == (8, 9)
    assert invitation_origins(spark.createDataFrame([], ddl(LOG_COLUMNS)).where(F.lit(True))).count() == 0
