"""Reading landing objects from files gives back every stored line, numbered and unchanged.

The object contents are made up for the test: a byte-order mark, a stray carriage
return, blank lines and a quoted comma.
"""

from __future__ import annotations

import os

import pytest

from vaultline.sources.landing import read_landing_objects

OBJECTS = {
    "group_log_000001.csv": [
        "\ufeffgroup_id,user_id,user_id_from,event,datetime",
        "1,10,,create,2024-01-01 10:00:00",
        "1,11,10,add,2024-01-02 11:00:00\r",
        "",
        '1,12,,"a,b",2024-01-06 00:00:00',
        "1,11,10,add,2024-01-02 11:00:00",
    ],
    "group_log_000002.csv": [f"{i},{i + 1},,add,2024-02-01 00:00:{i % 60:02d}" for i in range(200)] + [""],
    "users_000001.csv": ["id,chat_name,registration_dt,country,age", "1,ann,2021-01-01 00:00:00,Dunmark,30"],
    "dialogs_000001.csv": ["message_id,message_ts,message_from,message_to,message,message_group"],
}


def _write(folder):
    for name, lines in OBJECTS.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")


def _expected():
    return sorted(
        (name.rsplit("_", 1)[0], name, i + 1, line) for name, lines in OBJECTS.items() for i, line in enumerate(lines)
    )


@pytest.mark.parametrize("split_bytes", [None, "512"])
def test_round_trip(spark, scratch, split_bytes):
    _write(scratch)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_open = spark.conf.get("spark.sql.files.openCostInBytes")
    if split_bytes:
        # Small splits cut the 200-line object into several pieces read by different tasks.
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = read_landing_objects(spark, scratch)
        rows = sorted(tuple(r) for r in got.collect())
        if split_bytes:
            assert got.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_open)
    assert rows == _expected()


def test_feed_subset(spark, scratch):
    _write(scratch)
    got = read_landing_objects(spark, scratch, feeds=("users",))
    assert [r.line_no for r in got.collect()] == [1, 2]
