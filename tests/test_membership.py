"""Stays of users in groups; the activity is made up for the test."""

from __future__ import annotations

import datetime as dt

from vaultline.operators.membership import membership_periods


def test_stays(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    log = [
        (1, 10, "create", day(1)),
        (1, 10, "add", day(2)),  # inside already
        (1, 10, "leave", day(3)),
        (1, 10, "leave", day(4)),  # outside already
        (1, 10, "add", day(5)),
        (1, 11, "leave", day(1)),
        (1, 11, "leave", day(2)),
        (1, 11, "add", day(2)),  # entries come first, so this stay lasts no time
        (1, 12, "Add", day(2)),
        (2, 10, "add", day(6)),
        (2, None, "add", day(6)),
        (2, 13, "add", None),
    ]
    table = spark.createDataFrame(log + log, "group_id long, user_id long, event string, datetime timestamp_ntz")
    got = sorted(tuple(r) for r in membership_periods(table).select("user_id", "group_id", "joined_dt").collect())
    assert got == [(10, 1, day(1)), (10, 1, day(5)), (10, 2, day(6)), (11, 1, day(2))]
    ends = {(r.user_id, r.group_id, r.joined_dt): r.left_dt for r in membership_periods(table).collect()}
    assert ends == {(10, 1, day(1)): day(3), (10, 1, day(5)): None, (10, 2, day(6)): None, (11, 1, day(2)): day(2)}
