"""Membership of users in groups, read from the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTRIES = ("create", "add")
LEAVE = "leave"


def membership_periods(log: DataFrame) -> DataFrame:
    """``user_id, group_id, joined_dt, left_dt``: one row per stay of a user in a group.

    A stay begins when a user outside the group creates it or is added, and ends when they
    next leave; ``left_dt`` is NULL while it lasts. Of events at the same time, entries come
    first. Rows without a user or a time and other events play no part.
    """
    moves = (
        log.where(F.col("event").isin(*ENTRIES, LEAVE))
        .where(F.col("user_id").isNotNull() & F.col("datetime").isNotNull())
        .select("user_id", "group_id", "datetime", (F.col("event") == LEAVE).alias("leaves"))
        .distinct()
    )
    in_order = Window.partitionBy("user_id", "group_id").orderBy("datetime", "leaves")
    # An event counts only if it changes whether the user is inside; before the first, they are not.
    changes = moves.withColumn("outside", F.coalesce(F.lag("leaves").over(in_order), F.lit(True)))
    changes = changes.where(F.col("leaves") != F.col("outside"))
    return (
        changes.withColumn("left_dt", F.lead("datetime").over(in_order))
        .where(~F.col("leaves"))
        .select("user_id", "group_id", F.col("datetime").alias("joined_dt"), "left_dt")
    )
