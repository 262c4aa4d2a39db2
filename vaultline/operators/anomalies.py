"""Log anomalies that break the vault's assumptions, each found by one aggregation or join.

* groups created twice give two hub rows with one key;
* groups never created cannot reach the link;
* activity timed before its group's creation arrives before the group exists in a stream;
* inviters who never act are attributes nobody can resolve;
* hash keys shared by different business keys, or stored keys that do not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key
from vaultline.model import LOG_COLUMNS
from vaultline.operators.vault import creation_rows, is_creation


def groups_created_twice(log: DataFrame) -> DataFrame:
    """Groups whose creation rows carry two or more distinct times (NULL counts as one)."""
    per_group = creation_rows(log).groupBy("group_id").agg(
        (F.count_distinct("datetime") + F.max(F.col("datetime").isNull().cast("int"))).alias("creations"),
        F.min("datetime").alias("first_created"),
        F.max("datetime").alias("last_created"),
    )
    return per_group.where(F.col("creations") >= 2).withColumn("creations", F.col("creations").cast("bigint"))


def groups_without_create(log: DataFrame) -> DataFrame:
    """Groups with activity but no creation row: rows, first and last time seen."""
    per_group = log.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        F.max(is_creation().cast("int")).alias("_created"),
    )
    return per_group.where(F.col("_created") == 0).drop("_created")


def events_before_create(log: DataFrame) -> DataFrame:
    """Non-creation rows timed before their group's earliest creation, repeats kept.

    The per-group creation time has one row per group, so the join that attaches it is a
    broadcast at run time whenever it is small, and a skew-split sort-merge otherwise.
    """
    created = (
        creation_rows(log)
        .where(F.col("datetime").isNotNull())
        .groupBy("group_id")
        .agg(F.min("datetime").alias("created_dt"))
    )
    activity = log.where(~is_creation() & F.col("datetime").isNotNull()).select(*LOG_COLUMNS)
    return activity.join(created, "group_id").where(F.col("datetime") < F.col("created_dt")).select(
        *LOG_COLUMNS, "created_dt"
    )


def unknown_inviters(log: DataFrame, h_users: DataFrame) -> DataFrame:
    """Inviters that are never an acting user in the log nor a user in the hub.

    One shuffle: invitations and memberships are unioned as tagged ids and grouped once;
    partial aggregation collapses a hot account before the exchange.
    """
    invites = log.where(F.col("user_id_from").isNotNull()).select(
        F.col("user_id_from").alias("uid"), F.lit(1).alias("inv"), F.lit(0).alias("mem")
    )
    acting = log.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("uid"), F.lit(0).alias("inv"), F.lit(1).alias("mem")
    )
    hub = h_users.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("uid"), F.lit(0).alias("inv"), F.lit(1).alias("mem")
    )
    per_id = invites.unionByName(acting).unionByName(hub).groupBy("uid").agg(
        F.sum("inv").alias("invite_rows"), F.max("mem").alias("_member")
    )
    return per_id.where((F.col("invite_rows") > 0) & (F.col("_member") == 0)).select(
        F.col("uid").alias("user_id_from"), F.col("invite_rows").cast("bigint")
    )


def hash_collisions(keys: DataFrame, key_kind: str) -> DataFrame:
    """Hash keys that two or more distinct business keys map to: ``kind='collision'``.

    ``keys`` has one column, ``business_key``.
    """
    distinct_keys = keys.where(F.col("business_key").isNotNull()).distinct()
    per_hash = distinct_keys.groupBy(hash_key("business_key").alias("hash_key")).agg(
        F.count(F.lit(1)).alias("n_keys")
    )
    return per_hash.where(F.col("n_keys") >= 2).select(
        F.lit("collision").alias("kind"), F.lit(key_kind).alias("key_kind"), "hash_key", "n_keys"
    )


def key_mismatches(hub: DataFrame, key: str, business_key: str, key_kind: str) -> DataFrame:
    """Stored hub keys whose row's business key is NULL or hashes to another key."""
    bad = hub.where(
        F.col(business_key).isNull() | ~F.coalesce(hash_key(business_key) == F.col(key), F.lit(False))
    )
    return bad.groupBy(F.col(key).alias("hash_key")).agg(F.count(F.lit(1)).alias("n_keys")).select(
        F.lit("mismatch").alias("kind"), F.lit(key_kind).alias("key_kind"), "hash_key", "n_keys"
    )
