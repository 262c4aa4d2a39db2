"""Joins between the log and an existing vault, and back from the vault to business keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.model import LOG_COLUMNS


def hub_lookup(log: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Attach hub keys to each log row by business key (left joins; a miss gives NULL).

    Every matching hub row contributes, as in SQL: a group with two hub rows doubles its
    log rows. A NULL business key never matches.
    """
    users = h_users.select("user_id", "hk_user_id").where(F.col("user_id").isNotNull())
    groups = h_groups.select("group_id", "hk_group_id").where(F.col("group_id").isNotNull())
    return (
        log.select(*LOG_COLUMNS)
        .join(users, "user_id", "left")
        .join(groups, "group_id", "left")
        .select(*LOG_COLUMNS, "hk_user_id", "hk_group_id")
    )


def link_lookup(
    log: DataFrame, h_users: DataFrame, h_groups: DataFrame, link: DataFrame
) -> DataFrame:
    """Attach the link key to each log row through both hubs, without duplicate rows.

    The link keys of a pair depend on its user and group alone, so they are looked up from the
    link's side. The log moves once, by user and group: duplicates go and keys come where it then lies.
    """
    rows = log.select(*LOG_COLUMNS).repartition("user_id", "group_id").distinct()
    keys = link_keys_of_pairs(h_users, h_groups, link)
    return rows.join(keys, ["user_id", "group_id"], "left").select(*LOG_COLUMNS, "hk_l_user_group_activity")


def link_keys_of_pairs(h_users: DataFrame, h_groups: DataFrame, link: DataFrame) -> DataFrame:
    """``user_id, group_id, hk_l_user_group_activity``: the distinct link keys of every linked pair.

    A business key may have several hub keys. Where not all of a pair's combinations are linked,
    it also has a row with a NULL link key, as left joins through both hubs give.
    """

    def hub_keys(hub: DataFrame, business_key: str, key: str, count: str) -> DataFrame:
        rows = hub.select(business_key, key).where(F.col(business_key).isNotNull()).repartition(business_key).distinct()
        return rows.withColumn(count, F.count(F.lit(1)).over(Window.partitionBy(business_key)))

    combination, key = F.struct("hk_user_id", "hk_group_id"), F.struct("hk_l_user_group_activity")
    pairs = (
        link.select("hk_user_id", "hk_group_id", "hk_l_user_group_activity")
        .join(hub_keys(h_users, "user_id", "hk_user_id", "user_keys"), "hk_user_id")
        .join(hub_keys(h_groups, "group_id", "hk_group_id", "group_keys"), "hk_group_id")
        .repartition("user_id", "group_id")
        .groupBy("user_id", "group_id")
        .agg(
            F.collect_set(key).alias("keys"),
            F.size(F.collect_set(combination)).alias("linked"),
            F.first(F.col("user_keys") * F.col("group_keys")).alias("combinations"),
        )
    )
    no_key = F.array(F.struct(F.lit(None).cast("bigint").alias("hk_l_user_group_activity")))
    keys = F.when(F.col("linked") < F.col("combinations"), F.array_union("keys", no_key)).otherwise(F.col("keys"))
    return pairs.select("user_id", "group_id", F.inline(keys))


def one_business_key(hub: DataFrame, key: str, business_key: str) -> DataFrame:
    """One business key per hub key, even when hub rows repeat (the smallest wins)."""
    return hub.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(business_key).alias(business_key))


def event_history(
    h_users: DataFrame, h_groups: DataFrame, link: DataFrame, satellite: DataFrame
) -> DataFrame:
    """What each user did in each group and when: the satellite joined back to business keys.

    One output row per satellite row. Link and hub rows are first reduced to one row per
    key, so repeated vault rows cannot multiply history rows; a missing link or hub row
    leaves the business keys NULL and keeps the row.
    """
    links = link.where(F.col("hk_l_user_group_activity").isNotNull()).groupBy("hk_l_user_group_activity").agg(
        F.min(F.struct("hk_user_id", "hk_group_id")).alias("_pair")
    )
    users = one_business_key(h_users, "hk_user_id", "user_id")
    groups = one_business_key(h_groups, "hk_group_id", "group_id")
    return (
        satellite.select("hk_l_user_group_activity", "user_id_from", "event", "event_dt")
        .join(links, "hk_l_user_group_activity", "left")
        .select("user_id_from", "event", "event_dt", F.col("_pair.hk_user_id").alias("hk_user_id"),
                F.col("_pair.hk_group_id").alias("hk_group_id"))
        .join(users, "hk_user_id", "left")
        .join(groups, "hk_group_id", "left")
        .select("user_id", "group_id", "user_id_from", "event", "event_dt")
    )
