"""Bringing the users, groups and dialogs feeds into the vault.

The feeds add users and groups to the hubs, and messages as a hub of their own, with links
between them and satellites for what the feeds say about each. All tables come from the generic
loaders and their definitions; this module says which feed rows each is made from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.audit import DEFAULT_SOURCE
from vaultline.functions.keys import hash_key
from vaultline.model import (
    H_DIALOGS,
    H_GROUPS,
    H_USERS,
    L_DIALOG,
    L_GROUP_ADMIN,
    S_DIALOG,
    S_GROUP_PROFILE,
    S_USER_PROFILE,
    SIDE_VAULT,
)
from vaultline.operators.loaders import vault_rows
from vaultline.operators.vault import REASON_NULL_USER, REASON_UNKNOWN_GROUP
from vaultline.plans.held import QUARANTINE_TABLE
from vaultline.plans.tables import read_parquet_or_empty, table_path
from vaultline.plans.vault_load import DatedVault

SIDE_QUARANTINE = "side_quarantine"
_UNRESOLVED = "feed string, file_name string, line_no bigint, reason string"


def _with_reason(groups: DataFrame, dialogs: DataFrame, known_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of both feeds with the reason why no link can be made of them, NULL for resolved rows."""
    groups = groups.withColumn("reason", F.when(F.col("admin_id").isNull(), F.lit(REASON_NULL_USER)))
    # A group is looked up once, however many messages it has.
    named = dialogs.where(F.col("message_group").isNotNull()).select("message_group").distinct()
    keyed = named.withColumn("hk_group_id", hash_key("message_group"))
    unknown = keyed.join(known_groups, "hk_group_id", "left_anti").select("message_group", F.lit(True).alias("_unknown"))
    no_user = F.col("message_from").isNull() | F.col("message_to").isNull()
    reason = F.when(no_user, F.lit(REASON_NULL_USER)).when(F.col("_unknown"), F.lit(REASON_UNKNOWN_GROUP))
    return groups, dialogs.join(unknown, "message_group", "left").withColumn("reason", reason).drop("_unknown")


def load_side_vault(
    spark: SparkSession,
    users: DataFrame,
    groups: DataFrame,
    dialogs: DataFrame,
    root: str,
    load_dt: dt.datetime,
    load_src: str = DEFAULT_SOURCE,
) -> dict[str, int]:
    """Append what the three typed feeds add to the vault under ``root``; returns rows added per table.

    Existing rows stay as they are and a replay adds nothing. Group and dialog rows that lack a
    user, or name a group that neither the hub nor the groups feed knows, give no link; they are
    written to a side table with their object, position and reason, and counted as ``quarantine``.
    """
    vault = DatedVault(spark, root, load_dt, SIDE_VAULT)
    group_keys = groups.select(hash_key("id").alias("hk_group_id"))
    known = vault.read(H_GROUPS).select("hk_group_id").unionByName(group_keys).distinct().checkpoint()
    groups, dialogs = _with_reason(groups, dialogs, known)
    ids = [users.select(F.col("id").alias("user_id")), groups.select(F.col("admin_id").alias("user_id"))]
    people = ids[0].unionByName(ids[1])
    for side in ("message_from", "message_to"):
        people = people.unionByName(dialogs.select(F.col(side).alias("user_id")))
    resolved = F.col("reason").isNull()
    sources = {
        H_USERS: people.where(F.col("user_id").isNotNull()),
        H_GROUPS: groups.select(F.col("id").alias("group_id"), F.col("registration_dt").alias("datetime")),
        H_DIALOGS: dialogs,
        L_GROUP_ADMIN: groups.where(resolved),
        L_DIALOG: dialogs.where(resolved),
        S_USER_PROFILE: users,
        S_GROUP_PROFILE: groups,
        S_DIALOG: dialogs,
    }
    path = table_path(root, SIDE_QUARANTINE)
    place = ["feed", "file_name", "line_no"]
    left_out = [
        rows.where(~resolved).select(F.lit(feed).alias("feed"), "file_name", "line_no", "reason")
        for feed, rows in (("groups", groups), ("dialogs", dialogs))
    ]
    held = left_out[0].unionByName(left_out[1]).join(read_parquet_or_empty(spark, path, _UNRESOLVED), place, "left_anti")
    held = held.checkpoint()
    added = {
        spec.name: vault.append(vault.new_rows(vault_rows(source, spec, load_dt, load_src), spec), spec)
        for spec, source in sources.items()
    }
    held.write.mode("append").parquet(path)
    return added | {QUARANTINE_TABLE: held.count()}
