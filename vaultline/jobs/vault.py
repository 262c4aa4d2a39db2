"""Vault jobs over the staging log: keys, hubs, link, satellite, lookups and new rows.

Each job takes ``(spark, tables_dir)``; ``tables_dir`` holds ``group_log.parquet`` and, for
jobs that compare with an existing warehouse, ``vault_h_users``, ``vault_h_groups``,
``vault_l_user_group`` and ``vault_s_auth_history``. Most jobs here only build DataFrames;
the loaders in :mod:`vaultline.plans.vault_load` write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.config import fresh_folder
from vaultline.functions.keys import hash_key, hash_key_sql, pair_key_sql
from vaultline.jobs.common import REPORT_LOAD_DT, REPORT_LOAD_SRC, existing_vault, read
from vaultline.model import LOG_COLUMNS
from vaultline.operators import invitations, membership
from vaultline.operators import lookups as L
from vaultline.operators import profiling as P
from vaultline.operators import vault as V
from vaultline.plans.held import HeldRows, start_anew


def group_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "group_log").select(*LOG_COLUMNS)


def business_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash key of every distinct user and group business key in staging."""
    log = group_log(spark, tables_dir)
    users = log.where(F.col("user_id").isNotNull()).select(F.lit("user").alias("key_kind"), F.col("user_id").alias("business_key"))
    groups = log.select(F.lit("group").alias("key_kind"), F.col("group_id").alias("business_key"))
    distinct_keys = users.unionByName(groups).distinct()
    return distinct_keys.withColumn("hash_key", hash_key("business_key"))


def pair_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub keys and the link key of every distinct (user, group) pair in staging."""
    pairs = group_log(spark, tables_dir).where(F.col("user_id").isNotNull()).select("user_id", "group_id").distinct()
    keyed = pairs.withColumns({"hk_user_id": hash_key("user_id"), "hk_group_id": hash_key("group_id")})
    return keyed.withColumn("hk_l_user_group_activity", hash_key("hk_user_id", "hk_group_id"))


def hub_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user hub built from staging."""
    return V.hub_users(group_log(spark, tables_dir), REPORT_LOAD_DT, REPORT_LOAD_SRC)


def hub_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group hub built from creation events, one row per creation time."""
    return V.hub_groups(group_log(spark, tables_dir), REPORT_LOAD_DT, REPORT_LOAD_SRC)


def hub_groups_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group hub keeping each group's earliest creation, so its key stays unique."""
    return V.hub_groups(group_log(spark, tables_dir), REPORT_LOAD_DT, REPORT_LOAD_SRC, earliest=True)


def link_user_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user-group link over resolved staging rows."""
    log = group_log(spark, tables_dir)
    return V.link_rows(log, V.known_group_keys(log), REPORT_LOAD_DT, REPORT_LOAD_SRC)


def sat_auth_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity satellite over resolved staging rows."""
    log = group_log(spark, tables_dir)
    return V.satellite_rows(log, V.known_group_keys(log), REPORT_LOAD_DT, REPORT_LOAD_SRC)


def quarantine_unresolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows that cannot resolve to both hubs, with the reason, read back from their side table."""
    log, root = group_log(spark, tables_dir), fresh_folder(spark, "quarantine")
    start_anew(V.quarantine_rows(log, V.known_group_keys(log)), root)
    return HeldRows(spark, root).log().select(*LOG_COLUMNS, "reason")


def hub_users_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users in staging that the existing user hub lacks, as rows to append."""
    existing = existing_vault(spark, tables_dir)
    return V.new_by_key(hub_users(spark, tables_dir), existing["h_users"], "hk_user_id")


def hub_groups_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups created in staging that the existing group hub lacks, as rows to append."""
    existing = existing_vault(spark, tables_dir)
    return V.new_by_key(hub_groups(spark, tables_dir), existing["h_groups"], "hk_group_id")


def link_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved pairs that the existing link lacks; groups known from staging or the hub."""
    log = group_log(spark, tables_dir)
    existing = existing_vault(spark, tables_dir)
    known = V.known_group_keys(log, existing["h_groups"])
    candidates = V.link_rows(log, known, REPORT_LOAD_DT, REPORT_LOAD_SRC)
    return V.new_by_key(candidates, existing["l_user_group_activity"], "hk_l_user_group_activity")


def sat_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved staging events not yet in the existing satellite, NULL inviters equal."""
    log = group_log(spark, tables_dir)
    existing = existing_vault(spark, tables_dir)
    known = V.known_group_keys(log, existing["h_groups"])
    candidates = V.satellite_rows(log, known, REPORT_LOAD_DT, REPORT_LOAD_SRC)
    return V.new_satellite_rows(candidates, existing["s_auth_history"])


def invitation_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invited user with their inviter and the user who started the chain of invitations."""
    return invitations.invitation_origins(group_log(spark, tables_dir))


def filter_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group creation events, by exact event text."""
    return V.creation_rows(group_log(spark, tables_dir))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging without exact duplicate rows."""
    return P.distinct_rows(group_log(spark, tables_dir))


def duplicate_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows delivered more than once, with their number of copies."""
    return P.duplicate_rows(group_log(spark, tables_dir))


def hub_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows with the existing hub keys of their user and group."""
    existing = existing_vault(spark, tables_dir)
    return L.hub_lookup(group_log(spark, tables_dir), existing["h_users"], existing["h_groups"])


def link_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staging rows with the existing link key of their pair."""
    existing = existing_vault(spark, tables_dir)
    return L.link_lookup(
        group_log(spark, tables_dir), existing["h_users"], existing["h_groups"], existing["l_user_group_activity"]
    )


def user_group_event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user did in each group and when, from the existing vault."""
    v = existing_vault(spark, tables_dir)
    return L.event_history(v["h_users"], v["h_groups"], v["l_user_group_activity"], v["s_auth_history"])


# DuckDB statements of the same results ------------------------------------------------

_LOAD = "TIMESTAMP '2024-07-01 00:00:00' AS load_dt, 's3' AS load_src"
_KNOWN = f"(SELECT DISTINCT {hash_key_sql('group_id')} AS hk FROM group_log WHERE event = 'create')"
_KNOWN_OR_HUB = f"({_KNOWN[1:-1]} UNION SELECT hk_group_id FROM vault_h_groups)"

HASH_KEY_SQL = f"""
SELECT key_kind, business_key, {hash_key_sql('business_key')} AS hash_key FROM (
  SELECT DISTINCT 'user' AS key_kind, user_id AS business_key FROM group_log WHERE user_id IS NOT NULL
  UNION SELECT DISTINCT 'group', group_id FROM group_log)"""

HASH_KEY_COMPOSITE_SQL = f"""
SELECT user_id, group_id, hk_user_id, hk_group_id, {pair_key_sql('hk_user_id', 'hk_group_id')} AS hk_l_user_group_activity
FROM (SELECT DISTINCT user_id, group_id, {hash_key_sql('user_id')} AS hk_user_id, {hash_key_sql('group_id')} AS hk_group_id
      FROM group_log WHERE user_id IS NOT NULL)"""

HUB_USERS_SQL = f"""
SELECT {hash_key_sql('user_id')} AS hk_user_id, user_id, {_LOAD}
FROM (SELECT DISTINCT user_id FROM group_log WHERE user_id IS NOT NULL)"""

HUB_GROUPS_SQL = f"""
SELECT {hash_key_sql('group_id')} AS hk_group_id, group_id, registration_dt, {_LOAD}
FROM (SELECT DISTINCT group_id, datetime AS registration_dt FROM group_log WHERE event = 'create')"""

HUB_GROUPS_EARLIEST_SQL = f"""
SELECT {hash_key_sql('group_id')} AS hk_group_id, group_id, min(datetime) AS registration_dt, {_LOAD}
FROM group_log WHERE event = 'create' GROUP BY group_id"""


def _link_sql(known: str) -> str:
    return f"""
SELECT {pair_key_sql('hk_user_id', 'hk_group_id')} AS hk_l_user_group_activity, hk_user_id, hk_group_id, {_LOAD}
FROM (SELECT DISTINCT {hash_key_sql('user_id')} AS hk_user_id, {hash_key_sql('group_id')} AS hk_group_id
      FROM group_log WHERE user_id IS NOT NULL AND {hash_key_sql('group_id')} IN {known})"""


def _sat_sql(known: str) -> str:
    return f"""
SELECT DISTINCT {pair_key_sql(hash_key_sql('user_id'), hash_key_sql('group_id'))} AS hk_l_user_group_activity,
       user_id_from, event, datetime AS event_dt, {_LOAD}
FROM group_log WHERE user_id IS NOT NULL AND {hash_key_sql('group_id')} IN {known}"""


LINK_USER_GROUP_SQL = _link_sql(_KNOWN)
SAT_AUTH_HISTORY_SQL = _sat_sql(_KNOWN)

QUARANTINE_UNRESOLVED_SQL = f"""
SELECT group_id, user_id, user_id_from, event, datetime,
       CASE WHEN user_id IS NULL THEN 'null_user' ELSE 'unknown_group' END AS reason
FROM group_log
WHERE user_id IS NULL OR group_id NOT IN (SELECT group_id FROM group_log WHERE event = 'create')"""

HUB_USERS_INCREMENTAL_SQL = f"""
SELECT * FROM ({HUB_USERS_SQL}) WHERE hk_user_id NOT IN (SELECT hk_user_id FROM vault_h_users)"""

HUB_GROUPS_INCREMENTAL_SQL = f"""
SELECT * FROM ({HUB_GROUPS_SQL}) WHERE hk_group_id NOT IN (SELECT hk_group_id FROM vault_h_groups)"""

LINK_INCREMENTAL_SQL = f"""
SELECT * FROM ({_link_sql(_KNOWN_OR_HUB)})
WHERE hk_l_user_group_activity NOT IN (SELECT hk_l_user_group_activity FROM vault_l_user_group)"""

SAT_INCREMENTAL_SQL = f"""
SELECT c.* FROM ({_sat_sql(_KNOWN_OR_HUB)}) c
WHERE NOT EXISTS (
  SELECT 1 FROM vault_s_auth_history s
  WHERE s.hk_l_user_group_activity = c.hk_l_user_group_activity
    AND s.user_id_from IS NOT DISTINCT FROM c.user_id_from
    AND s.event IS NOT DISTINCT FROM c.event
    AND s.event_dt IS NOT DISTINCT FROM c.event_dt)"""

FILTER_EVENT_SQL = "SELECT group_id, user_id, user_id_from, event, datetime FROM group_log WHERE event = 'create'"

DISTINCT_ROWS_SQL = "SELECT DISTINCT group_id, user_id, user_id_from, event, datetime FROM group_log"

DUPLICATE_LOG_ROWS_SQL = """
SELECT group_id, user_id, user_id_from, event, datetime, count(*) AS copies
FROM group_log GROUP BY ALL HAVING count(*) >= 2"""

HUB_LOOKUP_SQL = """
SELECT l.group_id, l.user_id, l.user_id_from, l.event, l.datetime, u.hk_user_id, g.hk_group_id
FROM group_log l
LEFT JOIN vault_h_users u ON l.user_id = u.user_id
LEFT JOIN vault_h_groups g ON l.group_id = g.group_id"""

LINK_LOOKUP_SQL = """
SELECT DISTINCT l.group_id, l.user_id, l.user_id_from, l.event, l.datetime, k.hk_l_user_group_activity
FROM group_log l
LEFT JOIN vault_h_groups g ON l.group_id = g.group_id
LEFT JOIN vault_h_users u ON l.user_id = u.user_id
LEFT JOIN vault_l_user_group k ON g.hk_group_id = k.hk_group_id AND u.hk_user_id = k.hk_user_id"""

USER_GROUP_EVENT_HISTORY_SQL = """
WITH link AS (
  SELECT hk_l_user_group_activity, min({'u': hk_user_id, 'g': hk_group_id}) AS pair
  FROM vault_l_user_group GROUP BY hk_l_user_group_activity
), users AS (SELECT hk_user_id, min(user_id) AS user_id FROM vault_h_users GROUP BY hk_user_id),
   groups AS (SELECT hk_group_id, min(group_id) AS group_id FROM vault_h_groups GROUP BY hk_group_id)
SELECT u.user_id, g.group_id, s.user_id_from, s.event, s.event_dt
FROM vault_s_auth_history s
LEFT JOIN link k ON s.hk_l_user_group_activity = k.hk_l_user_group_activity
LEFT JOIN users u ON k.pair.u = u.hk_user_id
LEFT JOIN groups g ON k.pair.g = g.hk_group_id"""


def membership_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each user belonged to each group, open stays included."""
    return membership.membership_periods(group_log(spark, tables_dir))
