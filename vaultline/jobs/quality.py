"""Quality jobs: constraint checks, anomalies of the log, skew and cardinality profiles.

Each job takes ``(spark, tables_dir)`` and returns its findings without failing or
changing any table. Tables read: ``group_log`` and the existing ``vault_*`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key_sql, pair_key_sql
from vaultline.jobs.common import (
    EXISTING_VAULT,
    REPORT_LOAD_DT,
    REPORT_LOAD_SRC,
    existing_vault,
    read,
    union_all,
)
from vaultline.jobs.vault import group_log
from vaultline.model import LOG_COLUMNS, SATELLITE_PAYLOAD, VAULT
from vaultline.operators import anomalies as A
from vaultline.operators import checks as C
from vaultline.operators import profiling as P
from vaultline.operators import reconcile as R
from vaultline.operators import vault as V


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows with NULL in a column the vault requires (group_id, user_id)."""
    return C.null_rows(group_log(spark, tables_dir), ["group_id", "user_id"], LOG_COLUMNS)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or NULL primary keys of the existing hubs and link."""
    v = existing_vault(spark, tables_dir)
    return union_all(
        [
            C.repeated_keys(v[spec.name], spec.primary_key, EXISTING_VAULT[spec.name])
            for spec in VAULT
            if spec.primary_key
        ]
    )


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows whose hub is missing and satellite rows whose link is missing."""
    v = existing_vault(spark, tables_dir)
    return union_all(
        [
            C.dangling_keys(v[spec.name], ref.column, v[ref.parent], ref.parent_column, EXISTING_VAULT[spec.name])
            for spec in VAULT
            for ref in spec.references
        ]
    )


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text longer than its declared length, in staging and in the existing vault."""
    v = existing_vault(spark, tables_dir)
    parts = [C.over_length(group_log(spark, tables_dir), "event", 50, "group_log")]
    for spec in VAULT:
        for column, limit in spec.max_lengths:
            parts.append(C.over_length(v[spec.name], column, limit, EXISTING_VAULT[spec.name]))
    return union_all(parts)


def vault_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One violation count per declared constraint of the existing vault, zeros included."""
    return C.integrity_report(existing_vault(spark, tables_dir), VAULT, EXISTING_VAULT)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of staging and of each existing vault table."""
    names = ["group_log", *EXISTING_VAULT.values()]
    return C.row_counts({n: read(spark, tables_dir, n) for n in names})


def groups_created_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups with two or more distinct creation times."""
    return A.groups_created_twice(group_log(spark, tables_dir))


def groups_without_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups with activity but no creation event."""
    return A.groups_without_create(group_log(spark, tables_dir))


def events_before_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity timed before its group's first creation."""
    return A.events_before_create(group_log(spark, tables_dir))


def unknown_inviters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inviters who never act in staging and are not in the existing user hub."""
    return A.unknown_inviters(group_log(spark, tables_dir), read(spark, tables_dir, "vault_h_users"))


def hash_collision_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash keys shared by different business keys, and hub rows whose key does not match."""
    log = group_log(spark, tables_dir)
    v = existing_vault(spark, tables_dir)
    users = log.select(F.col("user_id").alias("business_key")).unionByName(
        v["h_users"].select(F.col("user_id").alias("business_key"))
    )
    groups = log.select(F.col("group_id").alias("business_key")).unionByName(
        v["h_groups"].select(F.col("group_id").alias("business_key"))
    )
    return union_all(
        [
            A.hash_collisions(users, "user"),
            A.hash_collisions(groups, "group"),
            A.key_mismatches(v["h_users"], "hk_user_id", "user_id", "user"),
            A.key_mismatches(v["h_groups"], "hk_group_id", "group_id", "group"),
        ]
    )


def vault_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys only in the existing vault, only in a rebuild from staging, or in both."""
    log = group_log(spark, tables_dir)
    known = V.known_group_keys(log)
    rebuilt = {
        "h_users": V.hub_users(log, REPORT_LOAD_DT, REPORT_LOAD_SRC),
        "h_groups": V.hub_groups(log, REPORT_LOAD_DT, REPORT_LOAD_SRC),
        "l_user_group_activity": V.link_rows(log, known, REPORT_LOAD_DT, REPORT_LOAD_SRC),
        "s_auth_history": V.satellite_rows(log, known, REPORT_LOAD_DT, REPORT_LOAD_SRC),
    }
    keys = {spec.name: [spec.primary_key] if spec.primary_key else list(SATELLITE_PAYLOAD) for spec in VAULT}
    return R.reconcile_vault(existing_vault(spark, tables_dir), rebuilt, keys)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users, groups and pairs in staging, to size hubs and buckets."""
    return P.approx_distinct_keys(group_log(spark, tables_dir))


def approx_hot_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups holding at least 1% of staging rows, found approximately in one pass."""
    return P.approx_hot_keys(group_log(spark, tables_dir), "group_id", min_share=0.01, tolerance=0.001)


def hot_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent groups of staging with their share of rows."""
    return P.top_keys(group_log(spark, tables_dir), "group_id", 20)


# DuckDB statements of the same results ------------------------------------------------

CHECK_NOT_NULL_SQL = """
SELECT 'group_id' AS column_name, * FROM group_log WHERE group_id IS NULL
UNION ALL
SELECT 'user_id' AS column_name, * FROM group_log WHERE user_id IS NULL"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'vault_h_users' AS table_name, hk_user_id AS key_value, count(*) AS row_count
FROM vault_h_users GROUP BY 2 HAVING count(*) > 1 OR hk_user_id IS NULL
UNION ALL
SELECT 'vault_h_groups', hk_group_id, count(*) FROM vault_h_groups GROUP BY 2 HAVING count(*) > 1 OR hk_group_id IS NULL
UNION ALL
SELECT 'vault_l_user_group', hk_l_user_group_activity, count(*) FROM vault_l_user_group
GROUP BY 2 HAVING count(*) > 1 OR hk_l_user_group_activity IS NULL"""


def _fk_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""
SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS key_value, count(*) AS row_count
FROM {child} WHERE {column} IS NOT NULL
  AND {column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)
GROUP BY {column}"""


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    [
        _fk_sql("vault_l_user_group", "hk_user_id", "vault_h_users", "hk_user_id"),
        _fk_sql("vault_l_user_group", "hk_group_id", "vault_h_groups", "hk_group_id"),
        _fk_sql("vault_s_auth_history", "hk_l_user_group_activity", "vault_l_user_group", "hk_l_user_group_activity"),
    ]
)


def _len_sql(table: str, column: str, limit: int) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
       CAST(length({column}) AS INTEGER) AS char_length, count(*) AS row_count
FROM {table} WHERE length({column}) > {limit} GROUP BY {column}"""


CHECK_LENGTH_SQL = " UNION ALL ".join(
    [_len_sql("group_log", "event", 50), _len_sql("vault_s_auth_history", "event", 100)]
    + [_len_sql(t, "load_src", 20) for t in EXISTING_VAULT.values()]
)


def _count_sql(table: str, check: str, column: str, where: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, "
        f"count(*) AS violations FROM {table} WHERE {where}"
    )


def _pk_where(table: str, key: str) -> str:
    return f"{key} IS NULL OR {key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"


def _fk_where(column: str, parent: str, parent_column: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)"


VAULT_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    [
        _count_sql("vault_h_users", "not_null", "hk_user_id", "hk_user_id IS NULL"),
        _count_sql("vault_h_users", "length", "load_src", "length(load_src) > 20"),
        _count_sql("vault_h_users", "primary_key", "hk_user_id", _pk_where("vault_h_users", "hk_user_id")),
        _count_sql("vault_h_groups", "not_null", "hk_group_id", "hk_group_id IS NULL"),
        _count_sql("vault_h_groups", "length", "load_src", "length(load_src) > 20"),
        _count_sql("vault_h_groups", "primary_key", "hk_group_id", _pk_where("vault_h_groups", "hk_group_id")),
        _count_sql("vault_l_user_group", "not_null", "hk_l_user_group_activity", "hk_l_user_group_activity IS NULL"),
        _count_sql("vault_l_user_group", "not_null", "hk_user_id", "hk_user_id IS NULL"),
        _count_sql("vault_l_user_group", "not_null", "hk_group_id", "hk_group_id IS NULL"),
        _count_sql("vault_l_user_group", "length", "load_src", "length(load_src) > 20"),
        _count_sql(
            "vault_l_user_group",
            "primary_key",
            "hk_l_user_group_activity",
            _pk_where("vault_l_user_group", "hk_l_user_group_activity"),
        ),
        _count_sql("vault_l_user_group", "foreign_key", "hk_user_id", _fk_where("hk_user_id", "vault_h_users", "hk_user_id")),
        _count_sql(
            "vault_l_user_group", "foreign_key", "hk_group_id", _fk_where("hk_group_id", "vault_h_groups", "hk_group_id")
        ),
        _count_sql(
            "vault_s_auth_history", "not_null", "hk_l_user_group_activity", "hk_l_user_group_activity IS NULL"
        ),
        _count_sql("vault_s_auth_history", "length", "load_src", "length(load_src) > 20"),
        _count_sql("vault_s_auth_history", "length", "event", "length(event) > 100"),
        _count_sql(
            "vault_s_auth_history",
            "foreign_key",
            "hk_l_user_group_activity",
            _fk_where("hk_l_user_group_activity", "vault_l_user_group", "hk_l_user_group_activity"),
        ),
    ]
)

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ["group_log", *EXISTING_VAULT.values()]
)

GROUPS_CREATED_TWICE_SQL = """
SELECT group_id, count(DISTINCT datetime) + max(CASE WHEN datetime IS NULL THEN 1 ELSE 0 END) AS creations,
       min(datetime) AS first_created, max(datetime) AS last_created
FROM group_log WHERE event = 'create' GROUP BY group_id
HAVING count(DISTINCT datetime) + max(CASE WHEN datetime IS NULL THEN 1 ELSE 0 END) >= 2"""

GROUPS_WITHOUT_CREATE_SQL = """
SELECT group_id, count(*) AS log_rows, min(datetime) AS first_seen, max(datetime) AS last_seen
FROM group_log GROUP BY group_id
HAVING count(*) FILTER (WHERE event = 'create') = 0"""

EVENTS_BEFORE_CREATE_SQL = """
WITH created AS (
  SELECT group_id, min(datetime) AS created_dt FROM group_log
  WHERE event = 'create' AND datetime IS NOT NULL GROUP BY group_id)
SELECT l.group_id, l.user_id, l.user_id_from, l.event, l.datetime, c.created_dt
FROM group_log l JOIN created c ON l.group_id = c.group_id
WHERE (l.event IS DISTINCT FROM 'create') AND l.datetime < c.created_dt"""

UNKNOWN_INVITERS_SQL = """
SELECT user_id_from, count(*) AS invite_rows FROM group_log
WHERE user_id_from IS NOT NULL
  AND user_id_from NOT IN (SELECT user_id FROM group_log WHERE user_id IS NOT NULL)
  AND user_id_from NOT IN (SELECT user_id FROM vault_h_users WHERE user_id IS NOT NULL)
GROUP BY user_id_from"""


def _collision_sql(kind: str, keys: str) -> str:
    return f"""
SELECT 'collision' AS kind, '{kind}' AS key_kind, {hash_key_sql('k')} AS hash_key, count(*) AS n_keys
FROM (SELECT DISTINCT k FROM ({keys}) WHERE k IS NOT NULL) GROUP BY 3 HAVING count(*) >= 2"""


def _mismatch_sql(kind: str, hub: str, key: str, bk: str) -> str:
    return f"""
SELECT 'mismatch' AS kind, '{kind}' AS key_kind, {key} AS hash_key, count(*) AS n_keys
FROM {hub} WHERE {bk} IS NULL OR {hash_key_sql(bk)} <> {key} OR {key} IS NULL GROUP BY {key}"""


HASH_COLLISION_CHECK_SQL = " UNION ALL ".join(
    [
        _collision_sql("user", "SELECT user_id AS k FROM group_log UNION ALL SELECT user_id FROM vault_h_users"),
        _collision_sql("group", "SELECT group_id AS k FROM group_log UNION ALL SELECT group_id FROM vault_h_groups"),
        _mismatch_sql("user", "vault_h_users", "hk_user_id", "user_id"),
        _mismatch_sql("group", "vault_h_groups", "hk_group_id", "group_id"),
    ]
)

_HK_G = hash_key_sql("group_id")
_REBUILD_KNOWN = f"(SELECT {_HK_G} FROM group_log WHERE event = 'create')"


def _reconcile_sql(table: str, existing: str, rebuilt: str, cols: str) -> str:
    return f"""
SELECT '{table}' AS table_name, s.status, count(k.status) AS key_count
FROM (VALUES ('both'), ('only_existing'), ('only_rebuild')) s(status)
LEFT JOIN (
  SELECT CASE WHEN max(e) = 1 AND max(r) = 1 THEN 'both' WHEN max(e) = 1 THEN 'only_existing' ELSE 'only_rebuild' END AS status
  FROM (SELECT {cols}, 1 AS e, 0 AS r FROM ({existing}) UNION ALL SELECT {cols}, 0, 1 FROM ({rebuilt}))
  GROUP BY {cols}) k ON k.status = s.status
GROUP BY s.status"""


VAULT_RECONCILE_SQL = " UNION ALL ".join(
    [
        _reconcile_sql(
            "h_users",
            "SELECT hk_user_id AS k FROM vault_h_users",
            f"SELECT {hash_key_sql('user_id')} AS k FROM group_log WHERE user_id IS NOT NULL",
            "k",
        ),
        _reconcile_sql(
            "h_groups",
            "SELECT hk_group_id AS k FROM vault_h_groups",
            f"SELECT {_HK_G} AS k FROM group_log WHERE event = 'create'",
            "k",
        ),
        _reconcile_sql(
            "l_user_group_activity",
            "SELECT hk_l_user_group_activity AS k FROM vault_l_user_group",
            f"SELECT {pair_key_sql(hash_key_sql('user_id'), _HK_G)} AS k FROM group_log "
            f"WHERE user_id IS NOT NULL AND {_HK_G} IN {_REBUILD_KNOWN}",
            "k",
        ),
        _reconcile_sql(
            "s_auth_history",
            "SELECT hk_l_user_group_activity AS k, user_id_from AS f, event AS ev, event_dt AS t FROM vault_s_auth_history",
            f"SELECT {pair_key_sql(hash_key_sql('user_id'), _HK_G)} AS k, user_id_from AS f, event AS ev, datetime AS t "
            f"FROM group_log WHERE user_id IS NOT NULL AND {_HK_G} IN {_REBUILD_KNOWN}",
            "k, f, ev, t",
        ),
    ]
)

HOT_KEY_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, group_id) AS INTEGER) AS rank, group_id, row_count,
       row_count / sum(row_count) OVER () AS share
FROM (SELECT group_id, count(*) AS row_count FROM group_log GROUP BY group_id)
QUALIFY rank <= 20"""
