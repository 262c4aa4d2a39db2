"""Data Vault loaders for the group-activity log: hubs, link, satellite and quarantine.

The log (``group_id, user_id, user_id_from, event, datetime``) feeds

* ``h_users``: one row per distinct acting user;
* ``h_groups``: one row per distinct (group, creation time) of creation events;
* ``l_user_group_activity``: one row per distinct resolved (user, group) pair;
* ``s_auth_history``: one row per distinct resolved (pair, inviter, event, time).

A row is *resolved* when its user is known (not NULL) and its group is known: it has a
creation row in the same log or, when loading into an existing vault, a key in the group
hub. Unresolved rows never reach the link or satellite; they are returned by
:func:`quarantine_rows` with a reason, so nothing is dropped silently.

Plan shape. Every builder removes duplicates before any join (partial aggregation runs
map-side, so a hot group or a hot account collapses before the shuffle) and computes hash
keys after the ``distinct`` (one MD5 per distinct value, not per row). Hub keys are pure
functions of business keys, so the link and satellite derive them directly instead of
joining back to the hubs. The one join left, "is this group known?", has a side with one
row per group; adaptive execution broadcasts it when its measured size is small and
otherwise splits the skewed partitions of the log side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.audit import DEFAULT_SOURCE
from vaultline.functions.keys import hash_key
from vaultline.model import CREATE_EVENT, H_GROUPS, H_USERS, L_USER_GROUP, LOG_COLUMNS, S_AUTH_HISTORY, SATELLITE_PAYLOAD
from vaultline.operators.loaders import new_rows, vault_rows

REASON_NULL_USER = "null_user"
REASON_UNKNOWN_GROUP = "unknown_group"


def is_creation() -> Column:
    """Exact match on the creation event: case, spaces and Unicode matter; NULL is not."""
    return F.coalesce(F.col("event") == F.lit(CREATE_EVENT), F.lit(False))


def creation_rows(log: DataFrame) -> DataFrame:
    """Log rows whose event is exactly ``create``; repeated rows stay repeated."""
    return log.where(F.col("event") == F.lit(CREATE_EVENT))


def known_group_keys(log: DataFrame, existing_groups: DataFrame | None = None) -> DataFrame:
    """Distinct ``hk_group_id`` of groups created in ``log`` or already in the group hub."""
    keys = creation_rows(log).select("group_id").distinct().select(hash_key("group_id").alias("hk_group_id"))
    if existing_groups is not None:
        keys = keys.unionByName(existing_groups.select("hk_group_id")).distinct()
    return keys.where(F.col("hk_group_id").isNotNull())


# Hubs ---------------------------------------------------------------------------------


def hub_users(log: DataFrame, load_dt: dt.datetime, load_src: str = DEFAULT_SOURCE) -> DataFrame:
    """User hub rows: every distinct non-NULL ``user_id``, from rows of any event.

    Inviters (``user_id_from``) are plain satellite attributes and are not added.
    """
    return vault_rows(log.where(F.col("user_id").isNotNull()), H_USERS, load_dt, load_src)


def hub_groups(
    log: DataFrame, load_dt: dt.datetime, load_src: str = DEFAULT_SOURCE, *, earliest: bool = False
) -> DataFrame:
    """Group hub rows from creation events.

    By default one row per distinct (group, creation time): a group created twice keeps
    two rows with one key, which the primary-key check then reports. With ``earliest``
    each group keeps only its earliest non-NULL creation time, so the key stays unique.
    """
    created = creation_rows(log)
    if earliest:
        created = created.groupBy("group_id").agg(F.min("datetime").alias("datetime"))
    return vault_rows(created, H_GROUPS, load_dt, load_src)


# Link and satellite -------------------------------------------------------------------


def link_rows(
    log: DataFrame, known_keys: DataFrame, load_dt: dt.datetime, load_src: str = DEFAULT_SOURCE
) -> DataFrame:
    """Link rows: one per distinct resolved (user, group) pair, keyed by both hub keys."""
    users = log.where(F.col("user_id").isNotNull())
    return vault_rows(users, L_USER_GROUP, load_dt, load_src, known={"hk_group_id": known_keys})


def satellite_rows(
    log: DataFrame, known_keys: DataFrame, load_dt: dt.datetime, load_src: str = DEFAULT_SOURCE
) -> DataFrame:
    """Satellite rows: one per distinct resolved (pair, inviter, event, time), NULLs equal.

    No change detection and no end dates: the satellite is an event history.
    """
    users = log.where(F.col("user_id").isNotNull())
    return vault_rows(users, S_AUTH_HISTORY, load_dt, load_src, known={"hk_group_id": known_keys})


def quarantine_rows(log: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Unresolved log rows, repeats kept, with ``reason`` ``null_user`` or ``unknown_group``."""
    # A group is hashed and looked up once, however many rows it has; only rows of unknown groups join.
    groups = log.select("group_id").distinct().withColumn("hk_group_id", hash_key("group_id"))
    unknown = groups.join(known_keys, "hk_group_id", "left_anti").select("group_id")
    no_user = log.where(F.col("user_id").isNull()).withColumn("reason", F.lit(REASON_NULL_USER))
    no_group = log.where(F.col("user_id").isNotNull()).join(unknown, "group_id", "left_semi")
    no_group = no_group.withColumn("reason", F.lit(REASON_UNKNOWN_GROUP))
    return no_user.select(*LOG_COLUMNS, "reason").unionByName(no_group.select(*LOG_COLUMNS, "reason"))


def unresolved_counts(log: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Number of unresolved log rows per reason (reasons with none have no row)."""
    return quarantine_rows(log, known_keys).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))


# New-row tests for incremental loads ---------------------------------------------------


def new_by_key(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Candidates whose ``key`` is not yet in ``existing`` (anti join; NULL keys excluded).

    Written as ``left_anti`` rather than ``NOT IN``: ``NOT IN`` turns into a null-aware
    anti join that must broadcast the whole target, and a single NULL target key would
    make it return nothing.
    """
    targets = existing.select(key).where(F.col(key).isNotNull())
    return candidates.where(F.col(key).isNotNull()).join(targets, key, "left_anti")


def new_satellite_rows(
    candidates: DataFrame, existing: DataFrame, payload: tuple[str, ...] = SATELLITE_PAYLOAD
) -> DataFrame:
    """Satellite candidates absent from ``existing``, comparing the payload NULL-safely.

    ``user_id_from`` is often NULL, so an ordinary equality would never match and every
    replay would add the same rows again.
    """
    return new_rows(candidates, existing, list(payload))


def new_by_key_probing(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """:func:`new_by_key` for a batch that is small beside the stored table.

    The stored table is first reduced to the batch's keys. Where those are few, Spark
    broadcasts them by their measured size and never shuffles the stored table. The
    candidates are computed twice, which a large batch can't afford.
    """
    keys = candidates.select(key).where(F.col(key).isNotNull()).distinct()
    seen = existing.select(key).join(keys, key, "left_semi")
    return candidates.where(F.col(key).isNotNull()).join(seen, key, "left_anti")


def on_dates(existing: DataFrame, date_column: str, dates: list) -> DataFrame:
    """The stored rows whose partition column has one of ``dates``; other directories aren't read."""
    keep = F.col(date_column).isin([d for d in dates if d is not None])
    if any(d is None for d in dates):
        keep = keep | F.col(date_column).isNull()
    return existing.where(keep)


def new_satellite_rows_pruned(
    candidates: DataFrame,
    existing: DataFrame,
    *,
    date_column: str | None = None,
    dates: list | None = None,
    payload: tuple[str, ...] = SATELLITE_PAYLOAD,
) -> DataFrame:
    """:func:`new_satellite_rows` reading only what the batch can match.

    Equal payloads have equal event times, hence equal dates: with the stored table's
    date partition column and the batch's dates, the stored satellite is pruned to those
    directories.
    """
    stored = existing if date_column is None or dates is None else on_dates(existing, date_column, dates)
    stored = stored.select(*payload)
    wanted = candidates.select(*[F.col(c).alias(f"_p_{c}") for c in payload]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in payload]
    return new_satellite_rows(candidates, stored.join(wanted, cond, "left_semi"), payload)
