"""Column expressions: hash keys, calendar periods and audit columns."""

from vaultline.functions.audit import DEFAULT_SOURCE, load_timestamp, with_audit
from vaultline.functions.calendar import partition_date, period_start, period_tier
from vaultline.functions.keys import hash_key, hash_key_sql, pair_key_sql

__all__ = [
    "DEFAULT_SOURCE",
    "hash_key",
    "hash_key_sql",
    "load_timestamp",
    "pair_key_sql",
    "partition_date",
    "period_start",
    "period_tier",
    "with_audit",
]
