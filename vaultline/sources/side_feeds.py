"""The users, groups and dialogs feeds, parsed into typed tables beside the group log.

Each object starts with a header line, which is skipped; every other line is validated
and typed like the group log (see :mod:`vaultline.sources.delimited`). A dialog message
may contain commas, so it takes everything between the fixed leading fields and the
trailing group field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.model import DelimitedSpec, FieldSpec
from vaultline.sources.delimited import (
    BYTE_ORDER_MARK,
    REASON_BAD_BOOLEAN,
    REASON_BAD_INTEGER,
    REASON_BAD_TIMESTAMP,
    REASON_FIELD_COUNT,
    REASON_NOT_NULL,
    STATUS_ACCEPTED,
    boolean_ok,
    integer_ok,
    parse_delimited,
    timestamp_ok,
)
from vaultline.sources.landing import select_feeds

USERS = DelimitedSpec(
    fields=(
        FieldSpec("id", "bigint", required=True),
        FieldSpec("chat_name", "string"),
        FieldSpec("registration_dt", "timestamp"),
        FieldSpec("country", "string"),
        FieldSpec("age", "bigint"),
    )
)
GROUPS = DelimitedSpec(
    fields=(
        FieldSpec("id", "bigint", required=True),
        FieldSpec("admin_id", "bigint"),
        FieldSpec("group_name", "string"),
        FieldSpec("registration_dt", "timestamp"),
        FieldSpec("is_private", "boolean"),
    )
)
DIALOGS = DelimitedSpec(
    fields=(
        FieldSpec("message_id", "bigint", required=True),
        FieldSpec("message_ts", "timestamp"),
        FieldSpec("message_from", "bigint"),
        FieldSpec("message_to", "bigint"),
        FieldSpec("message", "string"),
        FieldSpec("message_group", "bigint"),
    ),
    free_text="message",
)
SIDE_FEEDS = {"users": USERS, "groups": GROUPS, "dialogs": DIALOGS}


def parse_side_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Annotated lines of one side feed: ``status``, ``reason`` and typed fields."""
    spec = SIDE_FEEDS[feed]
    feed_lines = select_feeds(lines, (feed,)).drop("feed")
    return parse_delimited(feed_lines, spec, skip_header=True)


def side_feed_table(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of the accepted lines of one side feed, with object and line number."""
    spec = SIDE_FEEDS[feed]
    parsed = parse_side_feed(lines, feed)
    return parsed.where(F.col("status") == F.lit(STATUS_ACCEPTED)).select("file_name", "line_no", *spec.names)


def side_feed_fields() -> dict[str, str]:
    """Every field of the three feeds with its type; ``id`` and ``registration_dt`` belong to two feeds."""
    types = {"timestamp": "timestamp_ntz"}
    return {f.name: types.get(f.kind, f.kind) for spec in SIDE_FEEDS.values() for f in spec.fields}


def _raw_values(name: str, parts: Column, feed: Column) -> Column:
    """The text of one field, wherever it stands in the line's feed; an empty one is NULL."""
    out = F.lit(None).cast("string")
    for f, spec in SIDE_FEEDS.items():
        if name not in spec.names:
            continue
        at, count = spec.names.index(name), len(spec.fields)
        if spec.free_text is None or at < spec.names.index(spec.free_text):
            value = F.get(parts, F.lit(at))
        elif name == spec.free_text:
            value = F.array_join(F.slice(parts, at + 1, F.greatest(F.size(parts) - (count - 1), F.lit(0))), spec.delimiter)
        else:
            value = F.get(parts, F.size(parts) - (count - at))
        out = F.when(feed == F.lit(f), F.nullif(value, F.lit(""))).otherwise(out)
    return out


def _by_feed(feed: Column, values: dict[str, object]) -> Column:
    out = F.lit(None)
    for f, value in values.items():
        out = F.when(feed == F.lit(f), F.lit(value)).otherwise(out)
    return out


def parse_side_feeds(lines: DataFrame) -> DataFrame:
    """All three feeds parsed in one pass: one row per line that is no header.

    ``feed, file_name, line_no, reason, line`` and the fields of all feeds. An accepted line has
    its own feed's fields, a refused one ``reason`` and ``line``; everything else is NULL.
    """
    feed, line, types = F.col("feed"), F.col("line"), side_feed_fields()
    header = _by_feed(feed, {f: spec.header for f, spec in SIDE_FEEDS.items()})
    is_header = (F.col("line_no") == 1) & (F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "") == header)
    rows = select_feeds(lines, tuple(SIDE_FEEDS)).where(~F.coalesce(is_header, F.lit(False)))
    # inline() hands its columns on as values, so that each line is split once and each field cut
    # out once, however many checks look at it.
    split = F.struct(F.split(line, ",", -1).alias("parts"))
    rows = rows.select("feed", "file_name", "line_no", "line", F.inline(F.array(split)))
    raw = F.struct(F.size("parts").alias("_size"), *(_raw_values(n, F.col("parts"), feed).alias(n) for n in types))
    rows = rows.select("feed", "file_name", "line_no", "line", F.inline(F.array(raw)))

    count = _by_feed(feed, {f: len(spec.fields) for f, spec in SIDE_FEEDS.items()})
    open_ended = feed.isin([f for f, spec in SIDE_FEEDS.items() if spec.free_text])
    first = {f: F.col(spec.names[0]) for f, spec in SIDE_FEEDS.items()}
    reason = F.when((F.col("_size") < count) | ((F.col("_size") > count) & ~open_ended), F.lit(REASON_FIELD_COUNT))
    reason = reason.when(_by_feed(feed, first).isNull(), F.lit(REASON_NOT_NULL))
    for kind, valid, why in (
        ("bigint", integer_ok, REASON_BAD_INTEGER),
        ("boolean", boolean_ok, REASON_BAD_BOOLEAN),
        ("timestamp_ntz", timestamp_ok, REASON_BAD_TIMESTAMP),
    ):
        for name in (n for n, t in types.items() if t == kind):
            reason = reason.when(~valid(F.col(name)), F.lit(why))
    rows = rows.select("*", F.inline(F.array(F.struct(reason.alias("reason")))))
    accepted = F.col("reason").isNull()
    return rows.select(
        "feed",
        "file_name",
        "line_no",
        "reason",
        F.when(~accepted, line).alias("line"),
        *(F.when(accepted, F.col(n).try_cast(t)).alias(n) for n, t in types.items()),
    )
