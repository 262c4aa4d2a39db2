"""Positional parsing of delimited lines into typed rows plus a reject reason.

Every line is split on every delimiter: quotes mean nothing and there are no escapes. An
empty field is NULL. A line is refused for the first rule it breaks, in this order:

``field_count``   not exactly as many fields as the spec
``not_null``      a required field is NULL
``bad_integer``   a BIGINT field that is not an optional ``-`` followed by digits, or is
                  out of the signed 64-bit range (spaces, ``+`` and decimals fail)
``too_long``      (only with ``on_overlong="reject"``) a text field over its length
``bad_boolean``   a boolean field that is neither ``true`` nor ``false``, case ignored
``bad_timestamp`` a timestamp field not of the form ``YYYY-MM-DD[ T]HH:MM:SS[.f{1,6}]``
                  or not a real calendar date and time

Over-long text is cut to its declared length by default. Validation is one projection
over the raw line and the accepted/rejected split filters on its result, so which
columns a later query selects never changes which lines pass; ``spark.read.csv`` does not
give that guarantee. All checks are built-in expressions (regular expressions guard
``try_cast``, which alone would accept ``2024`` as a timestamp or `` 12`` as a number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.model import DelimitedSpec, FieldSpec

REASON_FIELD_COUNT = "field_count"
REASON_NOT_NULL = "not_null"
REASON_BAD_INTEGER = "bad_integer"
REASON_TOO_LONG = "too_long"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_BAD_BOOLEAN = "bad_boolean"
REASONS = (
    REASON_FIELD_COUNT,
    REASON_NOT_NULL,
    REASON_BAD_INTEGER,
    REASON_TOO_LONG,
    REASON_BAD_TIMESTAMP,
    REASON_BAD_BOOLEAN,
)

# \z is the very end of the text; $ would also match before a trailing line break.
# Field patterns without anchors; \z is the very end of the text ($ would also match
# before a trailing line break).
INTEGER_BODY = r"-?[0-9]+"
# Date, space or 'T', time with hours 00-23, optional 1-6 fraction digits. Calendar
# validity (30 February, year 0) is checked after the pattern.
TIMESTAMP_BODY = (
    r"[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])[ T]"
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
)
BOOLEAN_BODY = r"(?i:true|false)"
INTEGER_PATTERN = "^" + INTEGER_BODY + r"\z"
TIMESTAMP_PATTERN = "^" + TIMESTAMP_BODY + r"\z"
BYTE_ORDER_MARK = "\ufeff"

STATUS_ACCEPTED = "accepted"
STATUS_REJECTED = "rejected"
STATUS_HEADER = "header"


def _raw_field(parts: Column, index: int) -> Column:
    value = F.get(parts, index)
    return F.when(value != F.lit(""), value)


def integer_ok(raw: Column) -> Column:
    return raw.isNull() | (raw.rlike(INTEGER_PATTERN) & raw.try_cast("bigint").isNotNull())


def _timestamp_value(raw: Column) -> Column:
    return raw.try_cast("timestamp_ntz")


def timestamp_ok(raw: Column) -> Column:
    value = _timestamp_value(raw)
    return raw.isNull() | (
        raw.rlike(TIMESTAMP_PATTERN) & value.isNotNull() & (F.substring(raw, 1, 4) != F.lit("0000"))
    )


def boolean_ok(raw: Column) -> Column:
    return raw.isNull() | F.lower(raw).isin("true", "false")


def _line_pattern(spec: DelimitedSpec) -> str:
    """One pattern for the whole line: right field count and every field's form."""
    delim = "\\Q" + spec.delimiter + "\\E"
    other = "[^" + spec.delimiter.replace("\\", "\\\\").replace("]", "\\]") + "]"
    parts = []
    for f in spec.fields:
        if f.kind == "bigint":
            body = INTEGER_BODY
        elif f.kind == "timestamp":
            body = TIMESTAMP_BODY
        elif f.kind == "boolean":
            body = BOOLEAN_BODY
        elif f.name == spec.free_text:
            body = "(?s:.+)"
        else:
            body = other + "+"
        parts.append(body if f.required else f"(?:{body})?")
    return "^" + delim.join(parts) + r"\z"


def _accepted(line: Column, raw: dict[str, Column], spec: DelimitedSpec, reject_long: bool) -> Column:
    """True exactly when no rule refuses the line; cheap enough to run inside a filter.

    One pattern checks the field count and the form of every field; only the checks a
    pattern cannot express (64-bit range, calendar validity, length) look at fields.
    """
    checks = [line.rlike(_line_pattern(spec))]
    for f in spec.fields:
        value = raw[f.name]
        if f.kind == "bigint":
            checks.append(value.isNull() | value.try_cast("bigint").isNotNull())
        elif f.kind == "timestamp":
            checks.append(
                value.isNull()
                | (_timestamp_value(value).isNotNull() & (F.substring(value, 1, 4) != F.lit("0000")))
            )
        elif reject_long and f.max_length is not None:
            checks.append(value.isNull() | (F.length(value) <= f.max_length))
    return _all(checks)


def _absorb_free_text(parts: Column, spec: DelimitedSpec) -> tuple[Column, Column]:
    """Re-join the pieces of the free-text field; a line needs at least all fields."""
    n = len(spec.fields)
    i = spec.names.index(spec.free_text)
    after = n - i - 1
    size = F.size(parts)
    pieces = [F.slice(parts, 1, i)] if i else []
    pieces.append(F.array(F.array_join(F.slice(parts, i + 1, size - F.lit(n - 1)), spec.delimiter)))
    if after:
        pieces.append(F.slice(parts, size - F.lit(after - 1), F.lit(after)))
    rebuilt = F.when(size >= F.lit(n), F.concat(*pieces)).otherwise(parts)
    return rebuilt, size >= F.lit(n)


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def parse_delimited(
    lines: DataFrame,
    spec: DelimitedSpec,
    *,
    on_overlong: str = "truncate",
    skip_header: bool = False,
    line_col: str = "line",
) -> DataFrame:
    """Annotate each line with ``status``, ``reason`` and the typed fields.

    ``lines`` carries at least ``line_col``; other columns (object name, line number)
    pass through. With ``skip_header`` a first line (``line_no`` 1) equal to the spec's
    header, after one leading byte-order mark, gets status ``header`` and is neither
    accepted nor rejected. Typed fields are meaningful on accepted lines only.
    """
    if on_overlong not in ("truncate", "reject"):
        raise ValueError("on_overlong must be 'truncate' or 'reject'")
    n = len(spec.fields)
    parts = F.split(F.col(line_col), _split_pattern(spec.delimiter), -1)
    count_ok = F.size(parts) == F.lit(n)
    if spec.free_text is not None:
        parts, count_ok = _absorb_free_text(parts, spec)
    raw = {f.name: _raw_field(parts, i) for i, f in enumerate(spec.fields)}

    def of_kind(kind: str) -> list[FieldSpec]:
        return [f for f in spec.fields if f.kind == kind]

    required_ok = _all([raw[f.name].isNotNull() for f in spec.fields if f.required])
    integers_ok = _all([integer_ok(raw[f.name]) for f in of_kind("bigint")])
    lengths_ok = _all(
        [
            raw[f.name].isNull() | (F.length(raw[f.name]) <= f.max_length)
            for f in of_kind("string")
            if f.max_length is not None
        ]
    )
    timestamps_ok = _all([timestamp_ok(raw[f.name]) for f in of_kind("timestamp")])
    booleans_ok = _all([boolean_ok(raw[f.name]) for f in of_kind("boolean")])

    reason = (
        F.when(~count_ok, F.lit(REASON_FIELD_COUNT))
        .when(~required_ok, F.lit(REASON_NOT_NULL))
        .when(~integers_ok, F.lit(REASON_BAD_INTEGER))
    )
    if on_overlong == "reject":
        reason = reason.when(~lengths_ok, F.lit(REASON_TOO_LONG))
    if of_kind("boolean"):
        reason = reason.when(~booleans_ok, F.lit(REASON_BAD_BOOLEAN))
    reason = reason.when(~timestamps_ok, F.lit(REASON_BAD_TIMESTAMP))

    is_header = F.lit(False)
    if skip_header:
        is_header = (F.col("line_no") == F.lit(1)) & (
            F.regexp_replace(F.col(line_col), "^" + BYTE_ORDER_MARK, "") == F.lit(spec.header)
        )
    ok = _accepted(F.col(line_col), raw, spec, on_overlong == "reject")
    # status is what filters use: it needs only the cheap predicate. The first failing
    # rule is worked out for refused lines alone.
    annotated = lines.withColumns(
        {
            "status": F.when(is_header, F.lit(STATUS_HEADER))
            .when(ok, F.lit(STATUS_ACCEPTED))
            .otherwise(F.lit(STATUS_REJECTED)),
        }
    ).withColumn("reason", F.when(F.col("status") == F.lit(STATUS_REJECTED), reason))
    typed = {}
    for f in spec.fields:
        value = raw[f.name]
        if f.kind == "bigint":
            value = value.try_cast("bigint")
        elif f.kind == "timestamp":
            value = _timestamp_value(value)
        elif f.kind == "boolean":
            value = F.lower(value) == F.lit("true")
        elif f.max_length is not None:
            value = F.substring(value, 1, f.max_length)
        typed[f.name] = value
    return annotated.withColumns(typed)


def _split_pattern(delimiter: str) -> str:
    # split() takes a regular expression; quote the delimiter so any character works.
    return "\\Q" + delimiter + "\\E"


def accepted_rows(parsed: DataFrame, spec: DelimitedSpec, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed rows of accepted lines, with the ``keep`` lineage columns first."""
    return parsed.where(F.col("status") == F.lit(STATUS_ACCEPTED)).select(*keep, *spec.names)


def rejected_lines(parsed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), line_col: str = "line") -> DataFrame:
    """Refused lines, exactly as stored, with the first reason each fails."""
    return parsed.where(F.col("status") == F.lit(STATUS_REJECTED)).select(*keep, line_col, "reason")
