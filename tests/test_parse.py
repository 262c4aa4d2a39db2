"""Parsing of group-log lines: reasons, typing, header handling and column independence.

All lines below are made up for these tests, including the deliberately broken ones.
"""

from pyspark.sql import functions as F

from vaultline.model import GROUP_LOG
from vaultline.plans.staging import parse_group_log
from vaultline.sources.delimited import accepted_rows, rejected_lines

BOM = "\ufeff"
LINES = [
    # (line, expected reason or None)
    ("group_id,user_id,user_id_from,event,datetime", "bad_integer"),
    ("1,10,,create,2024-01-01 10:00:00", None),
    ("1,11,10,add,2024-01-02 11:00:00", None),
    ("1,11,10,add,2024-01-02 11:00:00", None),
    ("1,11,,leave,2024-01-03 09:30:00", None),
    ("3000000000,11,,create,2024-01-04 00:00:00", None),
    ("3000000000,12,99,add,2024-01-05 00:00:00", None),
    (",12,,add,2024-01-06 00:00:00", "not_null"),
    ("1,12,10.0,add,2024-01-06 00:00:00", "bad_integer"),
    ("1,12,,add,not-a-date", "bad_timestamp"),
    ("1,12,,add", "field_count"),
    ('1,12,,"a,b",2024-01-06 00:00:00', "field_count"),
    ("", "field_count"),
    (BOM + "7,1,,add,2024-01-01 00:00:00", "bad_integer"),
    ("7,1,,add,2024-01-01 00:00:00\r", "bad_timestamp"),
    ("7,x,,add,2024-01-01 00:00:00", "bad_integer"),
    ("7,1e5,,add,2024-01-01 00:00:00", "bad_integer"),
    ("7, 12,,add,2024-01-01 00:00:00", "bad_integer"),
    ("7,+12,,add,2024-01-01 00:00:00", "bad_integer"),
    ("-5,1,,add,2024-01-01 00:00:00", None),
    ("7,99999999999999999999,,add,2024-01-01 00:00:00", "bad_integer"),
    ("7,9223372036854775807,,add,2024-01-01 00:00:00", None),
    ("7,1,,add,2024-02-30 10:00:00", "bad_timestamp"),
    ("7,1,,add,2024", "bad_timestamp"),
    ("7,1,,add,2024-01-01T10:00:00.123456", None),
    ("7,1,,add,2024-01-01 24:00:00", "bad_timestamp"),
    ("7,1,,add,2024-01-01 10:00:00.1234567", "bad_timestamp"),
    ("7,1,,Create ,", None),
    ("7,1,,add (invite link " + "z" * 60 + "),2024-01-01 00:00:00", None),
    ("x,1,,add,not-a-date", "bad_integer"),
]


def _lines(spark, lines=LINES, name="group_log_000001.csv"):
    rows = [(name, i + 1, text) for i, (text, _) in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_reasons_follow_rule_order(spark):
    parsed = parse_group_log(_lines(spark))
    got = {r.line_no: r.reason for r in parsed.select("line_no", "reason").collect()}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(LINES)}


def test_accepted_and_rejected_partition_the_input(spark):
    parsed = parse_group_log(_lines(spark))
    accepted = accepted_rows(parsed, GROUP_LOG)
    rejected = rejected_lines(parsed)
    assert accepted.count() + rejected.count() == len(LINES)
    keys = accepted.select("line_no").union(rejected.select("line_no"))
    assert keys.distinct().count() == len(LINES)


def test_typed_values(spark):
    parsed = parse_group_log(_lines(spark))
    rows = {r.line_no: r for r in accepted_rows(parsed, GROUP_LOG).collect()}
    assert rows[6].group_id == 3000000000
    assert rows[2].user_id_from is None
    assert rows[20].group_id == -5
    assert rows[25].datetime.microsecond == 123456
    assert rows[28].event == "Create " and rows[28].datetime is None
    assert len(rows[29].event) == 50


def test_validation_does_not_depend_on_selected_columns(spark):
    parsed = parse_group_log(_lines(spark))
    only_event = accepted_rows(parsed, GROUP_LOG).select("event").count()
    whole = accepted_rows(parsed, GROUP_LOG).count()
    assert only_event == whole


def test_overlong_event_rejected_on_request(spark):
    parsed = parse_group_log(_lines(spark), on_overlong="reject")
    got = {r.line_no: r.reason for r in parsed.select("line_no", "reason").collect()}
    assert got[29] == "too_long"
    assert got[9] == "bad_integer"


def test_header_skip_only_on_first_line(spark):
    lines = [
        (BOM + "group_id,user_id,user_id_from,event,datetime", None),
        ("1,10,,create,2024-01-01 10:00:00", None),
        ("group_id,user_id,user_id_from,event,datetime", None),
    ]
    parsed = parse_group_log(_lines(spark, lines), skip_header=True)
    statuses = {r.line_no: (r.status, r.reason) for r in parsed.select("line_no", "status", "reason").collect()}
    assert statuses == {1: ("header", None), 2: ("accepted", None), 3: ("rejected", "bad_integer")}


def test_only_group_log_objects_are_parsed(spark):
    lines = _lines(spark, [("1,10,,create,2024-01-01 10:00:00", None)], name="users_000001.csv")
    assert parse_group_log(lines).count() == 0
    assert parse_group_log(lines.withColumn("file_name", F.lit("group_log_000001.csv"))).count() == 1


def test_side_feeds_keep_commas_in_messages_and_type_fields(spark):
    from vaultline.sources.side_feeds import parse_side_feed, side_feed_table

    # Made-up side-feed objects, headers first.
    rows = [
        ("dialogs_000001.csv", 1, "message_id,message_ts,message_from,message_to,message,message_group"),
        ("dialogs_000001.csv", 2, "3,2024-06-27 15:17:04,11,14,hello , there, friend,18"),
        ("dialogs_000001.csv", 3, "4,2024-06-27 15:17:05,11,14,plain,"),
        ("dialogs_000001.csv", 4, "5,not-a-time,11,14,x,1"),
        ("groups_000001.csv", 1, "id,admin_id,group_name,registration_dt,is_private"),
        ("groups_000001.csv", 2, "8,37,Vori club,2023-09-27 06:48:48,True"),
        ("groups_000001.csv", 3, "9,37,Other club,2023-09-27 06:48:48,maybe"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    dialogs = {r.message_id: r for r in side_feed_table(lines, "dialogs").collect()}
    assert dialogs[3].message == "hello , there, friend" and dialogs[3].message_group == 18
    assert dialogs[4].message == "plain" and dialogs[4].message_group is None
    statuses = {r.line_no: (r.status, r.reason) for r in parse_side_feed(lines, "dialogs").collect()}
    assert statuses[1] == ("header", None) and statuses[4] == ("rejected", "bad_timestamp")
    groups = {r.line_no: (r.status, r.reason, r.is_private) for r in parse_side_feed(lines, "groups").collect()}
    assert groups[2] == ("accepted", None, True)
    assert groups[3][:2] == ("rejected", "bad_boolean")


def test_side_feeds_job_returns_typed_rows_of_every_feed(spark, small_tables):
    from vaultline.jobs.ingest import side_feed_counts, side_feeds_parse

    rows = side_feeds_parse(spark, small_tables)
    types = dict(rows.dtypes)
    assert (types["id"], types["age"], types["is_private"], types["message_ts"]) == ("bigint", "bigint", "boolean", "timestamp_ntz")
    counts = {r.feed: r.line_count for r in side_feed_counts(spark, small_tables).where("status = 'accepted'").collect()}
    assert {r["feed"]: r["count"] for r in rows.groupBy("feed").count().collect()} == counts and len(counts) == 3
    assert rows.where("feed = 'dialogs' and message_id is null or feed <> 'dialogs' and id is null").count() == 0
