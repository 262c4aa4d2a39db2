"""The landing stream: per-line outcomes, restarts, replays and the vault it keeps current.

All object contents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from vaultline.jobs.streams import stream_vault_report
from vaultline.model import GROUP_LOG, LOG_COLUMNS
from vaultline.plans.staging import parse_group_log
from vaultline.plans.vault_load import load_incremental, read_vault, stored_counts
from vaultline.sources.delimited import accepted_rows
from vaultline.streaming.landing_stream import StreamPaths, _batch_handler, line_outcomes, run_landing_stream

LOAD_DT = dt.datetime(2024, 7, 1)

FIRST = [
    "group_id,user_id,user_id_from,event,datetime",
    "1,10,,create,2024-01-01 10:00:00",
    "2,11,,add,2024-01-02 11:00:00",
    "1,12,10,add,x",
]
SECOND = ["2,13,,create,2024-01-03 00:00:00", "1,14,,leave,2024-01-04 00:00:00", ",1,,add,2024-01-01 00:00:00"]
THIRD = ["3,15,,add,2024-01-05 00:00:00", "1,10,,create,2024-01-01 10:00:00"]


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _outcomes(spark, paths):
    return sorted((r.file_name, r.line_no, r.status, r.reason) for r in line_outcomes(spark, paths).collect())


def test_each_line_once_across_restart(spark, scratch):
    source = os.path.join(scratch, "landing")
    paths = StreamPaths.under(source, scratch)
    _land(source, "group_log_000001.csv", FIRST)
    _land(source, "group_log_000002.csv", SECOND)
    run_landing_stream(spark, paths, max_files_per_trigger=1)
    _land(source, "group_log_000003.csv", THIRD)
    run_landing_stream(spark, paths, max_files_per_trigger=1)
    got = _outcomes(spark, paths)
    assert len(got) == len(FIRST) + len(SECOND) + len(THIRD)
    assert len({(f, n) for f, n, _, _ in got}) == len(got)
    assert ("group_log_000001.csv", 1, "rejected", "bad_integer") in got
    assert ("group_log_000002.csv", 3, "rejected", "not_null") in got
    batches = spark.read.parquet(paths.staging).select("batch_id").distinct().count()
    assert batches == 3


def test_replayed_batch_changes_nothing(spark, scratch):
    source = os.path.join(scratch, "landing")
    paths = StreamPaths.under(source, scratch, with_vault=True)
    _land(source, "group_log_000001.csv", FIRST)
    handle = _batch_handler(spark, paths, LOAD_DT, "s3")
    batch = spark.read.option("lineSep", "\n").text(source).select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_size").alias("file_size"),
    )
    handle(batch, 0)
    first = (_outcomes(spark, paths), stored_counts(spark, paths.vault))
    handle(batch, 0)
    assert (_outcomes(spark, paths), stored_counts(spark, paths.vault)) == first


def test_stream_vault_equals_one_incremental_load(spark, scratch):
    source = os.path.join(scratch, "landing")
    _land(source, "group_log_000001.csv", FIRST)
    _land(source, "group_log_000002.csv", SECOND)
    _land(source, "group_log_000003.csv", THIRD)
    report = {
        r.table_name: r.rows_added
        for r in stream_vault_report(spark, source, os.path.join(scratch, "s"), LOAD_DT, max_files_per_trigger=1).collect()
    }
    rows = [
        ("group_log_00000%d.csv" % (i + 1), n + 1, line)
        for i, lines in enumerate((FIRST, SECOND, THIRD))
        for n, line in enumerate(lines)
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    accepted = accepted_rows(parse_group_log(lines), GROUP_LOG).select(*LOG_COLUMNS)
    once = load_incremental(spark, accepted, os.path.join(scratch, "once"), LOAD_DT)
    assert {k: report[k] for k in once} == once
    assert report["rejects"] == 3
    vault = read_vault(spark, os.path.join(scratch, "s", "vault"))
    assert vault["s_auth_history"].where(F.col("hk_l_user_group_activity").isNull()).count() == 0


def test_vault_stream_is_independent_of_batching(spark, scratch):
    bad = ["group_id,user_id,user_id_from,event,datetime"]
    again = ["1,16,,create,2024-02-01 00:00:00", "2,11,,add,2024-01-02 11:00:00"]
    objects = [bad, FIRST, SECOND, again]

    def report(name, restart, **options):
        source, root = os.path.join(scratch, name, "landing"), os.path.join(scratch, name)
        total = {}
        for i, lines in enumerate(objects):
            _land(source, f"group_log_00000{i}.csv", lines)
            if restart or i == len(objects) - 1:
                for r in stream_vault_report(spark, source, root, LOAD_DT, **options).collect():
                    whole = r.table_name in ("quarantine", "rejects")
                    total[r.table_name] = r.rows_added + (0 if whole else total.get(r.table_name, 0))
        return total

    once = report("once", False)
    assert once["h_groups"] == 3  # group 1 was created twice, group 2 once
    assert report("single", False, max_files_per_trigger=1) == once
    assert report("restarted", True) == once
