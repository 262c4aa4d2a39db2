"""Stored layout: date directories and pruning, buckets, sorted files and compaction."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vaultline.plans import layout as Y

AS_OF = dt.date(2024, 7, 1)


@pytest.fixture(scope="module")
def satellite(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/vault_s_auth_history.parquet")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitioned_write_prunes_dates(spark, scratch, satellite):
    path = os.path.join(scratch, "sat")
    Y.write_partitioned(satellite, path, "event_dt")
    dirs = {os.path.basename(p) for p in glob.glob(f"{path}/partition_date=*")}
    dates = {r[0] for r in satellite.select(F.to_date("event_dt")).distinct().collect()}
    assert len(dirs) == len(dates)
    month = Y.read_date_range(spark, path, dt.date(2022, 6, 1), dt.date(2022, 6, 30))
    plan = _plan(month)
    assert "PartitionFilters" in plan and "partition_date" in plan
    want = satellite.where(F.to_date("event_dt").between(dt.date(2022, 6, 1), dt.date(2022, 6, 30)))
    assert _sorted(month) == _sorted(want)
    assert spark.read.parquet(path).count() == satellite.count()


def test_bucketed_table_groups_without_exchange(spark, scratch, satellite):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        Y.write_bucketed(spark, satellite, "sat_bucketed_test", os.path.join(scratch, "b"), "hk_l_user_group_activity", 4, "event_dt")
        table = spark.table("sat_bucketed_test")
        grouped = table.groupBy("hk_l_user_group_activity").count()
        assert "Exchange" not in _plan(grouped)
        assert table.count() == satellite.count()
        files = glob.glob(os.path.join(scratch, "b", "*.parquet"))
        assert len(files) <= 4
        # All rows of one key share one bucket file.
        per_key = {}
        for f in files:
            for k in pq.read_table(f, columns=["hk_l_user_group_activity"]).column(0).to_pylist():
                per_key.setdefault(k, set()).add(f)
        assert all(len(v) == 1 for v in per_key.values())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sorted_files_ascend(spark, scratch, satellite):
    path = os.path.join(scratch, "sorted")
    Y.write_sorted(satellite, path, "event_dt", "hk_l_user_group_activity", 4)
    files = sorted(glob.glob(f"{path}/*.parquet"))
    assert len(files) >= 2
    total = 0
    for f in files:
        values = pq.read_table(f, columns=["event_dt"]).column(0).to_pylist()
        non_null = [v for v in values if v is not None]
        assert non_null == sorted(non_null)
        total += len(values)
    assert total == satellite.count()


def test_compaction_keeps_rows_and_refuses_its_input(spark, scratch, satellite):
    path = os.path.join(scratch, "compacted")
    Y.compact_by_age(satellite, path, "event_dt", AS_OF)
    stored = spark.read.parquet(path).drop("period")
    assert _sorted(stored) == _sorted(satellite)
    periods = {r[0] for r in spark.read.parquet(path).select("period").distinct().collect()}
    assert all(p is None or p.day == 1 or p >= dt.date(2024, 5, 1) for p in periods)
    source = os.path.join(scratch, "src")
    satellite.write.parquet(source)
    with pytest.raises(ValueError):
        Y.compact_by_age(spark.read.parquet(source), source, "event_dt", AS_OF)


def test_file_count_grows_with_the_rows(spark):
    assert [Y.file_count(spark.range(n), rows_per_file=10) for n in (0, 10, 11, 35, 100)] == [1, 1, 2, 4, 16]
