"""Approximate profiles against exact counts, and the shape of the loader plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.jobs import quality, vault
from vaultline.operators.lookups import link_lookup
from vaultline.operators import profiling as P
from vaultline.operators import vault as V


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/group_log.parquet")


def test_approx_distinct_within_five_percent(spark, log):
    est = {r.key_kind: r.estimate for r in P.approx_distinct_keys(log).collect()}
    exact = {
        "user": log.where(F.col("user_id").isNotNull()).select("user_id").distinct().count(),
        "group": log.select("group_id").distinct().count(),
        "pair": log.where(F.col("user_id").isNotNull()).select("user_id", "group_id").distinct().count(),
    }
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_approx_hot_groups_bounds(spark, log):
    n = log.count()
    shares = {r.group_id: r["count"] / n for r in log.groupBy("group_id").count().collect()}
    got = {r.group_id: r.est_share for r in P.approx_hot_keys(log).collect()}
    for g, s in shares.items():
        if s >= 0.01:
            assert g in got
        if s < 0.009:
            assert g not in got
    for g, e in got.items():
        assert abs(e - shares[g]) <= 0.001


def test_hot_key_report_is_exact_top_twenty(spark, log):
    rows = P.top_keys(log).collect()
    assert [r["rank"] for r in rows] == list(range(1, 21))
    counts = sorted(((-r["count"], r.group_id) for r in log.groupBy("group_id").count().collect()))[:20]
    assert [(-c, g) for c, g in counts] == [(r.row_count, r.group_id) for r in rows]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [vault.hub_users, vault.hub_groups, vault.link_user_group, vault.sat_auth_history, vault.quarantine_unresolved,
     vault.sat_incremental, vault.link_lookup, quality.vault_integrity_report, quality.unknown_inviters],
)
def test_loader_plans_stay_in_the_jvm(spark, small_tables, job):
    plan = _physical(job(spark, small_tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = _physical(vault.hub_users(spark, small_tables))
    assert "ReadSchema: struct<user_id:bigint>" in plan
    created = V.creation_rows(spark.read.parquet(f"{small_tables}/group_log.parquet")).select("group_id")
    assert "PushedFilters: [IsNotNull(event), EqualTo(event,create)]" in _physical(created)


def test_dedup_happens_before_the_join(spark, small_tables):
    log = spark.read.parquet(f"{small_tables}/group_log.parquet")
    for built in (
        V.link_rows(log, V.known_group_keys(log), dt.datetime(2024, 7, 1)),
        V.satellite_rows(log, V.known_group_keys(log), dt.datetime(2024, 7, 1)),
    ):
        plan = built._jdf.queryExecution().optimizedPlan().toString()
        join_at = plan.find("Join Inner")
        assert join_at >= 0
        # The distinct sits below the join on the log side.
        assert "Aggregate [" in plan[join_at:]


def test_link_lookup_moves_the_log_once(spark, small_tables):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = vault.link_lookup(spark, small_tables)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    steps = [step for step in plan.split("\n\n") if " Exchange\n" in step]
    assert len([step for step in steps if "event#" in step]) == 1


def test_link_lookup_equals_left_joins_where_keys_repeat(spark):
    log = spark.createDataFrame(
        [(g, u, None, "add", None) for g in (1, 2, 3) for u in (10, 11, 12, None)] * 2,
        "group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz",
    )
    users = spark.createDataFrame([(10, 100), (10, 100), (11, 110), (11, 111), (None, 120)], "user_id long, hk_user_id long")
    groups = spark.createDataFrame([(1, 1000), (1, 1000), (2, 2000), (2, 2001)], "group_id long, hk_group_id long")
    links = [(100, 1000, 1), (100, 1000, 2), (110, 1000, 3), (110, 2000, 4), (110, 2001, 4), (111, 2000, 5), (111, 2001, 6), (120, 1000, 7)]
    link = spark.createDataFrame(links, "hk_user_id long, hk_group_id long, hk_l_user_group_activity long")
    found = [(r.group_id, r.user_id, r.hk_l_user_group_activity) for r in link_lookup(log, users, groups, link).collect()]
    expected = {(1, 10): {1, 2}, (1, 11): {3, None}, (2, 11): {4, 5, 6}}
    rows = [(g, u, k) for g in (1, 2, 3) for u in (10, 11, 12, None) for k in expected.get((g, u), {None})]
    assert sorted(found, key=str) == sorted(rows, key=str)
