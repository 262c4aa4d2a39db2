import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from vaultline.functions.calendar import period_start, period_tier
from vaultline.functions.keys import hash_key, hash_key_sql, pair_key_sql


def test_hash_key_known_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "x bigint")
    got = [r[0] for r in df.select(hash_key("x")).collect()]
    assert got == [5750288053043553775, 4956847150856741762, 5196716972587102051, None]


def test_pair_key_is_ordered_and_null_safe(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (None, 1), (1, None)], "u bigint, g bigint")
    keyed = df.select(hash_key(hash_key("u"), hash_key("g")).alias("k")).collect()
    assert keyed[0].k == 1516730478001083697
    assert keyed[1].k != keyed[0].k
    assert keyed[2].k is None and keyed[3].k is None


def test_hash_key_matches_duckdb_on_odd_values(spark):
    values = [0, 1, -5, 2**31, 2**63 - 1, -(2**63), 3000000000, 42]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    spark_keys = [r[0] for r in df.select(hash_key("x")).collect()]
    con = duckdb.connect()
    sql_keys = [
        con.sql(f"SELECT {hash_key_sql(f'CAST({v} AS BIGINT)')}").fetchall()[0][0] for v in values
    ]
    assert spark_keys == sql_keys
    assert all(k >= 0 for k in spark_keys)
    pair = con.sql(f"SELECT {pair_key_sql(hash_key_sql('1'), hash_key_sql('2'))}").fetchall()[0][0]
    assert pair == 1516730478001083697


@pytest.mark.parametrize(
    "day,tier,period",
    [
        (dt.date(2024, 6, 30), "day", dt.date(2024, 6, 30)),
        (dt.date(2024, 5, 1), "day", dt.date(2024, 5, 1)),
        (dt.date(2024, 4, 30), "month", dt.date(2024, 4, 1)),
        (dt.date(2023, 1, 31), "month", dt.date(2023, 1, 1)),
        (dt.date(2022, 12, 31), "year", dt.date(2022, 1, 1)),
        (dt.date(2025, 1, 1), "day", dt.date(2025, 1, 1)),
        (None, None, None),
    ],
)
def test_calendar_tier_counts_boundaries(spark, day, tier, period):
    as_of = dt.date(2024, 7, 1)
    df = spark.createDataFrame([(day,)], "d date")
    got = df.select(period_tier("d", as_of).alias("t"), period_start("d", as_of).alias("p")).first()
    assert (got.t, got.p) == (tier, period)


def test_calendar_tier_is_not_elapsed_time(spark):
    # 31 January to 1 April is two whole elapsed months but three month boundaries.
    df = spark.createDataFrame([(dt.date(2001, 1, 31),)], "d date")
    got = df.select(period_tier("d", dt.date(2001, 4, 1)).alias("t")).first().t
    assert got == "month"
    assert df.select(F.col("d")).count() == 1
