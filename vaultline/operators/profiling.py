"""Profiles of the staging log: duplicates, key skew and key cardinality.

These size and plan a load (how many buckets, which keys are hot) and expose redelivered
rows. All run as one aggregation each; approximate ones use mergeable sketches, so the
work per task is bounded whatever the data size and skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.model import LOG_COLUMNS


def distinct_rows(log: DataFrame) -> DataFrame:
    """Each distinct log row once; NULLs compare equal, text exactly."""
    return log.select(*LOG_COLUMNS).distinct()


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows delivered two or more times, with ``copies``, the number of occurrences."""
    counts = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def top_keys(log: DataFrame, key: str = "group_id", k: int = 20) -> DataFrame:
    """The ``k`` most frequent keys: ``rank, <key>, row_count, share``.

    Ties go to the smaller key. The top-k is taken per partition and merged
    (``TakeOrderedAndProject``), so only ``k`` rows per partition leave their task; the
    total comes from a scalar subquery over the same per-key counts.
    """
    counts = log.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    total = counts.agg(F.sum("row_count")).scalar()
    top = counts.orderBy(F.col("row_count").desc(), F.col(key).asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col(key).asc())).cast("int")
    )
    return ranked.select("rank", key, "row_count", (F.col("row_count") / total).cast("double").alias("share"))


# Items a frequent-items sketch tracks. Its error on any count is below about
# 3.5 / (this many) of all rows, far inside the 0.1% tolerance of a hot-key report.
SKETCH_ITEMS = 16_000


def approx_hot_keys(
    log: DataFrame,
    key: str = "group_id",
    min_share: float = 0.01,
    tolerance: float = 0.001,
    sketch_items: int = SKETCH_ITEMS,
) -> DataFrame:
    """Keys holding at least ``min_share`` of rows, in one pass, with ``est_share``.

    One global aggregate builds a frequent-items sketch (``approx_top_k``) per task and
    merges them, alongside the row count. Keys are reported from ``min_share`` minus half
    the tolerance, so a key at the threshold is never missed and one below
    ``min_share - tolerance`` never reported. At most ``1 / (min_share - tolerance)`` keys
    can qualify, which bounds how many the sketch must return.
    """
    report_from = min_share - tolerance / 2
    k = int(1 / (min_share - tolerance)) + 1
    summary = log.select(F.col(key).alias("_item")).where(F.col("_item").isNotNull()).agg(
        F.expr(f"approx_top_k(_item, {k}, {sketch_items})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = summary.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").alias(key), (F.col("t.count") / F.col("n")).cast("double").alias("est_share")
    )
    return items.where(F.col("est_share") >= report_from)


# Relative standard deviation of the HyperLogLog++ counters: 1% error is five standard
# deviations inside a 5% tolerance.
DISTINCT_RSD = 0.01


def approx_distinct_keys(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users, groups and user-group pairs, in one pass without a shuffle."""
    pair = F.when(F.col("user_id").isNotNull(), F.struct("user_id", "group_id"))
    est = log.agg(
        F.approx_count_distinct("user_id", rsd).alias("user"),
        F.approx_count_distinct("group_id", rsd).alias("group"),
        F.approx_count_distinct(pair, rsd).alias("pair"),
    )
    return est.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("key_kind"), F.col(k).cast("double").alias("estimate"))
                    for k in ("user", "group", "pair")
                ]
            )
        ).alias("r")
    ).select("r.*")
