"""Audit columns stamped on every vault row: when it was loaded and from which source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SOURCE = "s3"


def load_timestamp(spark: SparkSession) -> dt.datetime:
    """The load time, read once per run in the session time zone.

    Reading it once and passing it on as a literal keeps every row of one load on the
    same value, whatever the number of stages or retried tasks.
    """
    return spark.sql("SELECT localtimestamp() AS t").first()["t"]


def with_audit(df: DataFrame, load_dt: dt.datetime, load_src: str = DEFAULT_SOURCE) -> DataFrame:
    """Append ``load_dt`` (TIMESTAMP_NTZ) and ``load_src`` literal columns.

    Add them after any ``distinct`` so the constants do not widen its grouping key.
    """
    return df.withColumns(
        {
            "load_dt": F.lit(load_dt).cast("timestamp_ntz"),
            "load_src": F.lit(load_src),
        }
    )
