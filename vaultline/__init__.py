"""vaultline: validated CSV ingestion and Data Vault loading on Apache Spark.

Raw landing lines become a typed staging table plus a reject table; staging becomes hubs,
a link and a satellite with deterministic hash keys and audit columns; integrity checks
report what Parquet does not enforce; layout writers partition, bucket, sort and compact
the stored tables; and a Structured Streaming job keeps the vault current from newly
arriving objects.
"""

__version__ = "0.1.0"
