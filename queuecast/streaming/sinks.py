"""A restart-safe sink for micro-batch streams.

Structured Streaming replays a micro-batch after a failure with the same
batch id and the same rows.  :func:`write_batch_once` writes a batch as its own
partition ``batch=<id>`` with dynamic partition overwrite, so a replay replaces
the partial output of the failed attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch; a replay of the same batch id overwrites it."""
    (df.withColumn("batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))
