"""Scans of the raw and saved tables, and stage tables between jobs.

Tables are Parquet.  A folder of tables holds one ``<name>.parquet`` per
table; stage and result tables are written under a work folder (see
:func:`work_dir`), which on a cluster must be shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CALL_LOG = "call_log"
EXPORT_LINES = "export_lines"
QUEUES = "queues"
SAVED_PARAMS = "saved_params"
SAVED_METRICS = "saved_metrics"
SAVED_PREDICTIONS = "saved_predictions"
SAVED_QUEUE_FORECASTS = "saved_queue_forecasts"
EVENTS = "events"

WORK_DIR_CONF = "queuecast.work.dir"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of a tables folder; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def hadoop_path(spark: SparkSession, path: str):
    """The path and its own file system, as the session's Hadoop settings name it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a failing lookup raises instead of reading as absent."""
    found, file_system = hadoop_path(spark, path)
    return file_system.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    found, file_system = hadoop_path(spark, path)
    return file_system.exists(found) and file_system.getFileStatus(found).isDirectory()


def file_versions(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of every file under ``path``; none if it does not exist."""
    found, file_system = hadoop_path(spark, path)
    if not file_system.exists(found):
        return []
    files, out = file_system.listFiles(found, True), []
    while files.hasNext():
        file = files.next()
        out.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(out)


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    return path_exists(spark, table_path(tables_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder stage and result tables go to.

    ``queuecast.work.dir`` when the session sets it, else a ``queuecast``
    folder inside the cluster's checkpoint directory.  There is deliberately no
    machine-local fallback: on a cluster every executor must see the folder.
    """
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if conf:
        return conf
    checkpoint = checkpoint_dir(spark)
    if checkpoint:
        return os.path.join(checkpoint, "queuecast")
    raise RuntimeError(
        f"no shared work folder: set {WORK_DIR_CONF} or spark.checkpoint.dir on the session"
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, from the context or the configuration."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)


def stage_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(work_dir(spark), *parts)


def run_id() -> str:
    """A fresh name for one run's private output folder."""
    return uuid.uuid4().hex[:12]


# CSV stage files: a header, nulls as empty fields, text kept verbatim (no
# trimming, quotes doubled) and wall-clock timestamps to the microsecond.
CSV_OPTIONS = {
    "header": True,
    "nullValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Overwrite a stage table at ``path``, as Parquet or as headed CSV with nulls as empty fields."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown stage format {fmt!r}")


def read_stage(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stage table back with declared column types, never inferred ones."""
    if fmt == "csv":
        reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True)
        return reader.csv(path).select(*schema.fieldNames())
    if fmt != "parquet":
        raise ValueError(f"unknown stage format {fmt!r}")
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_raw_calls_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan headed CSV call files with every column as text, bound by header name.

    Schema inference is off: raw fields stay strings for the cleaning rules.
    An exported row index (a blank header, read as ``_c0``) is kept here and
    dropped by cleaning.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("escape", '"').csv(path))


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the read-back table, cutting the lineage.

    A written table survives lost executors, unlike a cached one, and later
    stages read it with column pruning and filter push-down.
    """
    write_stage(df, path)
    return spark.read.schema(df.schema).parquet(path)
