"""Job that starts from raw CSV call files on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast import config
from queuecast.sources import callfiles, schemas, tables


def clean_call_files(spark: SparkSession, files: str, out_dir: str | None = None) -> DataFrame:
    """Typed valid calls of all CSV files under ``files``, written as a table beside the quarantined records.

    The files are parsed once, into a table of raw records that both results are made from.
    """
    out = out_dir or tables.stage_path(spark, "call_files", tables.run_id())
    raw = tables.materialize(spark, callfiles.read_call_files(spark, files, required=config.PERSONAL_COLUMNS), f"{out}/records")
    calls, quarantine = callfiles.clean_records(raw)
    tables.write_stage(quarantine, f"{out}/quarantine")
    tables.write_stage(calls, f"{out}/calls")
    return tables.read_stage(spark, f"{out}/calls", schemas.CLEAN_CALLS)
