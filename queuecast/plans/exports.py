"""Jobs over raw CSV call exports: ingest by header and clean like the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.parsing import parse_integer
from queuecast.operators import cleaning
from queuecast.sources import exports, tables

CLEAN_EXPORT_COLUMNS = ("file_id", "line_no", "queue_id", "time_stamp", "talk_time", "answered", "wrap_code")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.EXPORT_LINES)


def parse_once(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """(call rows, malformed lines) of export lines, both read back from one table of parsed lines."""
    bound = exports.bind_by_header(exports.parsed_lines(lines))
    return exports.split_bound(tables.materialize(spark, exports.compact(bound), path))


def ingest_call_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bind export lines to call rows by header name; malformed lines go to a quarantine table."""
    out = tables.stage_path(spark, "exports")
    rows, bad = parse_once(spark, export_lines(spark, tables_dir), f"{out}/lines")
    tables.write_stage(bad, f"{out}/quarantine")
    return rows


def clean_export_rows(rows: DataFrame) -> DataFrame:
    """Rows of ingested exports with parsed fields and the first cleaning rule each breaks."""
    parsed = cleaning.with_parsed_fields(rows).withColumn("queue_num", parse_integer(F.col("queue_id")))
    return parsed.withColumn(
        "reason", cleaning.rejection_reason(F.col("call_time"), F.col("talk_seconds"), F.col("answered"))
    )


def valid_export_calls(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        "file_id", "line_no", F.col("queue_num").alias("queue_id"),
        F.col("call_time").alias("time_stamp"), F.col("talk_seconds").alias("talk_time"),
        "answered", "wrap_code",
    )


def clean_exported_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid calls from exports; malformed lines and invalid rows are quarantined with a reason."""
    out = tables.stage_path(spark, "export_calls")
    rows, bad_lines = parse_once(spark, export_lines(spark, tables_dir), f"{out}/lines")
    checked = clean_export_rows(rows)
    calls = tables.materialize(spark, valid_export_calls(checked), f"{out}/calls")
    invalid = checked.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", F.lit(None).cast("string").alias("line"), "reason",
        "time_stamp", "talk_time", "answered",
    )
    quarantine = bad_lines.select(
        "file_id", "line_no", "line", "reason",
        *[F.lit(None).cast("string").alias(c) for c in ("time_stamp", "talk_time", "answered")],
    ).unionByName(invalid)
    tables.write_stage(quarantine, f"{out}/quarantine")
    return calls.select(*CLEAN_EXPORT_COLUMNS)
