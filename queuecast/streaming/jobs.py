"""Streaming jobs over arriving call records and call exports.

Each job reads its source folder as a file stream, processes what has
arrived (``availableNow``) and stops; run it again to pick up new files.
Progress lives in a checkpoint folder under the shared work folder, keyed by
the source path, so a stopped job resumes where it left off and a replayed
micro-batch overwrites its own earlier output instead of duplicating it.

No job drops late rows: cleaning is stateless, the 15-minute series adds each
batch's measures to a log that is summed on reading, and export ingest keeps
every file's header for lines that arrive later.
"""

from __future__ import annotations

import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuecast.operators import cleaning, series
from queuecast.sources import exports, schemas, tables
from queuecast.plans import merge
from queuecast.streaming.sinks import write_batch_once

#: Files in one micro-batch; the rest of a backlog follows in further batches of the same run.
FILES_PER_BATCH = 1000


def _state_root(spark: SparkSession, job: str, source: str) -> str:
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return tables.stage_path(spark, "streams", job, tag)


def _file_stream(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    """Stream the Parquet files of a folder; ``source`` is ``folder`` or ``folder/glob``.

    A file stream watches a folder, so a single table file is read as its
    folder filtered by the file's name.  Files are taken oldest first.
    """
    folder, pattern = (source, None) if tables.is_folder(spark, source) else _split_source(source)
    batch = spark.read.option("pathGlobFilter", pattern).parquet(folder) if pattern else spark.read.parquet(folder)
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", max_files)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _split_source(source: str) -> tuple[str, str | None]:
    if source.endswith(".parquet") or any(ch in os.path.basename(source) for ch in "*?["):
        return os.path.dirname(source), os.path.basename(source)
    return source, None


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written so far; none may have had a row, or even arrived."""
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return tables.read_stage(spark, path, schema)


def run_clean_calls_stream(spark: SparkSession, source: str, root: str, max_files: int = FILES_PER_BATCH) -> None:
    """Clean call records as they arrive: valid calls and quarantined rows, once per batch."""
    clean_cols = [c for c in schemas.CLEAN_CALLS.fieldNames()]

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = cleaning.split_valid_invalid(batch).persist(StorageLevel.MEMORY_AND_DISK)
        valid = checked.where(F.col("reason").isNull()).select(
            *[F.col("call_time").alias(c) if c == "time_stamp" else
              F.col("talk_seconds").alias(c) if c == "talk_time" else F.col(c) for c in clean_cols]
        )
        invalid = checked.where(F.col("reason").isNotNull()).select(*cleaning.QUARANTINE_COLUMNS, "reason")
        write_batch_once(valid, f"{root}/calls", batch_id)
        write_batch_once(invalid, f"{root}/quarantine", batch_id)
        checked.unpersist()

    writer = _file_stream(spark, source, max_files).writeStream.foreachBatch(handle)
    _run(writer, f"{root}/checkpoint")


def stream_clean_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the call log read as a stream; the appended result equals the batch cleaning."""
    source = tables.table_path(tables_dir, tables.CALL_LOG)
    root = _state_root(spark, "clean_calls", source)
    run_clean_calls_stream(spark, source, root)
    return _batch_table(spark, f"{root}/calls", schemas.CLEAN_CALLS)


def run_series_stream(spark: SparkSession, source: str, root: str, max_files: int = FILES_PER_BATCH) -> None:
    """Keep 15-minute measures per queue up to date; late rows update their bucket."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.add_calls(cleaning.clean_calls(batch), f"{root}/measures", batch_id)

    writer = _file_stream(spark, source, max_files).writeStream.foreachBatch(handle)
    _run(writer, f"{root}/checkpoint")


def read_stream_series(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/measures"
    if not tables.path_exists(spark, path):
        empty = "queue_id bigint, bucket timestamp_ntz, volume bigint, aht double"
        return spark.createDataFrame([], empty)
    return series.with_aht(merge.stored_measures(spark, path), merge.KEYS)


def stream_series_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute business-hours volume and handle time per queue, maintained from a stream."""
    source = tables.table_path(tables_dir, tables.CALL_LOG)
    root = _state_root(spark, "series_measures", source)
    run_series_stream(spark, source, root)
    return read_stream_series(spark, root)


def run_exports_stream(spark: SparkSession, source: str, root: str, max_files: int = FILES_PER_BATCH) -> None:
    """Ingest export lines as they arrive; an export's header comes with its first lines or before them."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = exports.headers(exports.parsed_lines(batch))
        write_batch_once(found, f"{root}/headers", batch_id)
        known = spark.read.schema(found.schema).parquet(f"{root}/headers")
        lines = exports.compact(exports.bind_by_header(exports.parsed_lines(batch), known)).persist(StorageLevel.MEMORY_AND_DISK)
        rows, bad = exports.split_bound(lines)
        write_batch_once(rows, f"{root}/rows", batch_id)
        write_batch_once(bad, f"{root}/quarantine", batch_id)
        lines.unpersist()

    writer = _file_stream(spark, source, max_files).writeStream.foreachBatch(handle)
    _run(writer, f"{root}/checkpoint")


def stream_call_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files ingested as they arrive; the result equals the batch ingest."""
    source = tables.table_path(tables_dir, tables.EXPORT_LINES)
    root = _state_root(spark, "exports", source)
    run_exports_stream(spark, source, root)
    return _batch_table(spark, f"{root}/rows", schemas.EXPORT_ROWS)
