"""Jobs over raw call records: cleaning, its quality reports and the stage table.

Each job takes a Spark session and the folder holding the raw tables, and
returns a DataFrame.  Jobs that write do so under the session's shared work
folder (:func:`queuecast.sources.tables.work_dir`) and return the table read
back, which cuts the lineage for whatever runs next.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import config
from queuecast.functions.rounding import round2_half_even
from queuecast.operators import cleaning
from queuecast.operators.reports import latest_version
from queuecast.sources import schemas, tables

log = logging.getLogger("queuecast")


def raw_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.CALL_LOG)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean calls of the call log, computed lazily (nothing written)."""
    return cleaning.clean_calls(raw_calls(spark, tables_dir))


STATUS_VALID = "valid"
STATUS_REJECTED = "rejected"


def checked_records(raw: DataFrame) -> DataFrame:
    """Every raw record once, typed, with its rejection reason and a ``status`` partition value.

    Valid records carry the clean columns; rejected ones also keep their raw
    time and talk-time text for the quarantine.  Personal data is dropped.
    """
    parsed = cleaning.split_valid_invalid(cleaning.drop_index_column(cleaning.redact_personal_data(raw)))
    rejected = F.col("reason").isNotNull()
    cols = []
    for c in raw.columns:
        if c in config.PERSONAL_COLUMNS or c in cleaning.INDEX_COLUMNS:
            continue
        if c == "time_stamp":
            cols.append(F.col("call_time").alias("time_stamp"))
        elif c == "talk_time":
            cols.append(F.col("talk_seconds").alias("talk_time"))
        else:
            cols.append(F.col(c))
    return parsed.select(
        *cols,
        F.when(rejected, F.col("time_stamp")).alias("raw_time_stamp"),
        F.when(rejected, F.col("talk_time")).alias("raw_talk_time"),
        "reason",
        F.when(rejected, F.lit(STATUS_REJECTED)).otherwise(F.lit(STATUS_VALID)).alias("status"),
    )


def cleaning_report(checked: DataFrame, input_columns: int) -> DataFrame:
    """Profile, cleaning summary and overall handle time in one aggregation over checked records."""
    ok = F.col("reason").isNull()
    handled = ok & cleaning.is_handled(F.col("answered"), F.col("talk_time"))
    return checked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(input_columns).cast("int").alias("columns"),
        F.count_if(F.col("time_stamp").isNull()).alias("bad_time"),
        F.count_if(F.col("talk_time").isNull()).alias("missing_talk_time"),
        F.count_if(F.col("talk_time") < 0).alias("negative_talk_time"),
        F.count_if(ok).alias("kept"),
        (F.count(F.lit(1)) - F.count_if(ok)).alias("removed"),
        F.min(F.when(ok, F.col("time_stamp"))).alias("first_call"),
        F.max(F.when(ok, F.col("time_stamp"))).alias("last_call"),
        F.count_if(handled).alias("handled_calls"),
        round2_half_even(F.avg(F.when(handled, F.col("talk_time")))).alias("overall_aht"),
    )


def clean_call_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the call log in one pass over the raw records and write the stage tables.

    One write of all records, partitioned by status, holds the clean calls
    and the quarantine; the quality reports and the answered distribution
    are then computed from a few columns of that table instead of parsing
    the raw text again.  Fails before writing anything when a personal-data
    column is missing.  Returns the clean calls read back with their
    declared schema.
    """
    raw = raw_calls(spark, tables_dir)
    cleaning.require_columns(raw, config.PERSONAL_COLUMNS)
    out = out_dir or tables.stage_path(spark, "clean_calls")
    checked = checked_records(raw)
    tables.write_stage(checked, f"{out}/checked", partition_by=("status",))
    checked = spark.read.schema(checked.schema).parquet(f"{out}/checked")
    report = cleaning_report(checked, len(raw.columns))
    tables.write_stage(report, f"{out}/report")
    tables.write_stage(cleaning.answered_distribution(raw), f"{out}/answered_distribution")
    for row in spark.read.parquet(f"{out}/report").collect():
        log.info("cleaning report: %s", row.asDict())
    clean_cols = schemas.CLEAN_CALLS.fieldNames()
    return checked.where(F.col("status") == STATUS_VALID).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CLEAN_CALLS.fields]
    ).select(*clean_cols)


def quarantine_table(checked: DataFrame) -> DataFrame:
    """The rejected records of a checked-records table, raw text restored."""
    return checked.where(F.col("status") == STATUS_REJECTED).select(
        "call_id", "queue_id", F.col("raw_time_stamp").alias("time_stamp"),
        F.col("raw_talk_time").alias("talk_time"), "answered", "batch_id", "loaded_at", "reason",
    )


def write_and_read_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of clean calls through a stage table read back with declared types."""
    path = tables.stage_path(spark, "stage_round_trip", "clean_calls")
    tables.write_stage(clean(spark, tables_dir), path)
    return tables.read_stage(spark, path, schemas.CLEAN_CALLS)


def clean_calls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_call_log(spark, tables_dir)


def quarantine_invalid_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quarantine_invalid_calls(raw_calls(spark, tables_dir))


def latest_call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call once, as last delivered; values stay raw, so the result can stand in for the call log."""
    return latest_version(raw_calls(spark, tables_dir), ("call_id",), "loaded_at")


def parse_call_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_call_times(raw_calls(spark, tables_dir))


def coerce_talk_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.coerce_talk_time(raw_calls(spark, tables_dir))


def redact_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.redact_personal_data(raw_calls(spark, tables_dir))


def profile_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.profile_calls(raw_calls(spark, tables_dir))


def answered_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.answered_distribution(raw_calls(spark, tables_dir))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_summary(raw_calls(spark, tables_dir))


def overall_aht(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.overall_aht(clean(spark, tables_dir))


def handled_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.handled_calls(clean(spark, tables_dir))


def business_hours_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.business_hours_calls(clean(spark, tables_dir))


def floor_call_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.floor_call_times(clean(spark, tables_dir))


# DuckDB statement of the clean calls over a ``call_log`` view, used to check the job.
PARSED_CALLS_CTE = r"""
parsed_calls AS (
    SELECT *,
        CASE WHEN CAST(f.h AS INT) BETWEEN 1 AND 12 AND CAST(f.mi AS INT) BETWEEN 0 AND 59 THEN
            TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
                CAST(f.y AS INT) + CASE WHEN CAST(f.y AS INT) <= 68 THEN 2000 ELSE 1900 END,
                CAST(f.mo AS INT), CAST(f.d AS INT),
                CAST(f.h AS INT) % 12 + CASE WHEN upper(f.ap) = 'PM' THEN 12 ELSE 0 END,
                CAST(f.mi AS INT)) AS TIMESTAMP)
        END AS call_time,
        CASE WHEN regexp_full_match(tt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(tt AS DOUBLE) * 60)
             THEN TRY_CAST(tt AS DOUBLE) * 60 END AS secs
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(time_stamp, '(\d{1,2})/(\d{1,2})/(\d{2})\s+(\d{1,2}):(\d{1,2})\s+([AaPp][Mm])')
                 THEN regexp_extract(time_stamp, '^(\d{1,2})/(\d{1,2})/(\d{2})\s+(\d{1,2}):(\d{1,2})\s+([AaPp][Mm])$',
                                     ['mo', 'd', 'y', 'h', 'mi', 'ap']) END AS f,
            trim(talk_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tt
        FROM call_log
    ) p
)
"""

CLEAN_CALLS_CTE = PARSED_CALLS_CTE + r""",
clean_calls AS (
    SELECT call_id, queue_id, call_time AS time_stamp, secs AS talk_time, answered, wrap_code, agent_note,
           batch_id, loaded_at
    FROM parsed_calls
    WHERE call_time IS NOT NULL AND secs IS NOT NULL AND secs >= 0 AND answered IN ('Y', 'N')
)
"""

CLEAN_CALLS_SQL = f"WITH {CLEAN_CALLS_CTE} SELECT * FROM clean_calls"

CLEANING_SUMMARY_SQL = f"""
WITH {CLEAN_CALLS_CTE}
SELECT count(*) AS kept, (SELECT count(*) FROM call_log) - count(*) AS removed,
       min(time_stamp) AS first_call, max(time_stamp) AS last_call
FROM clean_calls
"""

OVERALL_AHT_SQL = f"""
WITH {CLEAN_CALLS_CTE}
SELECT count(*) FILTER (WHERE answered = 'Y' AND talk_time > 0) AS handled_calls,
       round_even(avg(talk_time) FILTER (WHERE answered = 'Y' AND talk_time > 0) * 100, 0) / 100 AS overall_aht
FROM clean_calls
"""

ANSWERED_DISTRIBUTION_SQL = "SELECT answered, count(*) AS calls FROM call_log GROUP BY answered"

HANDLED_CALLS_SQL = f"WITH {CLEAN_CALLS_CTE} SELECT * FROM clean_calls WHERE answered = 'Y' AND talk_time > 0"

BUSINESS_HOURS_CALLS_SQL = f"""WITH {CLEAN_CALLS_CTE}
SELECT * FROM clean_calls
WHERE hour(time_stamp) * 60 + minute(time_stamp) >= 540 AND hour(time_stamp) * 60 + minute(time_stamp) < 1020"""

PARSE_CALL_TIMES_SQL = f"WITH {PARSED_CALLS_CTE} SELECT call_id, loaded_at, time_stamp, call_time FROM parsed_calls"

COERCE_TALK_TIME_SQL = f"WITH {PARSED_CALLS_CTE} SELECT call_id, loaded_at, talk_time, secs AS talk_seconds FROM parsed_calls"

PROFILE_CALLS_SQL = f"""WITH {PARSED_CALLS_CTE}
SELECT count(*) AS rows, 12 AS columns, count(*) FILTER (WHERE call_time IS NULL) AS bad_time,
       count(*) FILTER (WHERE secs IS NULL) AS missing_talk_time, count(*) FILTER (WHERE secs < 0) AS negative_talk_time
FROM parsed_calls"""

QUARANTINE_INVALID_CALLS_SQL = f"""WITH {PARSED_CALLS_CTE}
SELECT * FROM (
    SELECT call_id, queue_id, time_stamp, talk_time, answered, batch_id, loaded_at,
           CASE WHEN call_time IS NULL THEN 'bad_time' WHEN secs IS NULL THEN 'bad_talk_time'
                WHEN secs < 0 THEN 'negative_talk_time'
                WHEN answered IS NULL OR answered NOT IN ('Y', 'N') THEN 'bad_answered' END AS reason
    FROM parsed_calls
) WHERE reason IS NOT NULL"""

REDACT_PERSONAL_DATA_SQL = "SELECT * EXCLUDE (first_name, last_name, calling_number) FROM call_log"

FLOOR_CALL_TIMES_SQL = f"""WITH {CLEAN_CALLS_CTE}
SELECT call_id, time_stamp, {", ".join(
    f"date_trunc('day', time_stamp) + INTERVAL 1 MINUTE * ({p.minutes} * CAST(floor((hour(time_stamp) * 60 + "
    f"minute(time_stamp)) / {p.minutes}) AS BIGINT)) AS bucket_{p.name}" for p in config.PERIODS)}
FROM clean_calls"""
