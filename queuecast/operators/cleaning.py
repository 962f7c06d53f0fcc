"""Cleaning of raw call records.

Raw records arrive as text.  Cleaning parses the call time and the talk time,
converts minutes to seconds, removes personal data and keeps the valid calls;
every step is a projection or a filter that Catalyst fuses into one scan
stage.  Quality counts are single aggregations with partial (map-side)
aggregation, so they cost one pass and a one-row shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast import config
from queuecast.functions.parsing import parse_call_time, talk_seconds
from queuecast.functions.rounding import round2_half_even
from queuecast.functions.timecols import floor_time, in_opening_hours

INDEX_COLUMNS = ("_c0", "Unnamed: 0")

REASON_BAD_TIME = "bad_time"
REASON_BAD_TALK_TIME = "bad_talk_time"
REASON_NEGATIVE_TALK_TIME = "negative_talk_time"
REASON_BAD_ANSWERED = "bad_answered"

QUARANTINE_COLUMNS = ("call_id", "queue_id", "time_stamp", "talk_time", "answered", "batch_id", "loaded_at")


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop an exported row-index column (blank header) when present."""
    present = [c for c in df.columns if c in INDEX_COLUMNS or c == ""]
    return df.drop(*present) if present else df


def require_columns(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required column(s) {missing}")


def redact_personal_data(df: DataFrame, columns=config.PERSONAL_COLUMNS) -> DataFrame:
    """Remove the personal-data columns, failing when one is absent.

    Spark's ``drop`` silently ignores unknown names, hence the explicit check.
    """
    require_columns(df, columns)
    return df.drop(*columns)


def with_parsed_fields(raw: DataFrame, time_col: str = "time_stamp", talk_col: str = "talk_time") -> DataFrame:
    """Add ``call_time`` (TIMESTAMP_NTZ) and ``talk_seconds`` (DOUBLE) parsed from raw text.

    The two values come out of a generator over a one-element array, so a
    later filter on them reads the generated columns instead of having the
    optimizer copy the parsing expressions into the filter: each record is
    parsed once, not once per predicate and once more for the output.
    """
    typed = raw.select(
        "*",
        parse_call_time(F.col(time_col)).alias("__call_time"),
        talk_seconds(F.col(talk_col)).alias("__talk_seconds"),
    )
    parsed = F.struct(F.col("__call_time").alias("call_time"), F.col("__talk_seconds").alias("talk_seconds"))
    return typed.select(*[F.col(f"`{c}`") for c in raw.columns], F.inline(F.array(parsed)))


def rejection_reason(call_time: Column, seconds: Column, answered: Column) -> Column:
    """First cleaning rule a record breaks, or null for a valid call."""
    return (
        F.when(call_time.isNull(), F.lit(REASON_BAD_TIME))
        .when(seconds.isNull(), F.lit(REASON_BAD_TALK_TIME))
        .when(seconds < 0, F.lit(REASON_NEGATIVE_TALK_TIME))
        .when(~answered.isin(*config.ANSWERED_VALUES) | answered.isNull(), F.lit(REASON_BAD_ANSWERED))
    )


def is_valid(call_time: Column, seconds: Column, answered: Column) -> Column:
    return (
        call_time.isNotNull() & seconds.isNotNull() & (seconds >= 0)
        & answered.isin(*config.ANSWERED_VALUES)
    )


def clean_calls(raw: DataFrame, answered_col: str = "answered") -> DataFrame:
    """Typed valid calls without personal data; every other column is kept in place.

    ``time_stamp`` becomes the parsed TIMESTAMP_NTZ and ``talk_time`` the talk
    seconds.  Repeated records all stay: duplicates are real calls here.
    """
    df = drop_index_column(redact_personal_data(raw))
    parsed = with_parsed_fields(df)
    valid = parsed.where(is_valid(F.col("call_time"), F.col("talk_seconds"), F.col(answered_col)))
    out = []
    for c in df.columns:
        if c == "time_stamp":
            out.append(F.col("call_time").alias("time_stamp"))
        elif c == "talk_time":
            out.append(F.col("talk_seconds").alias("talk_time"))
        else:
            out.append(F.col(c))
    return valid.select(*out)


def quarantine_invalid_calls(raw: DataFrame, columns=QUARANTINE_COLUMNS, answered_col: str = "answered") -> DataFrame:
    """Every record cleaning rejects, raw text kept, with the first rule it breaks."""
    parsed = with_parsed_fields(raw)
    reason = rejection_reason(F.col("call_time"), F.col("talk_seconds"), F.col(answered_col))
    keep = [c for c in columns if c in raw.columns]
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*keep, "reason")


def split_valid_invalid(raw: DataFrame, answered_col: str = "answered") -> DataFrame:
    """Raw records with parsed fields and a ``reason`` column (null when valid)."""
    parsed = with_parsed_fields(raw)
    return parsed.withColumn(
        "reason", rejection_reason(F.col("call_time"), F.col("talk_seconds"), F.col(answered_col))
    )


def parse_call_times(raw: DataFrame) -> DataFrame:
    """call_id, loaded_at, the raw time text and the parsed call time."""
    return raw.select("call_id", "loaded_at", "time_stamp", parse_call_time(F.col("time_stamp")).alias("call_time"))


def coerce_talk_time(raw: DataFrame) -> DataFrame:
    """call_id, loaded_at, the raw talk-time text and talk seconds (negatives kept)."""
    return raw.select("call_id", "loaded_at", "talk_time", talk_seconds(F.col("talk_time")).alias("talk_seconds"))


def profile_calls(raw: DataFrame) -> DataFrame:
    """Quality counts before filtering; a row may count under several heads."""
    parsed = with_parsed_fields(raw)
    return parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.count_if(F.col("call_time").isNull()).alias("bad_time"),
        F.count_if(F.col("talk_seconds").isNull()).alias("missing_talk_time"),
        F.count_if(F.col("talk_seconds") < 0).alias("negative_talk_time"),
    )


def answered_distribution(raw: DataFrame, answered_col: str = "answered") -> DataFrame:
    """Records per exact answered value, null included, largest first."""
    return (
        raw.groupBy(F.col(answered_col).alias("answered"))
        .agg(F.count(F.lit(1)).alias("calls"))
        .orderBy(F.col("calls").desc(), F.col("answered").asc_nulls_first())
    )


def cleaning_summary(raw: DataFrame, answered_col: str = "answered") -> DataFrame:
    """Rows kept and removed, and the first and last kept call time at any hour."""
    parsed = with_parsed_fields(raw)
    ok = is_valid(F.col("call_time"), F.col("talk_seconds"), F.col(answered_col))
    return parsed.agg(
        F.count_if(ok).alias("kept"),
        (F.count(F.lit(1)) - F.count_if(ok)).alias("removed"),
        F.min(F.when(ok, F.col("call_time"))).alias("first_call"),
        F.max(F.when(ok, F.col("call_time"))).alias("last_call"),
    )


def is_handled(answered: Column, seconds: Column) -> Column:
    """A call counts for handle time when answered 'Y' with positive talk time."""
    return (answered == F.lit("Y")) & (seconds > 0)


def handled_calls(clean: DataFrame) -> DataFrame:
    return clean.where(is_handled(F.col("answered"), F.col("talk_time")))


def business_hours_calls(
    clean: DataFrame, open_minute: int = config.OPEN_MINUTE, close_minute: int = config.CLOSE_MINUTE
) -> DataFrame:
    """Clean calls whose time of day is in [open, close), on every day of the week."""
    return clean.where(in_opening_hours(F.col("time_stamp"), open_minute, close_minute))


def overall_aht(clean: DataFrame) -> DataFrame:
    """Handled calls at any hour and their mean talk seconds, rounded to 2 decimals (halves to even)."""
    handled = is_handled(F.col("answered"), F.col("talk_time"))
    return clean.agg(
        F.count_if(handled).alias("handled_calls"),
        round2_half_even(F.avg(F.when(handled, F.col("talk_time")))).alias("overall_aht"),
    )


def floor_call_times(clean: DataFrame) -> DataFrame:
    """Each call's 15m, 1h, 4h and 8h bucket start, counted from its midnight."""
    ts = F.col("time_stamp")
    return clean.select(
        "call_id",
        "time_stamp",
        *[floor_time(ts, p.minutes).alias(f"bucket_{p.name}") for p in config.PERIODS],
    )
