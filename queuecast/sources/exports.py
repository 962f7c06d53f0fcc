"""Raw CSV call exports, delivered as a table of physical lines.

Each ``file_id`` is one CSV file whose line 1 is its header.  Columns are
bound by header name, so files may order them freely or lack optional ones.
A line that does not fit (wrong field count, an unclosed quote) goes to a
quarantine table with its reason; a bad line never fails the job.

Parsing is regular-expression work inside Spark SQL: one full-match check
per line and one ``regexp_extract_all`` for the fields.  Data lines join
their file's header on ``file_id``; the header side has one row per file and
adaptive execution splits a file that holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.parsing import bind, strip_space

# Every opened quote is closed.  The patterns never step back, so that fields of
# any length are matched without recursion.
LINE_PATTERN = r'^(?:[^"]++|"[^"]*+")*+\z'
# A field ends at a comma outside quotes, wherever in the field these stand.
FIELD_PATTERN = r'(?<=^|,)((?:[^",]++|"[^"]*+")*+)'
# Quotes around the whole field, those inside doubled.
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'

BOM = "﻿"

# Output column -> header name in the export files.
EXPORT_COLUMNS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "calling_number": "calling_number",
    "time_stamp": "time_stamp",
    "talk_time": "talk_time",
    "answered": "Answered",
    "queue_id": "queue_id",
    "wrap_code": "wrap_code",
}

REASON_FIELD_COUNT = "field_count"
REASON_BAD_QUOTES = "unclosed_quote"
REASON_NO_HEADER = "no_header"


def line_text(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(line, f"^{BOM}|\\r$", "")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    value = F.when(field.rlike(QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.nullif(value, F.lit(""))


def split_fields(text: Column) -> Column:
    """Fields of a well-formed CSV line, quotes removed, empty fields null."""
    return F.transform(F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1), _unquote)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """file_id, line_no, the cleaned text, well-formedness and fields of every non-blank line."""
    text = line_text(F.col("line"))
    with_text = lines.select("file_id", "line_no", "line", text.alias("text"))
    return with_text.where(F.col("text") != F.lit("")).select(
        "file_id", "line_no", "line",
        bind(F.col("text"), lambda t: F.struct(
            t.rlike(LINE_PATTERN).alias("ok"),
            F.when(t.rlike(LINE_PATTERN), split_fields(t)).alias("fields"),
        )).alias("p"),
    ).select("file_id", "line_no", "line", "p.ok", "p.fields")


def headers(parsed: DataFrame) -> DataFrame:
    """One row per file: its field count and the 1-based position of each known column (0 if absent)."""
    head = parsed.where((F.col("line_no") == 1) & F.col("ok"))
    names = F.transform(F.col("fields"), lambda f: strip_space(F.coalesce(f, F.lit(""))))
    return head.select(
        "file_id",
        F.size("fields").alias("n_fields"),
        *[F.array_position(names, F.lit(h)).cast("int").alias(f"pos_{c}") for c, h in EXPORT_COLUMNS.items()],
    )


def bind_by_header(parsed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Data lines joined to their file's header, with a reason for every line that does not fit.

    ``known`` holds the headers if they are not, or not all, among the lines.
    """
    data = parsed.where(F.col("line_no") > 1)
    joined = data.join(headers(parsed) if known is None else known, "file_id", "left")
    reason = (
        F.when(F.col("n_fields").isNull(), F.lit(REASON_NO_HEADER))
        .when(~F.col("ok"), F.lit(REASON_BAD_QUOTES))
        .when(F.size("fields") != F.col("n_fields"), F.lit(REASON_FIELD_COUNT))
    )
    return joined.withColumn("reason", reason)


def _field(c: str) -> Column:
    pos = F.col(f"pos_{c}")
    return F.when(pos > 0, F.element_at(F.col("fields"), pos))


def call_rows(bound: DataFrame) -> DataFrame:
    """The lines that fit, one row each with the export columns bound by header name."""
    return bound.where(F.col("reason").isNull()).select(
        "file_id", "line_no", *[_field(c).alias(c) for c in EXPORT_COLUMNS]
    )


def malformed_lines(bound: DataFrame) -> DataFrame:
    return bound.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def compact(bound: DataFrame) -> DataFrame:
    """Every line once: a call row, or the text of a malformed line and its ``reason``."""
    fits = F.col("reason").isNull()
    return bound.select("file_id", "line_no", F.when(~fits, F.col("line")).alias("line"), "reason",
                        *[F.when(fits, _field(c)).alias(c) for c in EXPORT_COLUMNS])


def split_bound(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(call rows, malformed lines) of :func:`compact`."""
    return (lines.where("reason is null").select("file_id", "line_no", *EXPORT_COLUMNS),
            lines.where("reason is not null").select("file_id", "line_no", "line", "reason"))


def ingest(lines: DataFrame, known_headers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(call rows, malformed lines) of a table of export lines."""
    bound = bind_by_header(parsed_lines(lines), known_headers)
    return call_rows(bound), malformed_lines(bound)
