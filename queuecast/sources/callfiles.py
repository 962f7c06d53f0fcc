"""Raw call files on disk: headed CSV files whose columns may differ in order from file to file.

Fields in quotes may hold commas, doubled quotes and line breaks, so a file is
read from start to end by one task if it is small, and a large one by several,
once it is known which parts of it begin inside quotes.  Columns are bound by
header name.  A record that doesn't fit its file's header is kept apart with its
text.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuecast.functions.parsing import parse_integer
from queuecast.operators import cleaning
from queuecast.sources import schemas, tables

MISFIT = "misfit"
#: Larger files are read by several tasks.
LARGE_FILE = 128 << 20


def _headers(spark: SparkSession, path: str, large: int) -> list[tuple[str, tuple[str, ...], list[str], list[str]]]:
    """The different headers, as text and as names, and the small and the large files that have each; there are few headers, however many files."""
    first = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        (F.col("_metadata.file_size") > large).alias("large"), F.monotonically_increasing_id().alias("at")
    ).where("start = 0").groupBy("file", "large").agg(F.min_by("value", "at").alias("header"))
    files = [F.collect_list(F.when(F.col("large") == x, F.col("file"))) for x in (False, True)]
    names = lambda line: tuple(x.strip().lower() for x in next(csv.reader([line.removeprefix("\ufeff").rstrip("\r")]), []))
    return [(header, names(header), *([unquote(x) for x in y] for y in found))
            for header, *found in first.groupBy("header").agg(*files).collect()]


def _typed(field: T.StructField) -> Column:
    text = F.nullif(F.col(field.name), F.lit(""))
    if isinstance(field.dataType, T.LongType):
        return parse_integer(text)
    return text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)


def _line_end(spark: SparkSession, file: str, header: str) -> str | None:
    """What ends the lines of a file; None if its parts can't be read by themselves, as in a compressed file."""
    text = header.removeprefix("\ufeff").rstrip("\r")
    path, file_system = tables.hadoop_path(spark, file)
    stream = file_system.open(path)
    try:
        start = bytes(stream.readNBytes(len(text.encode()) + 5)).removeprefix(b"\xef\xbb\xbf")
    finally:
        stream.close()
    if not text or in_quotes_after(text, False):
        return None
    return next((end for end in ("\n", "\r\n") if start.startswith((text + end).encode())), None)


def in_quotes_after(line: str, in_quotes: bool) -> bool:
    """Whether a field in quotes goes on after a line, given whether one went on before it."""
    at = 0
    while True:
        if not in_quotes:  # the next field that begins with a quote
            if at == 0 and line.startswith('"'):
                at = 1
            elif (comma := line.find(',"', at)) >= 0:
                at = comma + 2
            else:
                return False
        while (at := line.find('"', at)) >= 0 and line.startswith('""', at):
            at += 2
        if at < 0:
            return True
        in_quotes, at = False, at + 1


def _part_ends(lines: Iterable[tuple[str, str, int]]) -> Iterator[tuple]:
    """For each part of a file, if it begins outside and if it begins inside quotes: whether it ends inside, and whether a record ends in it."""
    for part, own in groupby(lines, lambda x: (x[1], x[2])):
        inside, ended = [False, True], [False, False]
        for line, *_ in own:
            if '"' in line:
                inside = [in_quotes_after(line, x) for x in inside]
            ended = [e or not x for e, x in zip(ended, inside, strict=True)]
        yield part, inside, ended


def _records(spark: SparkSession, files: list[str]) -> DataFrame:
    """``value``: the text of each record below the headers.

    A first pass finds which parts of the files begin inside quotes.  Records
    that reach over the end of a part are put together from their pieces.
    """
    lines = spark.read.text(files, lineSep="\n").select("value", "_metadata.file_path", "_metadata.file_block_start").rdd
    begins: dict[tuple[str, int], tuple[bool, int | None]] = {}  # part -> inside quotes?, start of the part that has the record's beginning
    for file, parts in groupby(sorted(lines.mapPartitions(_part_ends).collect()), lambda x: x[0][0]):
        inside, opened = False, None
        for (_, start), ends, ended in parts:
            begins[file, start] = inside, opened
            if not inside or ended[inside]:
                opened = start
            inside = ends[inside]
            opened = opened if inside else None

    def pieces(lines: Iterable[tuple[str, str, int]]) -> Iterator[tuple]:
        for (file, start), own in groupby(lines, lambda x: (x[1], x[2])):
            (inside, opened), held = begins[file, start], []
            for line, *_ in islice(own, int(start == 0), None):
                held.append(line)
                inside = in_quotes_after(line, inside) if '"' in line else inside
                if not inside:
                    yield file, opened, start, "\n".join(held)
                    opened, held = None, []
            if held:
                yield file, start if opened is None else opened, start, "\n".join(held)

    found, schema = lines.mapPartitions(pieces), "file string, opened long, start long, value string"
    whole = spark.createDataFrame(found.filter(lambda x: x[1] is None), schema)
    divided = spark.createDataFrame(found.filter(lambda x: x[1] is not None), schema).groupBy("file", "opened").agg(
        F.array_sort(F.collect_list(F.struct("start", "value")))["value"].alias("values"))
    return whole.select("value").unionAll(divided.select(F.array_join("values", "\n")))


def _read_alike(spark: SparkSession, header: str, names: tuple[str, ...], small: list[str], large: list[str], schema: T.StructType) -> DataFrame:
    """Files of one header.  Unknown columns, such as an exported row index, are left out; absent ones are null."""
    columns = [x if x in schema.fieldNames() and x not in names[:i] else f"_other{i}" for i, x in enumerate(names)]
    texts = T.StructType([T.StructField(x, T.StringType()) for x in (*columns, MISFIT)])
    options = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MISFIT}
    ends = {x: _line_end(spark, x, header) for x in large}
    read = []
    if entire := small + [x for x in large if ends[x] is None]:
        read.append(spark.read.schema(texts).csv(entire, header=True, multiLine=True, enforceSchema=True, **options))
    for end in ("\n", "\r\n"):
        if files := [x for x in large if ends[x] == end]:
            value = F.regexp_replace("value", r"\r(\n|\z)", "$1") if end == "\r\n" else F.col("value")
            record = F.from_csv("value", ", ".join(f"`{x}` string" for x in texts.fieldNames()), options)
            read.append(_records(spark, files).select(value.alias("value")).where("value != ''").select(record.alias("record")).select("record.*"))
    absent = {x: F.lit(None).cast("string") for x in schema.fieldNames() if x not in columns}
    return reduce(DataFrame.unionByName, read).withColumns(absent).select(*[_typed(f).alias(f.name) for f in schema.fields], MISFIT)


def read_call_files(spark: SparkSession, path: str, schema: T.StructType = schemas.RAW_CALL_LOG, required=(), large: int = LARGE_FILE) -> DataFrame:
    """Raw call records of all files under ``path``, and ``misfit``: the text of a record with more or fewer fields than its header.

    Text is kept as it is, but empty text is null.  Fails if a file's header
    lacks a ``required`` column.  Files of more than ``large`` bytes are read by
    several tasks.
    """
    headers = _headers(spark, path, large)
    for _, names, *files in headers:
        missing = [x for x in required if x not in names]
        if missing:
            raise ValueError(f"{sum(files, [])[0]} lacks required column(s) {missing}")
    if not headers:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(MISFIT, T.StringType())]))
    return reduce(DataFrame.unionByName, [_read_alike(spark, *x, schema) for x in headers])


def clean_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid calls without personal data, quarantined records with the first rule they break)."""
    fits = raw.where(F.col(MISFIT).isNull()).drop(MISFIT)
    quarantine = cleaning.quarantine_invalid_calls(fits).withColumn(MISFIT, F.lit(None).cast("string"))
    misfits = raw.where(F.col(MISFIT).isNotNull()).select(MISFIT, F.lit("field_count").alias("reason"))
    return cleaning.clean_calls(fits), quarantine.unionByName(misfits, allowMissingColumns=True)
