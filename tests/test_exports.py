"""CSV export ingest against Python's csv module as a brute-force reference."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from queuecast.sources import exports

COLUMNS = list(exports.EXPORT_COLUMNS)


def reference_rows(path):
    table = pq.read_table(path).to_pandas()
    good, bad = {}, set()
    for file_id, lines in table.groupby("file_id"):
        lines = lines.sort_values("line_no")
        texts = {int(r.line_no): r.line.lstrip("﻿").removesuffix("\r") for r in lines.itertuples()}
        header = next(csv.reader([texts[1]]))
        names = [h.strip() for h in header]
        for no, text in texts.items():
            if no == 1 or text == "":
                continue
            fields = next(csv.reader(io.StringIO(text), strict=True))
            if len(fields) != len(header):
                bad.add((file_id, no))
                continue
            row = {}
            for out, name in exports.EXPORT_COLUMNS.items():
                v = fields[names.index(name)] if name in names else None
                row[out] = v if v != "" else None
            good[(file_id, no)] = tuple(row[c] for c in COLUMNS)
    return good, bad


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ingest_matches_csv_module(spark, data_root, tables):
    path = f"{data_root}/{tables}/export_lines.parquet"
    want_good, want_bad = reference_rows(path)
    rows, bad = exports.ingest(spark.read.parquet(path))
    got_good = {(r["file_id"], r["line_no"]): tuple(r[c] for c in COLUMNS) for r in rows.collect()}
    got_bad = {(r["file_id"], r["line_no"]) for r in bad.collect()}
    assert got_good == want_good
    assert got_bad == want_bad


def test_quotes_and_field_counts(spark):
    # Made-up export lines for the test.
    lines = [
        (1, "f", 1, "﻿,first_name,Answered,talk_time"),
        (1, "f", 2, '0,"Doe, Jr",Y,"3,5"'),
        (1, "f", 3, '1,"say ""hi""",N,2\r'),
        (1, "f", 4, "2,x,Y"),
        (1, "f", 5, ""),
        (1, "f", 6, '3,"open,Y,1'),
        (1, "f", 7, "4,,Y,"),
    ]
    df = spark.createDataFrame(lines, "file_id bigint, file_name string, line_no bigint, line string")
    rows, bad = exports.ingest(df)
    got = {r["line_no"]: (r["first_name"], r["answered"], r["talk_time"], r["queue_id"]) for r in rows.collect()}
    assert got == {2: ("Doe, Jr", "Y", "3,5", None), 3: ('say "hi"', "N", "2", None), 7: (None, "Y", None, None)}
    assert {r["line_no"]: r["reason"] for r in bad.collect()} == {4: "field_count", 6: "unclosed_quote"}


def _reference_time(text):
    import datetime as dt
    import re

    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})[ \t\n\x0b\f\r]+(\d{1,2}):(\d{1,2})[ \t\n\x0b\f\r]+([AaPp][Mm])",
                     text or "", flags=re.ASCII)
    if not m:
        return None
    mo, d, yy, h, mi = (int(g) for g in m.groups()[:5])
    if not (1 <= h <= 12 and 0 <= mi <= 59):
        return None
    year = yy + (2000 if yy <= 68 else 1900)
    hour = h % 12 + (12 if m.group(6).upper() == "PM" else 0)
    try:
        return dt.datetime(year, mo, d, hour, mi)
    except ValueError:
        return None


def _reference_seconds(text):
    import math
    import re

    t = (text or "").strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t, flags=re.ASCII):
        return None
    v = float(t) * 60
    return v if math.isfinite(v) else None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clean_exported_calls_matches_python_rules(spark, data_root, tables):
    from queuecast.plans import exports as export_jobs

    path = f"{data_root}/{tables}/export_lines.parquet"
    good, _ = reference_rows(path)
    want = {}
    for key, row in good.items():
        fields = dict(zip(COLUMNS, row))
        ts, secs, ans = _reference_time(fields["time_stamp"]), _reference_seconds(fields["talk_time"]), fields["answered"]
        if ts is None or secs is None or secs < 0 or ans not in ("Y", "N"):
            continue
        q = (fields["queue_id"] or "").strip(" \t\n\x0b\f\r")
        queue = int(q) if q.lstrip("+-").isdigit() and q.lstrip("+-").isascii() else None
        want[key] = (queue, ts, round(secs, 9), ans, fields["wrap_code"])
    rows, _ = exports.ingest(spark.read.parquet(path))
    checked = export_jobs.valid_export_calls(export_jobs.clean_export_rows(rows))
    got = {(r["file_id"], r["line_no"]): (r["queue_id"], r["time_stamp"], round(r["talk_time"], 9), r["answered"],
                                         r["wrap_code"]) for r in checked.collect()}
    assert got == want


def test_quotes_inside_fields_and_very_long_fields(spark):
    """The lines are made up: quotes in the middle of a field, and a field of a million characters."""
    long = "x,y " * 250_000
    lines = ["talk_time,Answered", 'say "a, b" now,Y', '5 "x" y,N', f'"{long}",Y', '"a ""b"" c",Y', '"open,Y']
    df = spark.createDataFrame([(1, i + 1, x) for i, x in enumerate(lines)], "file_id long, line_no long, line string")
    rows, bad = exports.ingest(df)
    assert [r["talk_time"] for r in rows.orderBy("line_no").collect()] == ['say "a, b" now', '5 "x" y', long, 'a "b" c']
    assert [(r["line_no"], r["reason"]) for r in bad.collect()] == [(6, "unclosed_quote")]
