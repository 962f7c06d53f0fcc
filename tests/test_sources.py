"""Stage tables and raw CSV scans."""

import os

import pytest
from pyspark.sql import functions as F

from queuecast.operators import cleaning
from queuecast.sources import schemas, tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stage_round_trip_parquet_and_csv(spark, odd, scratch):
    clean = cleaning.clean_calls(spark.read.parquet(f"{odd}/call_log.parquet")).cache()
    for fmt in ("parquet", "csv"):
        path = os.path.join(scratch, fmt)
        tables.write_stage(clean, path, fmt=fmt)
        back = tables.read_stage(spark, path, schemas.CLEAN_CALLS, fmt=fmt)
        assert back.schema == clean.schema
        assert same(back, clean), fmt
        assert back.where(F.col("wrap_code").isNull()).count() == clean.where(F.col("wrap_code").isNull()).count()


def test_raw_csv_scan_binds_by_header(spark, scratch):
    path = os.path.join(scratch, "calls.csv")
    # Invented call records for the test.
    with open(path, "w", encoding="utf-8") as f:
        f.write(",talk_time,first_name,last_name,calling_number,time_stamp,answered\n")
        f.write('0,2.5,"Doe, Jr",x,555-0100,7/17/23 9:05 AM,Y\n')
        f.write("1,,a,b,555-0101,7/17/23 9:10 AM,N\n")
    raw = tables.read_raw_calls_csv(spark, path)
    assert dict(raw.dtypes)["talk_time"] == "string"
    got = cleaning.clean_calls(raw).orderBy("time_stamp").collect()
    assert len(got) == 1 and got[0]["talk_time"] == 150.0


def test_failing_lookup_is_no_missing_table(spark, scratch):
    assert not tables.path_exists(spark, f"{scratch}/absent")
    with pytest.raises(Exception, match="no-such-scheme"):
        tables.path_exists(spark, "no-such-scheme://host/table")
