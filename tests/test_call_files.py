"""Raw CSV call files with headers, quotes and misfits made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from queuecast.plans import callfiles
from queuecast.sources import callfiles as reader

FILES = {
    "a b%20c.csv": ['﻿,first_name,last_name,calling_number,time_stamp,talk_time,Answered,agent_note,queue_id', '0,A,B,1,7/17/23 9:05 AM,2,Y," He said ""no"", \\ then\nleft ",5',
              '1,A,B,1,7/17/23 9:06 AM,2,Y', '2,A,B,1,7/17/23 9:07 AM,2,Y,,6,7,8', '3,A,B,1,never,2,Y,,5', '"unfinished'],
    "b.csv": ["Answered,talk_time,time_stamp,calling_number,last_name,first_name,Answered\r", 'N,"0.5",7/18/23 5:00 PM,1,B,A,Y\r', "\r"],
    "empty.csv": [],
}


def test_columns_are_bound_by_name(spark, scratch):
    os.mkdir(f"{scratch}/in")
    for name, lines in FILES.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write("".join(x + "\n" for x in lines))
    rows = callfiles.clean_call_files(spark, f"{scratch}/in", f"{scratch}/out").select("queue_id", "time_stamp", "talk_time", "answered", "agent_note").collect()
    assert {tuple(r) for r in rows} == {(5, dt.datetime(2023, 7, 17, 9, 5), 120.0, "Y", ' He said "no", \\ then\nleft '),
                                        (None, dt.datetime(2023, 7, 18, 17, 0), 30.0, "N", None)}
    bad = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted(r["reason"] for r in bad) == ["bad_time", "field_count", "field_count", "field_count"]
    assert any(r["misfit"] and "9:07" in r["misfit"] for r in bad)


def test_missing_personal_column_fails(spark, scratch):
    with open(f"{scratch}/x.csv", "w") as f:
        f.write("first_name,last_name,time_stamp,talk_time,Answered\n")
    with pytest.raises(ValueError, match="calling_number"):
        callfiles.clean_call_files(spark, f"{scratch}/x.csv", f"{scratch}/out")


def test_no_records(spark, scratch):
    with open(f"{scratch}/x.csv", "w") as f:
        f.write("first_name,last_name,calling_number,time_stamp,talk_time,Answered\n")
    assert callfiles.clean_call_files(spark, f"{scratch}/x.csv", f"{scratch}/out").count() == 0


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_file_is_read_in_parts(spark, scratch, end):
    """Quotes, line breaks and misfits made up for the test, in records that reach over one or more parts."""
    notes = ["", "plain", '"a, ""b"""', f'"one{end}two,""{end}{end}"""', 'in"side', '"shut" late', '"' + f'x,"",{end}' * 90 + '"', '"",more']
    with open(f"{scratch}/x.csv", "w", newline="") as f:
        f.write("\ufeff,call_id,agent_note,answered" + end)
        f.writelines(f"{i},{i},{notes[i * i % 11 % len(notes)]},Y{end}" + end * (i % 50 == 0) for i in range(900))
    small = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in small}
    want = reader.read_call_files(spark, f"{scratch}/x.csv").collect()
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        parts = reader.read_call_files(spark, f"{scratch}/x.csv", large=1000)
        got, tasks = parts.collect(), parts.select(F.spark_partition_id()).distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    plain = lambda rows: sorted((str(r["call_id"]), str(r["agent_note"]), str(r["answered"]), (r["misfit"] or "").strip()) for r in rows)
    assert plain(got) == plain(want) and len(got) == 900
    assert tasks > 20
