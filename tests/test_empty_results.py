"""Jobs over tables in which no record is valid, or too few are for a complete feature row, return empty tables."""

import pytest
from pyspark.sql import functions as F

from queuecast.plans import exports, features, merge
from queuecast.streaming import jobs

JOBS = [features.build_feature_tables, features.prepare_features, features.prepare_features_from_exports, exports.clean_exported_calls,
        jobs.stream_clean_calls, jobs.stream_call_exports, merge.merge_late_calls]


@pytest.fixture(scope="module")
def nothing_valid(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.read.parquet(f"{odd}/call_log.parquet").limit(50).withColumn("talk_time", F.lit("none")).write.parquet(f"{folder}/call_log.parquet")
    spark.read.parquet(f"{odd}/export_lines.parquet").where("line_no > 1").limit(50).write.parquet(f"{folder}/export_lines.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda x: x.__name__)
def test_nothing_valid(spark, nothing_valid, job):
    assert job(spark, nothing_valid).collect() == []


def test_few_calls(spark, sf0001):
    assert features.prepare_features_from_exports(spark, sf0001).where("period = '15m' and volume is null").count() == 0
