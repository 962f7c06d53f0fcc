"""Plan properties: the core jobs stay on the JVM and read only the columns they use."""

import contextlib
import io

import pytest

from queuecast.plans import calls, features, series
from queuecast.sources import exports


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    calls.clean, series.series_15m, series.series_15m_per_queue, series.series_per_site,
    features.complete_features, features.features_per_queue, features.baseline_forecasts,
], ids=lambda j: j.__name__)
def test_no_python_stage(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_export_ingest_has_no_python_stage(spark, sf0001):
    rows, bad = exports.ingest(spark.read.parquet(f"{sf0001}/export_lines.parquet"))
    for df in (rows, bad):
        assert "EvalPython" not in plan_text(df)


def test_series_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(series.series_15m(spark, sf0001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("agent_note" not in s and "first_name" not in s for s in scans)
