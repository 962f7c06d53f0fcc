"""Report jobs against DuckDB statements over the saved tables."""

import duckdb
import pandas as pd
import pytest

from queuecast.plans import reports as report_jobs

from test_oracles import normalized

CASES = [
    ("round_metrics", report_jobs.round_metrics, report_jobs.ROUND_METRICS_SQL),
    ("select_period_results", report_jobs.select_period_results, report_jobs.SELECT_PERIOD_RESULTS_SQL),
    ("metrics_overview", report_jobs.metrics_overview, report_jobs.METRICS_OVERVIEW_SQL),
    ("best_model", report_jobs.best_model, report_jobs.BEST_MODEL_SQL),
    ("metrics_long", report_jobs.metrics_long, report_jobs.METRICS_LONG_SQL),
    ("mae_comparison", report_jobs.mae_comparison, report_jobs.MAE_COMPARISON_SQL),
    ("actual_vs_forecast", report_jobs.actual_vs_forecast, report_jobs.ACTUAL_VS_FORECAST_SQL),
    ("forecast_scatter", report_jobs.forecast_scatter, report_jobs.FORECAST_SCATTER_SQL),
    ("prediction_errors", report_jobs.prediction_errors, report_jobs.PREDICTION_ERRORS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_duckdb(spark, data_root, tables, name, job, sql):
    folder = f"{data_root}/{tables}"
    con = duckdb.connect()
    for table in ("saved_metrics", "saved_predictions"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.execute(sql).df()
    got = job(spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(normalized(got), normalized(want), check_dtype=False)
