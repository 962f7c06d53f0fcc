"""Jobs against DuckDB statements of the same results over the test tables."""

import datetime

import duckdb
import pandas as pd
import pytest

from queuecast.plans import backtest as backtest_jobs
from queuecast.plans import calls as call_jobs
from queuecast.plans import features as feature_jobs
from queuecast.plans import series as series_jobs

CASES = [
    ("parse_call_times", call_jobs.parse_call_times, call_jobs.PARSE_CALL_TIMES_SQL),
    ("coerce_talk_time", call_jobs.coerce_talk_time, call_jobs.COERCE_TALK_TIME_SQL),
    ("profile_calls", call_jobs.profile_calls, call_jobs.PROFILE_CALLS_SQL),
    ("quarantine_invalid_calls", call_jobs.quarantine_invalid_calls, call_jobs.QUARANTINE_INVALID_CALLS_SQL),
    ("redact_personal_data", call_jobs.redact_personal_data, call_jobs.REDACT_PERSONAL_DATA_SQL),
    ("floor_call_times", call_jobs.floor_call_times, call_jobs.FLOOR_CALL_TIMES_SQL),
    ("clean_calls", call_jobs.clean, call_jobs.CLEAN_CALLS_SQL),
    ("cleaning_summary", call_jobs.cleaning_summary, call_jobs.CLEANING_SUMMARY_SQL),
    ("overall_aht", call_jobs.overall_aht, call_jobs.OVERALL_AHT_SQL),
    ("answered_distribution", call_jobs.answered_distribution, call_jobs.ANSWERED_DISTRIBUTION_SQL),
    ("series_15m", series_jobs.series_15m, series_jobs.SERIES_15M_SQL),
    ("interval_measures", series_jobs.interval_measures, series_jobs.INTERVAL_MEASURES_SQL),
    ("rollup_series", series_jobs.rollup_series, series_jobs.ROLLUP_SERIES_SQL),
    ("period_series", series_jobs.period_series, series_jobs.PERIOD_SERIES_SQL),
    ("series_15m_per_queue", series_jobs.series_15m_per_queue, series_jobs.SERIES_15M_PER_QUEUE_SQL),
    ("series_per_site", series_jobs.series_per_site, series_jobs.SERIES_PER_SITE_SQL),
    ("business_grid", series_jobs.business_grid, series_jobs.BUSINESS_GRID_SQL),
    ("slots_per_day", series_jobs.slots_per_day, series_jobs.SLOTS_PER_DAY_SQL),
    ("series_preview", series_jobs.series_preview, series_jobs.SERIES_PREVIEW_SQL),
    ("seasonal_baseline_true_lag", feature_jobs.seasonal_baseline_true_lag, feature_jobs.SEASONAL_BASELINE_TRUE_LAG_SQL),
    ("reuse_saved_params", backtest_jobs.saved_param_choices, backtest_jobs.REUSE_SAVED_PARAMS_SQL),
    ("features_per_queue", feature_jobs.features_per_queue, feature_jobs.FEATURES_PER_QUEUE_SQL),
    ("baseline_metrics_per_queue", feature_jobs.baseline_metrics_per_queue, feature_jobs.BASELINE_METRICS_PER_QUEUE_SQL),
    ("standardize_features", feature_jobs.standardize_features, feature_jobs.STANDARDIZE_FEATURES_SQL),
    ("build_feature_tables", feature_jobs.complete_features, feature_jobs.BUILD_FEATURE_TABLES_SQL),
    ("lag_features", feature_jobs.lag_features, feature_jobs.LAG_FEATURES_SQL),
    ("rolling_stats", feature_jobs.rolling_stats, feature_jobs.ROLLING_STATS_SQL),
    ("rolling_aht_medians", feature_jobs.rolling_aht_medians, feature_jobs.ROLLING_AHT_MEDIANS_SQL),
    ("calendar_features", feature_jobs.calendar_features, feature_jobs.CALENDAR_FEATURES_SQL),
    ("cyclic_features", feature_jobs.cyclic_features, feature_jobs.CYCLIC_FEATURES_SQL),
    ("temporal_split", feature_jobs.temporal_split, feature_jobs.TEMPORAL_SPLIT_SQL),
    ("baseline_forecasts", feature_jobs.baseline_forecasts, feature_jobs.BASELINE_FORECASTS_SQL),
    ("stage_row_counts", feature_jobs.stage_row_counts, feature_jobs.STAGE_ROW_COUNTS_SQL),
    ("backtest_baselines", feature_jobs.backtest_baselines, feature_jobs.BACKTEST_BASELINES_SQL),
]


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        sample = out[c].dropna()
        if len(sample) and isinstance(sample.iloc[0], datetime.date) and not isinstance(sample.iloc[0], datetime.datetime):
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_float_dtype(out[c]):
            out[c] = (out[c] * 1e4 + 0.5001).apply(lambda v: v // 1 / 1e4 if pd.notna(v) else None)
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, data_root, tables, name, job, sql):
    folder = f"{data_root}/{tables}"
    con = duckdb.connect()
    for table in ("call_log", "queues", "saved_params"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.execute(sql).df()
    got = job(spark, folder).toPandas()
    got = got[list(want.columns)] if set(want.columns) <= set(got.columns) else got
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(normalized(got), normalized(want), check_dtype=False)
