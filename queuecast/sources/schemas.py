"""Declared schemas of the tables the jobs write and read back."""

from __future__ import annotations

from pyspark.sql import types as T

_ntz = T.TimestampNTZType()

CLEAN_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("queue_id", T.LongType()),
    T.StructField("time_stamp", _ntz),
    T.StructField("talk_time", T.DoubleType()),
    T.StructField("answered", T.StringType()),
    T.StructField("wrap_code", T.StringType()),
    T.StructField("agent_note", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", _ntz),
])

RAW_CALL_LOG = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("queue_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("calling_number", T.StringType()),
    T.StructField("time_stamp", T.StringType()),
    T.StructField("talk_time", T.StringType()),
    T.StructField("answered", T.StringType()),
    T.StructField("wrap_code", T.StringType()),
    T.StructField("agent_note", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", _ntz),
])

SERIES = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("bucket", _ntz),
    T.StructField("volume", T.LongType()),
    T.StructField("aht", T.DoubleType()),
])

EXPORT_ROWS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("calling_number", T.StringType()),
    T.StructField("time_stamp", T.StringType()),
    T.StructField("talk_time", T.StringType()),
    T.StructField("answered", T.StringType()),
    T.StructField("queue_id", T.StringType()),
    T.StructField("wrap_code", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("naive_mae", T.DoubleType()),
    T.StructField("seasonal_mae", T.DoubleType()),
    T.StructField("gbt_mae", T.DoubleType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
])

BEST_PARAMS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("val_mae", T.DoubleType()),
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("min_child_weight", T.IntegerType()),
    T.StructField("reg_lambda", T.DoubleType()),
    T.StructField("reg_alpha", T.DoubleType()),
    T.StructField("objective", T.StringType()),
])

PREDICTIONS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("bucket", _ntz),
    T.StructField("volume_true", T.DoubleType()),
    T.StructField("volume_pred_gbt", T.DoubleType()),
    T.StructField("volume_pred_naive", T.DoubleType()),
    T.StructField("volume_pred_seasonal", T.DoubleType()),
    T.StructField("aht_true", T.DoubleType()),
    T.StructField("aht_pred_gbt", T.DoubleType()),
    T.StructField("aht_pred_naive", T.DoubleType()),
    T.StructField("aht_pred_seasonal", T.DoubleType()),
])
