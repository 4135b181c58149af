"""Counts by level, keyword and window on small hand-written tables."""

import datetime as dt

from pyspark.sql import functions as F

from logsift.operators import stats


def test_keyword_profile_counts_substrings_ignoring_ascii_case(spark):
    rows = [("DEBUG terroris",), ("Info and WARN",), ("swarnet",), (None,), ("nothing",), ("İNFO",)]
    df = spark.createDataFrame(rows, "value string")
    got = stats.keyword_profile(df).first().asDict()
    assert got == {"total": 6, "trace": 0, "warn": 2, "info": 1, "debug": 1, "error": 1, "fatal": 0}


def test_keyword_profile_per_group_and_empty_input(spark):
    df = spark.createDataFrame([("a", "error"), ("a", "fatal error"), ("b", "")], "path string, value string")
    got = {r["path"]: (r["total"], r["error"], r["fatal"]) for r in stats.keyword_profile(df, group_by=("path",)).collect()}
    assert got == {"a": (2, 2, 1), "b": (1, 0, 0)}
    assert tuple(stats.keyword_profile(df.limit(0)).first()) == (0, 0, 0, 0, 0, 0, 0)


def test_level_mix_and_share(spark):
    df = spark.createDataFrame([("error",), ("info",), ("ERROR",), (None,)], "level string")
    got = stats.level_mix(df).first().asDict()
    assert got["total"] == 4 and got["error"] == 1 and got["info"] == 1
    assert got["error_share"] == 0.25
    assert stats.level_mix(df.limit(0)).first()["error_share"] is None


def test_windowed_level_counts_align_to_whole_units(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [
        (t, "INFO"),
        (t + dt.timedelta(milliseconds=999), "INFO"),
        (t + dt.timedelta(seconds=1), "INFO"),
        (t, "error"),
        (None, "INFO"),
    ]
    df = spark.createDataFrame(rows, "dateTime timestamp, level string")
    got = sorted(tuple(r) for r in stats.windowed_level_counts(df, "1 second").collect())
    assert got == [
        (t, t + dt.timedelta(seconds=1), "INFO", 2),
        (t, t + dt.timedelta(seconds=1), "error", 1),
        (t + dt.timedelta(seconds=1), t + dt.timedelta(seconds=2), "INFO", 1),
    ]
    hourly = stats.windowed_level_counts(df, "1 hour").collect()
    assert sorted((r["level"], r["count"]) for r in hourly) == [("INFO", 3), ("error", 1)]


def test_level_timeline_orders_by_window_then_level(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    df = spark.createDataFrame(
        [(t + dt.timedelta(seconds=1), t, "B", 1), (t, t, "b", 1), (t, t, "B", 1), (t, t, "A", 1)],
        "window_start timestamp, window_end timestamp, level string, count bigint",
    )
    got = [(r["window_start"], r["level"]) for r in stats.level_timeline(df).collect()]
    assert got == [(t, "A"), (t, "B"), (t, "b"), (t + dt.timedelta(seconds=1), "B")]


def test_windowed_error_share(spark):
    t = dt.datetime(2026, 3, 2, 10, 30)
    df = spark.createDataFrame([(t, "ERROR"), (t, "error"), (t, "INFO"), (None, "ERROR")], "event_time timestamp, level string")
    row = stats.windowed_error_share(df).first()
    assert (row["total"], row["errors"]) == (3, 1)
    assert abs(row["error_share"] - 1 / 3) < 1e-12


def test_level_crosscheck_keeps_null_group(spark):
    df = spark.createDataFrame([("ERROR", "error"), ("ERROR", None), ("ERROR", None)], "level string, payload_level string")
    got = {(r["envelope_level"], r["payload_level"]): r["count"] for r in stats.level_crosscheck(df).collect()}
    assert got == {("ERROR", "error"): 1, ("ERROR", None): 2}


def test_counts_are_partial_aggregates(spark):
    df = spark.range(100).select(F.when(F.col("id") % 2 == 0, "INFO").otherwise("ERROR").alias("level"))
    plan = stats.level_counts(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
