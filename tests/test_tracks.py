"""Whole tracks and multi-line entries, on hand-written rows."""

import datetime as dt

import pytest

from logsift.operators import correlate, stitching, tracks

DAY = dt.datetime(2026, 3, 2, 10)


def _at(minutes):
    return None if minutes is None else DAY + dt.timedelta(minutes=minutes)


def test_timelines_number_each_message_once_in_order(spark):
    rows = [  # digest, arrival, offset, level, track, event time
        ("d1", 5, 1, "ERROR", "a", 2), ("d2", 6, 2, "INFO", "a", 0), ("d2", 7, 3, "INFO", "a", 0), ("d3", 1, 4, "INFO", "a", None),
        ("d4", 2, 2_000_000, "WARN", "a", None), ("d5", 3, 6, "INFO", "a", 2), ("d6", 3, 7, "INFO", "b", 1), ("d7", 3, 8, "ERROR", None, 1),
    ]
    entries = spark.createDataFrame(
        [(d, _at(t), 0, o, lv, "A.java:1", tr, "x", _at(e)) for d, t, o, lv, tr, e in rows],
        "digest string, timestamp timestamp, partition int, offset long, level string, location string, trackId string, body string, event_time timestamp",
    )
    got = sorted((r["trackId"], r["position"], r["offset"]) for r in tracks.error_timelines(entries).collect())
    assert got == [("a", 1, 2), ("a", 2, 1), ("a", 3, 6), ("a", 4, 4), ("a", 5, 2_000_000)]
    assert tracks.error_timelines(entries.limit(0)).count() == 0


def test_locations_compare_failing_tracks_with_all(spark):
    rows = [("INFO", "L1", "a"), ("INFO", "L1", "a"), ("ERROR", "L9", "a"), ("INFO", "L1", "b"), ("INFO", "L2", "b"), ("ERROR", "L1", "c"), ("INFO", "L3", None)]
    entries = spark.createDataFrame(rows, "level string, location string, trackId string")
    got = sorted(map(tuple, tracks.error_prone_locations(entries).collect()))
    assert got == [("L1", 2, 1, 0.5, 1.0), ("L2", 1, 0, 0.0, 0.0)]
    assert [r["lift"] for r in tracks.error_prone_locations(entries.where("level = 'INFO'")).collect()] == [None, None]


def test_report_counts_what_the_reduction_keeps(spark):
    one, two = DAY.date(), DAY.date() + dt.timedelta(days=1)
    rows = [(one, 10, "INFO", "a"), (one, 5, None, None), (one, 7, "INFO", "b"), (two, 20, "ERROR", "a"), (two, 20, "ERROR", "a"), (two, 3, "ERROR", None), (two, 4, "INFO", None)]
    records = spark.createDataFrame(rows, "day date, bytes int, level string, trackId string")
    got = sorted(map(tuple, tracks.reduction_report(records).collect()))
    assert got == [(one, 3, 22, 1, 10, 2, 1 / 3), (two, 4, 47, 3, 43, 3, 0.75)]


@pytest.mark.parametrize("slice_lines", [2, 100])
def test_entries_keep_their_trace_over_slices(spark, slice_lines):
    head = "[02/Mar/2026:10:00:00 +0000] ERROR [m] A.java:1 - boom"
    lines = ["\tat lost", head, "\tat a", "", "\tat b", "\tat c", head, head, ""]
    rows = [("f", i * 2 + 1, line) for i, line in enumerate(lines)] + [("g", 1, "")]
    got = stitching.stitch_entries(spark.createDataFrame(rows, "path string, line_no long, value string"), slice_lines)
    found = sorted((r["path"], r["line_no"], r["lines"], r["msg"], r["trace"]) for r in got.collect())
    assert found == [
        ("f", 1, 1, None, "\tat lost"), ("f", 3, 5, "boom", "\tat a\n\n\tat b\n\tat c"),
        ("f", 13, 1, "boom", None), ("f", 15, 2, "boom", ""), ("g", 1, 1, None, ""),
    ]


def test_context_is_counted_around_each_error(spark):
    errors = spark.createDataFrame([(0, 1, "a", _at(5)), (0, 2, "a", None), (0, 3, None, _at(5)), (0, 4, "z", _at(5))], "partition int, offset long, trackId string, event_time timestamp")
    context = spark.createDataFrame([("a", _at(1)), ("a", _at(5)), ("a", _at(9)), ("a", None), (None, _at(1))], "trackId string, event_time timestamp")
    got = {r["offset"]: tuple(r)[4:] for r in correlate.context_before_after(errors, context, ("partition", "offset")).collect()}
    assert got == {1: (2, 1, 1, _at(1), _at(9)), 2: (0, 0, 4, None, None), 3: (0, 0, 0, None, None), 4: (0, 0, 0, None, None)}


def test_storms_need_more_than_ten_errors_in_an_hour(spark):
    rows = [("a", _at(i)) for i in range(11)] + [("b", _at(i)) for i in range(10)] + [("c", _at(55 + i)) for i in range(11)] + [("a", None)]
    errors = spark.createDataFrame(rows, "trackId string, event_time timestamp")
    context = spark.createDataFrame([("a",), ("a",), ("b",)], "trackId string")
    assert [tuple(r) for r in correlate.error_storms(errors, context).collect()] == [(DAY, "a", 11, 2, 22)]
