"""Parsing, routing and rendering of pattern-layout log lines on hand-written rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.functions.lines import render_line
from logsift.operators import parsing, stats

AT = "[05/Mar/2024:10:00:00 +0000]"
TEN = dt.datetime(2024, 3, 5, 10, 0, 0)

# (id, input, route, message, UTC time)
LINES = [
    ("R1", f"{AT} DEBUG [worker-1] App.java:1 - ok", "stdout", "ok", TEN),
    ("R2", f"{AT} INFO  [main   ] App.java:1 - ok", "stdout", "ok", TEN),
    ("R3", f"{AT} ERROR [main] App.java:1 - boom", "stderr", "boom", TEN),
    ("R4", f"{AT} FATAL [main] App.java:1 - boom", "stdout", "boom", TEN),
    ("R5", f"{AT} error [main] App.java:1 - boom", "stdout", "boom", TEN),
    ("R6", f"\t{AT} WARN  [main] App.java:1 - ok\r\n", "stdout", "ok", TEN),
    ("R7", f"{AT} WARN  [main] App.java:1 - disk a - full", "stdout", "disk a - full", TEN),
    ("R8", f"{AT} WARN  [job 1 - timer] App.java:1 - ok", "stdout", "ok", TEN),
    ("R9", f"{AT} WARN  main App.java:1 - ok", "stdout", "ok", TEN),
    ("R10", f"{AT} ERROR [main] App.java:1 - boom\n\tat App.run", "rejected", None, None),
    ("R11", "ERROR [main] App.java:1 - boom", "rejected", None, None),
    ("R12", f"{AT} INFO  [main] App.java:1 - ", "rejected", None, None),
    ("R13", "", "rejected", None, None),
    ("R14", None, "rejected", None, None),
    ("R15", "[junk] INFO  [main] App.java:1 - ok", "stdout", "ok", None),
    ("R16", "[no date] INFO  [main] App.java:1 - ok", "stdout", "ok", None),
    ("R17", "[32/Jan/2024:10:00:00 +0000] INFO  [main] App.java:1 - ok", "stdout", "ok", None),
    ("R18", "[05/Mar/2024:10:00:00 +0200] INFO  [main] App.java:1 - ok", "stdout", "ok", dt.datetime(2024, 3, 5, 8)),
    ("R19", "   \t  ", "rejected", None, None),
    ("R20", f"{AT} INFO  [main] App.java:1 - café ✓", "stdout", "café ✓", TEN),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(r[0], r[1]) for r in LINES], "id string, value string")


def test_routes_messages_and_times(spark, raw):
    routed = {r["id"]: (r["route"], r["value"]) for r in parsing.route_logs(raw, keep=("id",)).collect()}
    entries = {r["id"]: r for r in parsing.parse_logs(raw, keep=("id",)).collect()}
    for rid, text, route, msg, when in LINES:
        assert routed[rid][0] == route, rid
        if route == "rejected":
            assert routed[rid][1] == text, rid
            assert rid not in entries
        else:
            assert routed[rid][1] == msg, rid
            assert entries[rid]["msg"] == msg, rid
            assert entries[rid]["dateTime"] == when, rid


def test_thread_loses_brackets_and_padding(spark, raw):
    threads = {r["id"]: r["thread"] for r in parsing.parse_logs(raw, keep=("id",)).collect()}
    assert threads["R2"] == "main"
    assert threads["R8"] == "job 1 - timer"
    assert threads["R9"] == "main"


def test_rejected_lines_are_untrimmed_and_partition_the_input(spark, raw):
    rejected = parsing.rejected_lines(raw, keep=("id",))
    accepted = parsing.parse_logs(raw, keep=("id",))
    assert rejected.count() + accepted.count() == raw.count()
    values = {r["id"]: r["value"] for r in rejected.collect()}
    assert values["R10"].endswith("\tat App.run")
    assert values["R14"] is None


def test_route_totals_sum_to_input_and_are_zero_when_empty(spark, raw):
    totals = stats.route_totals(parsing.route_logs(raw)).first()
    assert totals["total"] == len(LINES)
    assert totals["stderr"] + totals["stdout"] + totals["rejected"] == totals["total"]
    empty = stats.route_totals(parsing.route_logs(raw.limit(0))).first()
    assert tuple(empty) == (0, 0, 0, 0)


def test_binary_values_with_invalid_utf8_still_parse(spark):
    line = b"[05/Mar/2024:10:00:00 +0000] INFO  [ma\xff\xfein] App.java:1 - ok\n"
    df = spark.createDataFrame([(bytearray(line),)], "value binary")
    row = parsing.parse_logs(df).first()
    assert row["thread"] == "ma��in"
    assert row["msg"] == "ok"


def test_render_is_the_inverse_of_parse(spark, raw):
    entries = parsing.parse_logs(raw, keep=("id",)).where(F.col("dateTime").isNotNull())
    rendered = entries.select(
        "id",
        render_line(F.col("dateTime"), F.col("level"), F.col("thread"), F.col("location"), F.col("msg")).alias("value"),
    )
    again = {r["id"]: r for r in parsing.parse_logs(rendered, keep=("id",)).collect()}
    for r in entries.collect():
        back = again[r["id"]]
        assert (back["dateTime"], back["thread"], back["location"], back["msg"]) == (
            r["dateTime"], r["thread"], r["location"], r["msg"]
        )
        assert back["level"] == r["level"].upper()


def test_render_pads_without_cutting(spark):
    df = spark.createDataFrame([(TEN, "info", "a-very-long-thread", "X.java:9", "m")], "t timestamp, l string, th string, loc string, msg string")
    value = df.select(render_line(F.col("t"), F.col("l"), F.col("th"), F.col("loc"), F.col("msg"))).first()[0]
    assert value == "[05/Mar/2024:10:00:00 +0000] INFO  [a-very-long-thread] X.java:9 - m"
    short = spark.createDataFrame([(TEN, "warn", "m", "X.java:9", "m")], "t timestamp, l string, th string, loc string, msg string")
    assert short.select(render_line(*[F.col(c) for c in short.columns])).first()[0] == (
        "[05/Mar/2024:10:00:00 +0000] WARN  [m      ] X.java:9 - m"
    )
