"""The whole chain, run again after each arrival."""

import datetime as dt
import json

from logsift.plans.stream_queries import run_chain
from logsift.schemas import TOPIC_RECORD_SCHEMA

ONE, TWO, THREE = (dt.date(2026, 3, day) for day in (2, 3, 4))


def _line(level, track, body):
    return f'[02/Mar/2026:10:00:00 +0000] {level} [m] A.java:1 - {{"trackId":"{track}","body":"{body}"}}'


def _payload(track, body):
    return json.dumps({"trackId": track, "body": body}, separators=(",", ":"))


def _arrive(spark, folder, *values):
    rows = [(None, bytearray(value.encode()), "raw", 0, i, dt.datetime(2026, 3, 2), 0) for i, value in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(str(folder))


def _held(table):
    return sorted((row["day"], row["value"]) for row in table.collect())


def test_runs_match_errors_and_context_of_all_days_once(spark, tmp_path):
    topic, lines, job = tmp_path / "topic", str(tmp_path / "lines"), str(tmp_path / "job")
    spark.createDataFrame([("a.log", 1, _line("INFO", "a", "early")), ("a.log", 2, "junk")], "path string, line_no long, value string").write.parquet(lines)
    _arrive(spark, topic / "1", _line("ERROR", "b", "first"), _line("INFO", "c", "alone"))
    first = [(ONE, _payload("b", "first"))]
    assert _held(run_chain(spark, f"{topic}/*", lines, job, ONE)) == first
    _arrive(spark, topic / "2", _line("ERROR", "a", "failed"), _line("INFO", "b", "late"))
    second = sorted(first + [(TWO, _payload("a", "failed")), (TWO, _payload("a", "early")), (TWO, _payload("b", "late"))])
    assert _held(run_chain(spark, f"{topic}/*", lines, job, TWO)) == second
    assert _held(run_chain(spark, f"{topic}/*", lines, job, THREE)) == second
    rejected = spark.read.parquet(f"{job}/split/out").where("route = 'rejected'").collect()
    assert [row["value"] for row in rejected] == ["junk"]


def test_a_skipped_backlog_is_never_read(spark, tmp_path):
    topic, lines, job = tmp_path / "topic", str(tmp_path / "lines"), str(tmp_path / "job")
    spark.createDataFrame([("a.log", 1, _line("INFO", "a", "early"))], "path string, line_no long, value string").write.parquet(lines)
    _arrive(spark, topic / "1", _line("ERROR", "b", "first"))
    assert _held(run_chain(spark, f"{topic}/*", lines, job, ONE, skip=True)) == []
    _arrive(spark, topic / "2", _line("ERROR", "a", "failed"), _line("INFO", "a", "new"), _line("INFO", "b", "late"))
    assert _held(run_chain(spark, f"{topic}/*", lines, job, TWO)) == [(TWO, _payload("a", "failed")), (TWO, _payload("a", "new"))]
