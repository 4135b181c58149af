"""Streaming jobs over files: restarts from a checkpoint, late data and stream-equals-batch."""

import ast
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logsift.operators import correlate, payloads
from logsift.plans import stream_queries
from logsift.schemas import TOPIC_RECORD_SCHEMA
from logsift.sources.topics import stream_topic_dump
from logsift.streaming import jobs
from logsift.streaming.runner import FolderSink, SnapshotSink, latest_snapshot, run_available

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)


def _records(spark, payload_list, offset0=0):
    rows = [
        (None, bytearray(json.dumps(p).encode()), "t", 0, offset0 + i, T0, 0) for i, p in enumerate(payload_list)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def _p(level, track, body, seconds):
    ts = (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return {"level": level, "trackId": track, "body": body, "ts": ts}


def _state_rows(query):
    return sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"])


def test_restart_and_late_data(spark, tmp_path):
    steps = [
        ([_p("info", "A", "a1", 0), _p("info", "B", "b1", 1)], []),
        ([], [_p("error", "A", "ea", 2)]),
        ([_p("info", "Y", "y1", 300)], [_p("error", "Z", "ez", 300)]),
        ([], [_p("error", "B", "eb", 3)]),
    ]
    expected = [
        ([], 2, [], 2),
        (["a1"], 3, ["a1"], 3),
        (["a1"], 5, ["a1"], 2),
        (["a1", "b1"], 6, ["a1"], 2),
    ]
    ctx_dir, err_dir = tmp_path / "ctx", tmp_path / "err"
    offset = 0
    for step, ((ctx, err), (j1_out, j1_state, j2_out, j2_state)) in enumerate(zip(steps, expected)):
        if ctx:
            _records(spark, ctx, offset).write.parquet(str(ctx_dir / f"step={step}"))
        else:
            _records(spark, [], offset).write.parquet(str(ctx_dir / f"step={step}"))
        if err:
            _records(spark, err, offset + 100).write.parquet(str(err_dir / f"step={step}"))
        else:
            _records(spark, [], offset).write.parquet(str(err_dir / f"step={step}"))
        offset += 10
        context = stream_topic_dump(spark, str(ctx_dir))
        errors = stream_topic_dump(spark, str(err_dir))
        # One bucket per key, so state rows count payload records one for one.
        q1 = run_available(
            jobs.reduce_topics(context, errors, salt_buckets=1), FolderSink(str(tmp_path / "j1")), str(tmp_path / "cp1")
        )
        context = stream_topic_dump(spark, str(ctx_dir))
        errors = stream_topic_dump(spark, str(err_dir))
        bounded = jobs.error_context_within(context, errors, "10 seconds", "0 seconds", "10 seconds", salt_buckets=1)
        q2 = run_available(bounded, FolderSink(str(tmp_path / "j2")), str(tmp_path / "cp2"))
        got1 = sorted(r["body"] for r in spark.read.parquet(str(tmp_path / "j1")).collect()) if j1_out or step else []
        got2 = sorted(r["body"] for r in spark.read.parquet(str(tmp_path / "j2")).collect()) if j2_out or step else []
        assert got1 == j1_out, step
        assert got2 == j2_out, step
        assert _state_rows(q1) == j1_state, step
        assert _state_rows(q2) == j2_state, step


@pytest.fixture(scope="module")
def topic_dir(spark, tmp_path_factory):
    """Two split topics, each written as three files so a stream sees three arrivals."""
    root = tmp_path_factory.mktemp("topics")
    context = [_p(lv, f"t{i % 7}", f"c{i}", i) for i, lv in enumerate(["info", "debug", "fatal", "warn"] * 10)]
    errors = [_p("error", f"t{i}", f"e{i}", 50 + i) for i in (0, 1, 1, 5)]
    # Made up for the test: records that do not decode or carry no id.
    broken = [None, "not json", '{"trackid":"t0"}']
    for part in range(3):
        _records(spark, context[part::3], part * 100).write.parquet(str(root / "stdout" / f"part={part}"))
        _records(spark, errors[part::3], part * 100).write.parquet(str(root / "stderr" / f"part={part}"))
    rows = [(None, None if b is None else bytearray(b.encode()), "t", 1, i, T0, 0) for i, b in enumerate(broken)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(str(root / "stdout" / "part=9"))
    return root


def test_stream_equals_batch(spark, topic_dir, tmp_path):
    ctx_stream = stream_topic_dump(spark, str(topic_dir / "stdout"), max_files_per_trigger=1)
    err_stream = stream_topic_dump(spark, str(topic_dir / "stderr"), max_files_per_trigger=1)
    run_available(jobs.reduce_topics(ctx_stream, err_stream), FolderSink(str(tmp_path / "out")), str(tmp_path / "cp"))
    streamed = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    context = payloads.decode_payloads(spark.read.parquet(str(topic_dir / "stdout")))
    errors = payloads.decode_payloads(spark.read.parquet(str(topic_dir / "stderr")))
    batch = sorted(tuple(r) for r in correlate.error_context(errors, context).collect())
    assert streamed == batch
    # t0: 6 context rows x 1 error, t1: 6 x 2, t5: 5 x 1
    assert len(batch) == 6 * 1 + 6 * 2 + 5 * 1


def test_complete_mode_snapshot_is_ordered_and_final(spark, tmp_path):
    lines = [
        f"[05/Mar/2024:10:00:0{i % 3} +0000] {lv} [main] App.java:1 - {{}}"
        for i, lv in enumerate(["INFO", "ERROR", "INFO", "error", "DEBUG", "INFO"])
    ]
    rows = [(None, bytearray(v.encode()), "raw", 0, i, T0, 0) for i, v in enumerate(lines)]
    src = tmp_path / "raw"
    spark.createDataFrame(rows[:3], TOPIC_RECORD_SCHEMA).write.parquet(str(src / "part=0"))
    spark.createDataFrame(rows[3:], TOPIC_RECORD_SCHEMA).write.parquet(str(src / "part=1"))
    stream = stream_topic_dump(spark, str(src), max_files_per_trigger=1)
    order = ("window_start", "level")
    sink = SnapshotSink(str(tmp_path / "tables"), order_by=order)
    timeline = jobs.windowed_level_timeline(stream)
    run_available(timeline, sink, str(tmp_path / "cp"), output_mode="complete")
    table = latest_snapshot(spark, str(tmp_path / "tables"), timeline.schema).orderBy(*order)
    got = [(r["window_start"].second, r["level"], r["count"]) for r in table.collect()]
    assert got == [(0, "INFO", 1), (0, "error", 1), (1, "DEBUG", 1), (1, "ERROR", 1), (2, "INFO", 2)]


def test_route_totals_are_observed_on_the_stream(spark, tmp_path):
    rows = [
        (None, bytearray(v.encode()) if v is not None else None, "raw", 0, i, T0, 0)
        for i, v in enumerate(["[05/Mar/2024:10:00:00 +0000] ERROR [m] A.java:1 - x", "junk", None, "[x] INFO  [m] A.java:1 - y"])
    ]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(str(tmp_path / "raw"))
    stream = stream_topic_dump(spark, str(tmp_path / "raw"))
    query = run_available(jobs.route_raw(stream), FolderSink(str(tmp_path / "out"), partition_by=("route",)), str(tmp_path / "cp"))
    metrics = [p["observedMetrics"]["route_totals"] for p in query.recentProgress if p.get("observedMetrics")]
    assert metrics[-1].asDict() == {"total": 4, "stderr": 1, "stdout": 1, "rejected": 2}
    by_route = {r["route"]: r["n"] for r in spark.read.parquet(str(tmp_path / "out")).groupBy("route").agg(F.count("*").alias("n")).collect()}
    assert by_route == {"stderr": 1, "stdout": 1, "rejected": 2}
    assert spark.read.parquet(str(tmp_path / "out" / "route=rejected")).count() == 2


def test_streams_read_a_folder_of_part_files_and_an_empty_table_like_one_file(spark, sf001, tmp_path):
    names = ("log_topic", "stdout_topic", "stderr_topic")
    for name in names:
        topic = spark.read.parquet(f"{sf001}/{name}.parquet")
        topic.repartition(4).write.parquet(str(tmp_path / "parts" / f"{name}.parquet"))
        topic.limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    jobs_to_run = (stream_queries.split_errors, stream_queries.relay_errors, stream_queries.reduce_topics, stream_queries.level_statistics)
    for job in jobs_to_run:
        whole = sorted(map(str, job(spark, sf001).collect()))
        assert whole and sorted(map(str, job(spark, str(tmp_path / "parts")).collect())) == whole
        assert job(spark, str(tmp_path / "none")).count() == 0


LINES = ["[05/Mar/2024:10:00:00 +0000] ERROR [m] A.java:1 - x", "junk", "[x] INFO  [m] A.java:1 - y"]


def _arrive(spark, folder, part, lines):
    rows = [(None, bytearray(v.encode()), "raw", part, i, T0, 0) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_split_totals_keep_growing_over_batches_and_restarts(spark, tmp_path, capsys):
    raw = str(tmp_path / "raw")
    for part in range(3):
        _arrive(spark, raw, part, LINES)
    stream_queries.split_topic(spark, stream_topic_dump(spark, raw, max_files_per_trigger=1), str(tmp_path / "job"))
    _arrive(spark, raw, 3, LINES[:1])
    out = stream_queries.split_topic(spark, stream_topic_dump(spark, raw), str(tmp_path / "job"))
    printed = [ast.literal_eval(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert [(t["total"], t["stderr"], t["stdout"], t["rejected"]) for t in printed] == [(3, 1, 1, 1), (6, 2, 2, 2), (9, 3, 3, 3), (10, 4, 3, 3)]
    assert out.count() == 10


def test_jobs_over_dumps_resume_in_their_folder(spark, tmp_path):
    tables = tmp_path / "tables"
    track = '{"trackId":"t"}'
    lines = [f"[05/Mar/2024:10:00:00 +0000] {level} [m] A.java:1 - {track}" for level in ("INFO", "ERROR", "WARN")]
    expected = {stream_queries.level_statistics: (2, 3), stream_queries.stream_reduce_raw_logs: (1, 2), stream_queries.stream_route_to_folders: (2, 3)}
    _arrive(spark, tables / "log_topic.parquet", 0, lines[:2])
    for job, (first, _) in expected.items():
        assert job(spark, str(tables), str(tmp_path / job.__name__)).count() == first
    _arrive(spark, tables / "log_topic.parquet", 1, lines[2:])
    for job, (_, second) in expected.items():
        assert job(spark, str(tables), str(tmp_path / job.__name__)).count() == second
