"""Invariants of generated logs, checked against a brute-force walk over the rows."""

import datetime as dt
from collections import defaultdict

import pytest

from logsift.operators import correlate, parsing, payloads, routing, synthetic

RUNS = [
    (1, 1000, 100.0, 0.05, 1500, 7),
    (2, 257, 20.0, 0.2, 0, 8),
    (3, 500, 100.0, 0.0, 1500, 9),
    (4, 10, 100.0, 0.05, 1500, 10),
    (5, 1, 100.0, 0.5, 1500, 11),
    (6, 0, 100.0, 0.5, 1500, 12),
]


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame(RUNS, "run_id long, rows long, rate double, error_cap double, error_delay_ms long, seed long")


@pytest.fixture(scope="module")
def messages(runs):
    return synthetic.synthetic_logs(runs, chunk_rows=97).collect()


def _block(cap):
    import math

    return None if cap <= 0 else max(11, math.ceil(1 / cap))


def test_exact_counts_and_error_cap(messages):
    by_run = defaultdict(list)
    for m in messages:
        by_run[m["run_id"]].append(m)
    for run_id, rows, _rate, cap, _delay, _seed in RUNS:
        got = by_run.get(run_id, [])
        assert sorted(m["row_id"] for m in got) == list(range(rows))
        errors = sum(1 for m in got if m["level"] == "error")
        b = _block(cap)
        assert errors == (0 if b is None else rows // b)
        if rows:
            assert errors / rows <= cap


def test_tracks_context_levels_words_and_delay(messages):
    runs = {r[0]: r for r in RUNS}
    tracks = defaultdict(list)
    for m in messages:
        tracks[(m["run_id"], m["trackId"])].append(m)
        assert m["level"] in ("trace", "debug", "info", "warn", "fatal", "error")
        words = m["body"].split(" ")
        assert 5 <= len(words) <= 15 and all(w.isalpha() and w.islower() for w in words)
    seen_ids = set()
    for (run_id, track_id), rows in tracks.items():
        assert (run_id, track_id) not in seen_ids
        seen_ids.add((run_id, track_id))
        rows.sort(key=lambda m: m["row_id"])
        errors = [m for m in rows if m["level"] == "error"]
        if not errors:
            assert len(rows) == 1
            continue
        assert len(errors) == 1 and rows[-1]["level"] == "error"
        context = rows[:-1]
        assert 2 <= len(context) <= 8
        ids = [m["row_id"] for m in rows]
        assert ids == list(range(ids[0], ids[0] + len(ids)))
        delay = dt.timedelta(milliseconds=runs[run_id][4])
        for c in context:
            assert errors[0]["event_time"] - c["event_time"] >= delay


def test_same_rows_however_split(runs, messages):
    again = synthetic.synthetic_logs(runs, chunk_rows=1000).collect()
    def by_id(rows):
        return sorted((tuple(m) for m in rows), key=lambda t: (t[0], t[1]))

    assert by_id(again) == by_id(messages)
    assert len({(m["run_id"], m["row_id"]) for m in again}) == len(again)


def test_rendered_lines_reduce_to_the_context_rows(spark, runs):
    msgs = synthetic.synthetic_logs(runs, chunk_rows=97)
    lines = synthetic.render_generated(msgs)
    entries = parsing.parse_logs(lines, keep=("run_id",))
    assert entries.count() == msgs.count()
    decoded = payloads.decode_payloads(entries.withColumnRenamed("level", "envelope"), value="msg", keep=("run_id", "envelope"))
    errors = routing.error_entries(decoded, level="envelope")
    context = routing.non_error_entries(decoded, level="envelope")
    joined = correlate.error_context(errors, context, scope=("run_id",)).collect()
    rows = msgs.collect()
    track_of_error = {(m["run_id"], m["trackId"]) for m in rows if m["level"] == "error"}
    expected = sorted((m["run_id"], m["body"]) for m in rows if m["level"] != "error" and (m["run_id"], m["trackId"]) in track_of_error)
    assert sorted((r["run_id"], r["body"]) for r in joined) == expected


def test_level_mix_per_run(spark, runs):
    mix = {r["run_id"]: r for r in synthetic.generated_level_mix(synthetic.synthetic_logs(runs)).collect()}
    assert mix[1]["total"] == 1000 and mix[1]["error"] == 50
    assert mix[3]["error"] == 0 and mix[3]["error_share"] == 0.0


def test_error_share_has_a_row_for_every_run(spark, runs, tmp_path):
    from logsift.plans.generator_queries import generated_error_share

    runs.write.parquet(str(tmp_path / "generator_runs.parquet"))
    got = {r["run_id"]: (r["total"], r["error"], r["error_share"]) for r in generated_error_share(spark, str(tmp_path)).collect()}
    assert set(got) == {r[0] for r in RUNS}
    assert got[6] == (0, 0, 0.0)
    assert got[1] == (1000, 50, 0.05)
    for run_id, rows, _rate, cap, _delay, _seed in RUNS:
        if rows:
            assert got[run_id][2] <= cap
