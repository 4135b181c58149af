"""Payload decoding, encoding, event time and tagged-payload building."""

import datetime as dt
import json

from pyspark.sql import functions as F

from logsift.functions.payloads import payload_ts_text
from logsift.operators import payloads, routing

# (id, payload text, trackId, event_time)
PAYLOADS = [
    ("V1", '{"trackId":"A","ts":"2024-03-05T10:00:01.250Z"}', "A", dt.datetime(2024, 3, 5, 10, 0, 1, 250000)),
    ("V2", '{"trackId":"A","ts":"2024-03-05T10:00:01Z"}', "A", dt.datetime(2024, 3, 5, 10, 0, 1)),
    ("V3", '{"trackId":"A","ts":"2024-03-05T10:00Z"}', "A", dt.datetime(2024, 3, 5, 10, 0)),
    ("V4", '{"trackId":"A","host":"h1"}', "A", None),
    ("V5", '{"trackId":7,"ts":"soon"}', "7", None),
    ("V6", '{"trackid":"A"}', None, None),
    ("V7", "not json", None, None),
    ("V8", '{"trackId":"A","body":"cut of', None, None),
    ("V9", '{"trackId":"A"} trailing', None, None),
    ("V10", "{'trackId':'A'}", None, None),
    ("V11", '[{"trackId":"A"}]', None, None),
    ("V12", '{"trackId":""}', "", None),
    ("V13", None, None, None),
    ("V14", '{"trackId":"A","ts":"2024-03-05T12:00:01.5+02:00"}', "A", dt.datetime(2024, 3, 5, 10, 0, 1, 500000)),
]


def test_decode_and_event_time(spark):
    df = spark.createDataFrame([(p[0], p[1]) for p in PAYLOADS], "id string, value string")
    decoded = payloads.with_event_time(payloads.decode_payloads(df, keep=("id",)))
    got = {r["id"]: (r["trackId"], r["event_time"]) for r in decoded.collect()}
    for rid, _, track, when in PAYLOADS:
        assert got[rid] == (track, when), rid


def test_encode_leaves_out_nulls_in_field_order(spark):
    df = spark.createDataFrame(
        [("info", "A", 'say "hi"\n', None), (None, None, None, None), ("error", "é", "x", "t")],
        "level string, trackId string, body string, ts string",
    )
    values = [r["value"] for r in payloads.encode_payloads(df).collect()]
    assert values == ['{"level":"info","trackId":"A","body":"say \\"hi\\"\\n"}', "{}", '{"level":"error","trackId":"é","body":"x","ts":"t"}']


def test_ts_text_uses_shortest_exact_form(spark):
    cases = [
        (dt.datetime(2026, 3, 2, 10, 15), "2026-03-02T10:15Z"),
        (dt.datetime(2026, 3, 2, 10, 15, 30), "2026-03-02T10:15:30Z"),
        (dt.datetime(2026, 3, 2, 10, 15, 30, 120000), "2026-03-02T10:15:30.120Z"),
        (dt.datetime(2026, 3, 2, 10, 15, 0, 1), "2026-03-02T10:15:00.000001Z"),
        (dt.datetime(2026, 3, 2, 10, 15, 0, 500000), "2026-03-02T10:15:00.500Z"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases] + [(None,)], "ts timestamp")
    got = [r[0] for r in df.select(payload_ts_text(F.col("ts"))).collect()]
    assert got == [c[1] for c in cases] + [None]


def test_build_payloads_overrides_ts_and_body(spark):
    rows = [
        ("b1", dt.datetime(2026, 3, 2, 10, 15, 30, 120000), {"level": "info", "trackId": "T", "ts": "old", "body": "old"}),
        (None, None, {"level": "warn", "host": None}),
        ("b3", dt.datetime(2026, 3, 2, 10, 15), None),
        ("b4", dt.datetime(2026, 3, 2, 10, 15, 1), {}),
    ]
    df = spark.createDataFrame(rows, "body string, ts timestamp, tags map<string,string>")
    got = [json.loads(r["value"]) for r in payloads.build_payloads(df).collect()]
    assert got == [
        {"level": "info", "trackId": "T", "ts": "2026-03-02T10:15:30.120Z", "body": "b1"},
        {"level": "warn", "host": None, "ts": None, "body": None},
        {"ts": "2026-03-02T10:15Z", "body": "b3"},
        {"ts": "2026-03-02T10:15:01Z", "body": "b4"},
    ]


def test_json_layout_routing(spark):
    records = [
        ("J1", '{"level":"ERROR","message":"{\\"trackId\\":\\"A\\"}"}', "stderr", "A"),
        ("J2", '{"level":"error","message":"{\\"trackId\\":\\"A\\"}"}', "stdout", "A"),
        ("J3", '{"level":null,"message":"x"}', "rejected", None),
        ("J4", '{"message":"x"}', "rejected", None),
        ("J5", '{"level":"INFO","message":{"trackId":"A"}}', "stdout", None),
        ("J6", '{"level":"INFO","message":"{\\"trackId\\":', "rejected", None),
        ("J7", None, "rejected", None),
        ("J8", '{"level":5,"message":"{\\"trackId\\":\\"B\\"}"}', "stdout", "B"),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in records], "id string, value string")
    routed = {r["id"]: (r["route"], r["value"]) for r in routing.route_json_logs(df, keep=("id",)).collect()}
    fields = routing.json_layout_fields(df, keep=("id",))
    tracks = {
        r["id"]: r["trackId"]
        for r in payloads.decode_payloads(fields, value="message_text", keep=("id",)).collect()
    }
    for rid, text, route, track in records:
        assert routed[rid] == (route, text), rid
        if route != "rejected":
            assert tracks[rid] == track, rid


def test_only_one_complete_object_decodes(spark):
    # Made-up damaged payloads: each holds an object with text after it.
    texts = ['{"trackId":"A"}', ' {"trackId":"A"}\n', '{"trackId":"A"}}', '{"trackId":"A"} {"b":1}', '{"trackId":"A"},{"b":1}', '{"trackId":"A"}] {}', '{"trackId":"A"},{}] {}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, value string")
    found = {r["id"]: r["trackId"] for r in payloads.decode_payloads(rows, keep=("id",)).collect()}
    assert found == {0: "A", 1: "A", 2: None, 3: None, 4: None, 5: None, 6: None}
    layout = rows.withColumn("value", F.replace("value", F.lit("trackId"), F.lit("level")))
    assert {r["id"] for r in routing.route_json_logs(layout, keep=("id",)).where("route <> 'rejected'").collect()} == {0, 1}
