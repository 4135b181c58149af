"""The error-context join: duplicates, null and empty keys, time ranges and skew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.operators import correlate, payloads

# (trackId, context bodies, number of errors) -> the expected bodies
TRACKS = [
    ("A", ["a1", "a2"], 1),
    ("B", ["b1"], 0),
    ("C", ["c1"], 2),
    ("D", ["d1", "d1"], 1),
    ("E", [], 1),
    ("", ["s1"], 1),
    (None, ["n1"], 1),
]
EXPECTED = sorted(["a1", "a2", "c1", "c1", "d1", "d1", "s1"])


@pytest.fixture(scope="module")
def sides(spark):
    ctx = [("info", t, b, "2024-03-05T10:00Z") for t, bodies, _ in TRACKS for b in bodies]
    err = [("error", t, f"e-{t}", "2024-03-05T10:00:02Z") for t, _, n in TRACKS for _ in range(n)]
    schema = "level string, trackId string, body string, ts string"
    return spark.createDataFrame(ctx, schema), spark.createDataFrame(err, schema)


def test_error_context_keeps_duplicates(sides):
    context, errors = sides
    got = sorted(r["body"] for r in correlate.error_context(errors, context).collect())
    assert got == EXPECTED


def test_error_context_matches_brute_force(spark, sides):
    context, errors = sides
    brute = [
        c["body"]
        for c in context.collect()
        for e in errors.collect()
        if c["trackId"] is not None and c["trackId"] == e["trackId"]
    ]
    assert sorted(brute) == EXPECTED


def test_union_with_errors(spark, sides):
    context, errors = sides
    encoded = payloads.encode_payloads(correlate.error_context(errors, context))
    relayed = payloads.encode_payloads(errors)
    assert correlate.errors_with_context(relayed, encoded).count() == 14


def test_context_per_track_pairs_sum_to_join_rows(sides):
    context, errors = sides
    rows = {r["trackId"]: (r["errors"], r["context"], r["pairs"]) for r in correlate.context_per_track(errors, context).collect()}
    assert rows == {"A": (1, 2, 2), "C": (2, 1, 2), "D": (1, 2, 2), "E": (1, 0, 0), "": (1, 1, 1)}
    assert sum(p for _, _, p in rows.values()) == len(EXPECTED)


def test_error_context_within_bounds_are_inclusive(spark):
    schema = "level string, trackId string, body string, ts string"
    context = spark.createDataFrame(
        [
            ("info", "A", "at-bound", "2024-03-05T04:00Z"),
            ("info", "A", "too-early", "2024-03-05T03:59:59.999Z"),
            ("info", "A", "same-time", "2024-03-05T10:00Z"),
            ("info", "A", "after", "2024-03-05T10:00:00.001Z"),
            ("info", "A", "no-time", None),
        ],
        schema,
    )
    errors = spark.createDataFrame([("error", "A", "e", "2024-03-05T10:00Z"), ("error", "A", "e2", "soon")], schema)
    joined = correlate.error_context_within(
        payloads.with_event_time(errors), payloads.with_event_time(context), "6 hours", "0 seconds"
    )
    assert sorted(r["body"] for r in joined.collect()) == ["at-bound", "same-time"]
    salted = correlate.error_context_within(
        payloads.with_event_time(errors), payloads.with_event_time(context), "6 hours", "0 seconds", salt_buckets=5
    )
    assert sorted(r["body"] for r in salted.collect()) == ["at-bound", "same-time"]
    row = joined.where(F.col("body") == "same-time").first()
    assert row["error_time"] == dt.datetime(2024, 3, 5, 10)


def test_hot_tracking_id_is_split_across_tasks(spark):
    """A tracking id with most of the context rows is split by the adaptive skew-join rule."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        n = 6000
        ids = spark.range(n).repartition(8)
        hot = F.when(F.col("id") % 3 != 0, F.lit("HOT")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        context = ids.select(
            F.lit("info").alias("level"), hot.alias("trackId"), F.col("id").cast("string").alias("body"), F.lit(None).cast("string").alias("ts")
        )
        errors = spark.range(60).select(
            F.lit("error").alias("level"),
            F.when(F.col("id") < 10, F.lit("HOT")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("trackId"),
            F.lit("e").alias("body"),
            F.lit(None).cast("string").alias("ts"),
        )
        joined = correlate.error_context(errors, context)
        rows = joined.collect()
        expected_hot = 10 * context.where(F.col("trackId") == "HOT").count()
        assert sum(1 for r in rows if r["trackId"] == "HOT") == expected_hot
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "isSkew=true" in plan or "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("buckets", [2, 7, 16])
def test_salted_join_gives_the_same_rows(sides, buckets):
    context, errors = sides
    plain = sorted(tuple(r) for r in correlate.error_context(errors, context).collect())
    salted = sorted(tuple(r) for r in correlate.error_context(errors, context, salt_buckets=buckets).collect())
    assert salted == plain


def test_context_is_counted_before_and_after_each_error(spark):
    at = "timestamp_seconds({})".format
    errors = spark.sql(f"SELECT * FROM VALUES (1, 'a', {at(10)}), (2, 'a', null), (3, null, {at(10)}), (4, 'b', {at(10)}) t(id, trackId, event_time)")
    context = spark.sql(f"SELECT * FROM VALUES ('a', {at(5)}), ('a', {at(10)}), ('a', {at(12)}), ('a', null), (null, {at(1)}) t(trackId, event_time)")
    found = correlate.context_before_after(errors, context, ("id",)).selectExpr("id", "before", "after", "untimed", "unix_seconds(first_context)", "unix_seconds(last_context)")
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 1, 5, 12), (2, 0, 0, 4, None, None), (3, 0, 0, 0, None, None), (4, 0, 0, 0, None, None)]


def test_error_storms_need_more_than_the_limit_in_one_hour(spark):
    errors = spark.sql(
        "SELECT 'a' trackId, timestamp_seconds(id) event_time FROM range(3) UNION ALL SELECT 'b', timestamp_seconds(3600 * id) FROM range(3) "
        "UNION ALL SELECT 'c', timestamp_seconds(id) FROM range(3) UNION ALL SELECT null, timestamp_seconds(id) FROM range(3)"
    )
    context = spark.sql("SELECT * FROM VALUES ('a'), ('a'), ('b') t(trackId)")
    found = correlate.error_storms(errors, context, more_than=2).select("trackId", "errors", "context", "pairs").collect()
    assert sorted(map(tuple, found)) == [("a", 3, 2, 6), ("c", 3, 0, 0)]
