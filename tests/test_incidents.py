"""Incident reports and samples on hand-written rows."""

import datetime as dt
import math
import random
import zlib

from logsift.operators import incidents

START = dt.datetime(2026, 3, 2, 10)


def _entries(spark, rows):
    """Rows of (track, seconds, level, location), each a message of its own."""
    made = [(f"d{i}", track, None if at is None else START + dt.timedelta(seconds=at), level, location, 0, i) for i, (track, at, level, location) in enumerate(rows)]
    return spark.createDataFrame(made, "digest string, trackId string, event_time timestamp, level string, location string, partition int, offset long")


def test_bursts_end_after_more_than_the_gap(spark):
    rows = [("a", 0, "INFO", "A.java:1"), ("a", 300, "ERROR", "A.java:1"), ("a", 600.000001, "ERROR", "A.java:1"), ("a", 700, "INFO", "A.java:1"), ("a", 5000, "INFO", "A.java:1"), ("b", 0, "ERROR", "A.java:1"), ("b", 0, "INFO", "A.java:1"), (None, 0, "ERROR", "A.java:1"), ("c", None, "ERROR", "A.java:1")]
    entries = _entries(spark, rows)
    found = sorted((r["trackId"], (r["burst_start"] - START).seconds, (r["burst_end"] - START).seconds, r["messages"], r["errors"], r["gave_up"]) for r in incidents.retry_bursts(entries.union(entries)).collect())
    assert found == [("a", 0, 300, 2, 1, True), ("a", 600, 700, 2, 1, False), ("b", 0, 0, 2, 1, True)]


def test_delays_are_exact_percentiles(spark):
    chance = random.Random(1)
    delays = [0] * 50 + [chance.randint(0, 4000) / 1000 for _ in range(151)]
    rows = [row for i, delay in enumerate(delays) for row in ((str(i), 0, "INFO", "Other.java:1"), (str(i), delay, "ERROR", "A.java:7"), (str(i), 9000, "ERROR", "B.java:7"))]
    (row,) = incidents.time_to_failure(_entries(spark, rows)).collect()
    ordered = sorted(delays)
    assert tuple(row) == ("A.java", 201, *[ordered[math.ceil(201 * p / 100) - 1] for p in (50, 90, 99)], ordered[-1])


def test_sample_keeps_tracks_whole_and_weighs_them(spark):
    rows = [(str(i), 0, "INFO", "A.java:1") for i in range(200)] * 2 + [("7", 1, "ERROR", "A.java:1"), (None, 0, "ERROR", "A.java:1"), (None, 0, "INFO", "A.java:1")]
    found = sorted(((r["trackId"], r["failed"], r["weight"]) for r in incidents.tail_sample(_entries(spark, rows)).collect()), key=str)
    healthy = [str(i) for i in range(200) if i != 7 and zlib.crc32(str(i).encode()) % 20 == 0]
    assert healthy and found == sorted([(track, False, 20) for track in healthy] * 2 + [("7", True, 1)] * 3 + [(None, None, 1)] * 2, key=str)


def test_shifts_match_brute_force(spark):
    chance = random.Random(4)
    shares = [0.1] * 9 + [0.7] * 6 + [0.05] * 12 + [0.6] * 4
    hourly = {hour: (n := chance.randint(5, 60), sum(chance.random() < share for _ in range(n))) for hour, share in enumerate(shares) if hour != 4}
    rows = [("a", 3600 * hour + i, "ERROR" if i < k else "INFO", "A.java:1") for hour, (n, k) in hourly.items() for i in range(n)]

    def fit(hours):
        n, k = (sum(hourly[h][i] for h in hours) for i in (0, 1))
        return n, k, sum(x * math.log(x / n) for x in (k, n - k) if x)

    def split(hours):
        options = [(2 * (fit(hours[:i])[2] + fit(hours[i:])[2] - fit(hours)[2]), -i) for i in range(1, len(hours))]
        if not options or max(options)[0] < 10:
            return []
        gain, i = max(options)[0], -max(options)[1]
        (n, k, _), (m, j, _) = fit(hours[:i]), fit(hours[i:])
        return [(hours[i], round(k / n, 9), round(j / m, 9), round(gain, 6)), *split(hours[:i]), *split(hours[i:])]

    entries = _entries(spark, rows + [("a", 0, "ERROR", "Quiet.java:1"), ("a", None, "ERROR", "A.java:1")])
    found = [((r["hour"] - START).total_seconds() // 3600, round(r["share_before"], 9), round(r["share_after"], 9), round(r["gain"], 6)) for r in incidents.error_rate_shifts(entries).collect()]
    assert len(found) > 2 and sorted(found) == sorted(split(sorted(hourly)))
