"""Sequences before failures, against every subsequence of small made-up tracks."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from logsift.operators import paths

START = dt.datetime(2026, 3, 2, 23, 50)
SCHEMA = "digest string, timestamp timestamp, partition int, offset long, trackId string, event_time timestamp, level string, location string"


def _sequences(path, longest):
    return {s for n in range(1, longest + 1) for s in combinations(path, n)}


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_shortened_paths_hold_the_same_sequences(spark, longest):
    chance = random.Random(longest)
    made = [[chance.choice("ABBBC") for _ in range(chance.randint(0, 25))] for _ in range(40)] + [["A"] * 9 + ["B", "A"], ["A", "B"] * 500]
    table = spark.createDataFrame([(p,) for p in made], "path array<string>")
    found = table.select("path", paths.needed_steps(F.col("path"), longest).alias("kept")).collect()
    for path, kept in found:
        assert _sequences(kept, longest) == _sequences(path[:30], longest)
        assert len(kept) <= 9 * longest


def test_sequences_match_brute_force(spark):
    chance = random.Random(7)
    rows, tracks = [], {}
    for track in range(90):
        steps = [(chance.choice("ABCD"), chance.random() < 0.12) for _ in range(chance.randint(1, 11))]
        # Minutes and days pass between messages; the last ones of some tracks have no time.
        times = [START + dt.timedelta(seconds=40 * i) if i < 6 or track % 2 else None for i in range(len(steps))]
        first = next((i for i, (_, error) in enumerate(steps) if error), None)
        tracks[track] = [file for file, _ in steps[:first]], first is not None
        rows += [(f"{track}-{i}", START, 0, 100 * track + i, str(track), at, "ERROR" if error else "INFO", f"{file}:{i}") for i, ((file, error), at) in enumerate(zip(steps, times))]
    rows += [(f"none-{i}", START, 1, i, None, START, "ERROR", "A:1") for i in range(9)]
    copies = [(digest, START + dt.timedelta(days=1), 2, *rest) for digest, _, _, *rest in rows]
    chance.shuffle(rows)

    counts = {failed: Counter(s for path, f in tracks.values() if f == failed for s in _sequences(path, 11)) for failed in (True, False)}
    expected = {" > ".join(s): (n, counts[False][s], n / (n + counts[False][s])) for s, n in counts[True].items() if len(s) > 1 and n >= 3}
    found = paths.failure_paths(spark.createDataFrame(rows + copies, SCHEMA)).collect()
    assert len(found) == len(expected) > 20 and max(map(len, expected)) > 5
    assert {r["files"]: tuple(r)[1:] for r in found} == expected

    few = paths.failure_paths(spark.createDataFrame(rows + copies, SCHEMA), least_share=0.3).collect()
    least = 0.3 * sum(failed for _, failed in tracks.values())
    assert {r["files"] for r in few} == {files for files, (n, *_) in expected.items() if n >= least}


def test_no_sequences_without_failures(spark):
    row = ("a", START, 0, 1, "t", START, "INFO", "A:1")
    assert paths.failure_paths(spark.createDataFrame([row], SCHEMA)).collect() == []
    assert paths.failure_paths(spark.createDataFrame([], SCHEMA)).columns == ["files", "failing", "healthy", "error_share"]
