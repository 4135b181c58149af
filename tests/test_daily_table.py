"""The table of log lines by arrival day, when a day is loaded again."""

import datetime as dt

from logsift.plans.topic_queries import load_days
from logsift.schemas import TOPIC_RECORD_SCHEMA

DAYS = [dt.datetime(2026, 3, day, 10) for day in (2, 3, 4)]
LINE = '[02/Mar/2026:10:00:00 +0000] INFO [m] A.java:1 - {"trackId":"a"}'


def _held(spark, folder):
    rows = spark.read.parquet(folder).where("accepted is not null").select("day", "offset", "accepted").collect()
    return sorted((row["day"].day, row["offset"], row["accepted"]) for row in rows)


def test_a_day_loaded_again_replaces_all_that_was_held_of_it(spark, tmp_path):
    def records(*rows):
        return spark.createDataFrame([(None, bytearray(text.encode()), "raw", 0, offset, DAYS[day], 0) for day, offset, text in rows], TOPIC_RECORD_SCHEMA)

    folder = str(tmp_path / "daily")
    load_days(records((0, 1, LINE), (0, 2, "junk"), (1, 3, LINE), (1, 4, "junk"), (2, 5, "junk")), folder)
    # Day 3 has no rejected line any more, and nothing of day 4 is left.
    load_days(records((0, 9, LINE), (1, 3, LINE)), folder, ("2026-03-03", "2026-03-04"))
    assert _held(spark, folder) == [(2, 1, True), (2, 2, False), (3, 3, True)]
