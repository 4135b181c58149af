"""The Kafka applications, with topic dumps and a recorded sink in place of a broker."""

import datetime as dt

import pytest

from logsift.schemas import TOPIC_RECORD_SCHEMA
from logsift.sources import topics
from logsift.sources.topics import stream_topic_dump
from logsift.streaming import apps, jobs
from logsift.streaming.runner import ConsoleSink, FolderSink, TopicSink, run_available

TIME = dt.datetime(2024, 3, 5, 10)


def _line(level, track):
    return f'[05/Mar/2024:10:00:00 +0000] {level} [m] A.java:1 - {{"trackId":"{track}"}}'


# Made up for the test: what each topic holds.
TOPICS = {
    "raw": [_line("ERROR", "a"), _line("INFO", "a"), _line("INFO", "b"), "junk", None],
    "out": ['{"trackId":"a","body":"x"}', '{"trackId":"b"}'],
    "err": ['{"trackId":"a"}', "junk"],
}


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """Starts an application on the made-up topics; returns its sink, its checkpoint and the rows that it writes."""

    def read(session, brokers, topic, **reading):
        assert brokers == "broker:1" and reading == {"max_offsets_per_trigger": 9}
        rows = [(None, v if v is None else bytearray(v.encode()), topic, 0, i, TIME, 0) for i, v in enumerate(TOPICS[topic])]
        session.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.mode("ignore").parquet(str(tmp_path / topic))
        return stream_topic_dump(session, str(tmp_path / topic))

    monkeypatch.setattr(apps, "read_topic", read)
    monkeypatch.setattr(apps, "start", lambda df, sink, checkpoint, *rest: (df, sink, checkpoint, rest))

    def run(app, *args, **options):
        df, sink, checkpoint, _ = app(spark, "broker:1", *args, "/checkpoints", **options)
        run_available(df, FolderSink(str(tmp_path / "written")), str(tmp_path / "checkpoint"))
        return sink, checkpoint, sorted(map(tuple, spark.read.parquet(str(tmp_path / "written")).collect()), key=str)

    return run


def test_splitter_sends_each_record_to_one_topic(written):
    sink, checkpoint, rows = written(apps.run_splitter, "raw", "err", "out", "bad", max_offsets_per_trigger=9)
    assert (sink, checkpoint) == (TopicSink("broker:1"), "/checkpoints/splitter")
    assert rows == sorted([('{"trackId":"a"}', "err"), ('{"trackId":"a"}', "out"), ('{"trackId":"b"}', "out"), ("junk", "bad"), (None, "bad")], key=str)


@pytest.mark.parametrize("app, args, expected", [
    (apps.run_reducer, ("out", "err", "reduced"), ['{"trackId":"a","body":"x"}']),
    (apps.run_relay, ("err", "reduced"), ["junk", '{"trackId":"a"}']),
    (apps.run_reduced_topic, ("out", "err", "reduced"), ["junk", '{"trackId":"a"}', '{"trackId":"a","body":"x"}']),
    (apps.run_reduce_raw, ("raw", "reduced"), ['{"trackId":"a"}']),
])
def test_jobs_write_to_the_reduced_topic(written, app, args, expected):
    sink, _, rows = written(app, *args, max_offsets_per_trigger=9)
    assert sink == TopicSink("broker:1", "reduced")
    assert sorted(v for (v,) in rows) == sorted(expected)


def test_file_loader_keeps_lines_unchanged(written, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "app.log").write_bytes(b"one\r\n\n\tat two\n")
    sink, _, rows = written(apps.run_file_loader, str(tmp_path / "logs"), "raw")
    assert sink == TopicSink("broker:1", "raw")
    assert sorted(v for (v,) in rows) == ["", "\tat two", "one\r"]


def test_statistics_are_printed_as_a_whole_table_on_a_timer(spark, tmp_path, monkeypatch):
    spark.createDataFrame([], TOPIC_RECORD_SCHEMA).write.parquet(str(tmp_path / "raw"))
    monkeypatch.setattr(apps, "read_topic", lambda *args, **reading: stream_topic_dump(spark, str(tmp_path / "raw")))
    monkeypatch.setattr(apps, "start", lambda *args: args)
    _, sink, _, _, mode, trigger = apps.run_statistics(spark, "broker:1", "raw", "/checkpoints")
    assert isinstance(sink, ConsoleSink) and mode == "complete" and trigger == {"processingTime": "5 seconds"}


class Recorder:
    """Stands in for a session, its reader or its writer, and notes the options it is given."""

    def __init__(self):
        self.options = {}
        self.read = self.readStream = self.write = self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def select(self, *columns):
        return self

    def load(self):
        return self.options

    save = load


def test_topic_reader_options():
    options = topics.read_topic(Recorder(), "broker:1", "raw", starting_offsets="latest", max_offsets_per_trigger=5, min_partitions=7)
    assert options == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:1", "subscribe": "raw", "startingOffsets": "latest",
        "failOnDataLoss": "false", "maxOffsetsPerTrigger": "5", "minPartitions": "7",
    }
    assert "maxOffsetsPerTrigger" not in topics.read_topic(Recorder(), "b", "raw", streaming=False, max_offsets_per_trigger=5)


def test_topic_writer_options(spark):
    table = Recorder()
    topics.write_topic(table, "broker:1", "raw")
    assert table.options == {"format": "kafka", "kafka.bootstrap.servers": "broker:1", "topic": "raw"}


def test_statistics_print_every_row(spark, tmp_path, capsys):
    # Made-up levels, more than a console sink shows by default.
    levels = [f"L{i:02}" for i in range(45)]
    rows = [(None, bytearray(_line(level, "a").encode()), "raw", 0, i, TIME, 0) for i, level in enumerate(levels)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(str(tmp_path / "raw"))
    counts = jobs.level_statistics(stream_topic_dump(spark, str(tmp_path / "raw")))
    run_available(counts, ConsoleSink(("level",)), str(tmp_path / "checkpoint"), output_mode="complete")
    printed = [line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line]
    assert printed == [["level", "count"], *[[level, "1"] for level in levels]]
