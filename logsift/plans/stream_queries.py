"""Streaming jobs run over topic dumps in a folder of tables.

Each function reads its topics as streams (one new Parquet dump file is one
arrival), runs the job until everything available is processed, writes to a
folder sink standing in for the output topic, and returns what the sink
holds. Output, state and offsets live under ``out_root``: a job that is called
again with the same folder resumes there and takes only what has arrived since.
Without one, a new folder under the session's shared checkpoint directory is used.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import correlate, stats
from logsift.plans.tables import table
from logsift.schemas import ROUTE_CONTEXT, ROUTE_ERROR
from logsift.session import shared_folder, stored, use_utc
from logsift.sources.files import numbered_lines, read_split_lines
from logsift.sources.topics import line_record_source, line_records, stream_topic_dump
from logsift.streaming import jobs
from logsift.streaming.runner import FolderSink, RunningTotals, SnapshotSink, latest_snapshot, run_available, run_every


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The topic dump as a stream, whether it is one file or a folder of part files.

    A stream cannot take a single file as its path, but it can take a pattern
    that fits only that file or folder.
    """
    use_utc(spark)
    return stream_topic_dump(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def _run_to_folder(spark: SparkSession, df: DataFrame, purpose: str, out_root: str | None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    root = out_root or shared_folder(spark, purpose)
    run_available(df, FolderSink(f"{root}/out", partition_by=partition_by), f"{root}/checkpoint", name=None)
    return spark.read.schema(df.schema).parquet(f"{root}/out")


def _run_complete(spark: SparkSession, df: DataFrame, purpose: str, out_root: str | None, order_by: tuple[str, ...] = (), every: str | None = None) -> DataFrame:
    root = out_root or shared_folder(spark, purpose)
    sink = SnapshotSink(f"{root}/tables", print_table=True, order_by=order_by)
    if every:
        run_every(df, sink, f"{root}/checkpoint", every, output_mode="complete")
    else:
        run_available(df, sink, f"{root}/checkpoint", output_mode="complete")
    latest = latest_snapshot(spark, f"{root}/tables", df.schema)
    return latest.orderBy(*order_by) if order_by else latest


def _decode_reduced(values: DataFrame) -> DataFrame:
    return jobs.payloads.with_decoded(values, F.col("value"))


def reduce_topics(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream both payload topics, join on tracking id, write JSON to the reduced topic; read it back."""
    context = _stream(spark, tables_dir, "stdout_topic")
    errors = _stream(spark, tables_dir, "stderr_topic")
    encoded = jobs.payloads.encode_payloads(jobs.reduce_topics(context, errors))
    return _decode_reduced(_run_to_folder(spark, encoded, "reduce-topics", out_root))


def reduced_topic_contents(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Relay and reducer writing to one reduced topic from a single query."""
    context = _stream(spark, tables_dir, "stdout_topic")
    errors = _stream(spark, tables_dir, "stderr_topic")
    return _run_to_folder(spark, jobs.reduced_topic(context, errors), "reduced-topic", out_root)


def relay_errors(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the error topic and copy each record unchanged to the reduced topic."""
    relayed = jobs.routing.relay_errors(_stream(spark, tables_dir, "stderr_topic"), keep=jobs.POSITION)
    return _run_to_folder(spark, relayed, "relay-errors", out_root)


def split_errors(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the raw topic and forward the messages of ERROR lines to the error topic."""
    return _run_to_folder(spark, jobs.split_errors(_stream(spark, tables_dir, "log_topic")), "split-errors", out_root)


def split_non_errors(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the raw topic and forward the messages of all other lines to the non-error topic."""
    return _run_to_folder(spark, jobs.split_non_errors(_stream(spark, tables_dir, "log_topic")), "split-non-errors", out_root)


def split_topic(spark: SparkSession, raw_records: DataFrame, out_root: str) -> DataFrame:
    """One run of the splitter: records that have arrived since the last go to a folder per route, in one pass.

    Rejected lines go to the route ``rejected``, their quarantine. After every micro-batch
    the totals per route are printed, those of earlier runs included. Returns all
    that the folders hold.
    """
    routed = jobs.route_raw(raw_records)
    folder = f"{out_root}/out"
    # An empty table to read back before anything has arrived.
    spark.createDataFrame([], routed.schema).write.mode("ignore").parquet(folder)
    held = stats.route_totals(spark.read.schema(routed.schema).parquet(folder)).first().asDict()
    totals = RunningTotals(f"split-{uuid.uuid4().hex}", "route_totals", held)
    spark.streams.addListener(totals)
    try:
        run_available(routed, FolderSink(folder, partition_by=("route",)), f"{out_root}/checkpoint", totals.name)
        totals.finished.wait(60)
    finally:
        spark.streams.removeListener(totals)
    return spark.read.schema(routed.schema).parquet(folder)


def split_raw_topic(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split the raw topic into error, non-error and quarantine folders, reporting running totals per route."""
    out = split_topic(spark, _stream(spark, tables_dir, "log_topic"), out_root or shared_folder(spark, "split-raw"))
    return out.select("partition", "offset", "route", "value")


def load_split_and_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain: load log files into the raw topic, split it once, fill the reduced topic with errors and context."""
    root = shared_folder(spark, "load-split-reduce")
    loaded = f"{root}/raw-topic"
    line_records(table(spark, tables_dir, "log_files"), topic="logs").write.parquet(loaded)
    raw = _stream(spark, tables_dir, "log_topic").unionByName(stream_topic_dump(spark, loaded))
    routed = split_topic(spark, raw, f"{root}/split")
    errors, others = (routed.where(F.col("route") == route) for route in (ROUTE_ERROR, ROUTE_CONTEXT))
    context = correlate.error_context(jobs.decoded_topic(errors), jobs.decoded_topic(others))
    return stored(correlate.errors_with_context(errors, jobs.payloads.encode_payloads(context)), "reduced-topic")


def stream_route_to_folders(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream the raw topic into one folder with a subfolder per route; read the folder back."""
    routed = jobs.parsing.route_logs(_stream(spark, tables_dir, "log_topic"), keep=jobs.POSITION)
    out = _run_to_folder(spark, routed, "route-folders", out_root, partition_by=("route",))
    return out.select("partition", "offset", "route", "value")


def stream_reduce_raw_logs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One streaming query from raw lines to error context, written as JSON and read back."""
    reduced = jobs.payloads.encode_payloads(jobs.reduce_raw(_stream(spark, tables_dir, "log_topic")))
    return _decode_reduced(_run_to_folder(spark, reduced, "reduce-raw", out_root))


def stream_reduce_once(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Fill the reduced topic from raw lines with every error and its context, each message once."""
    return _run_to_folder(spark, jobs.reduce_once(_stream(spark, tables_dir, "log_topic")), "reduce-once", out_root)


def level_statistics(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Running counts per envelope level, the complete table emitted and printed each trigger."""
    counts = jobs.level_statistics(_stream(spark, tables_dir, "log_topic"))
    return _run_complete(spark, counts, "level-statistics", out_root, order_by=("level",))


def stream_windowed_level_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Counts per envelope level and one-second window, the complete ordered table printed every five seconds."""
    timeline = jobs.windowed_level_timeline(_stream(spark, tables_dir, "log_topic"), "1 second")
    return _run_complete(spark, timeline, "windowed-level-counts", out_root, order_by=("window_start", "level"), every="5 seconds")


def stream_windowed_event_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Counts per payload level in one-hour event-time windows, emitted as the watermark closes them."""
    counts = jobs.windowed_event_counts(_stream(spark, tables_dir, "log_topic"), "1 hour", "10 seconds")
    return _run_to_folder(spark, counts, "windowed-event-counts", out_root)


def stream_error_context_within(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Error context within six hours, both streams watermarked so join state is evicted."""
    context = _stream(spark, tables_dir, "stdout_topic")
    errors = _stream(spark, tables_dir, "stderr_topic")
    joined = jobs.error_context_within(context, errors, "6 hours", "0 seconds", "10 seconds")
    return _run_to_folder(spark, joined, "error-context-within", out_root)


def resume_reducer(spark: SparkSession, context_folder: str, error_folder: str, out_root: str) -> DataFrame:
    """One run of the topic reducer over the dumps that have arrived so far.

    Offsets and join state of both inputs live in one checkpoint under
    ``out_root``; each run starts with the files not yet processed, so runs
    repeated after every arrival emit each joined row exactly once. Returns
    everything the reduced topic holds after this run.
    """
    use_utc(spark)
    context = stream_topic_dump(spark, context_folder)
    errors = stream_topic_dump(spark, error_folder)
    encoded = jobs.payloads.encode_payloads(jobs.reduce_topics(context, errors))
    run_available(encoded, FolderSink(f"{out_root}/out"), f"{out_root}/checkpoint")
    return _decode_reduced(spark.read.parquet(f"{out_root}/out"))


def load_log_folder(spark: SparkSession, log_folder: str, out_root: str) -> DataFrame:
    """One run of the folder loader: lines of log files not yet read become raw-topic records.

    The checkpoint under ``out_root`` remembers the files already read, so a
    file is loaded once however often the loader restarts. Returns every
    record loaded so far as ``path, line_no, value``.
    """
    sink = SnapshotSink(f"{out_root}/topic", change=lambda lines: jobs.log_folder_records(numbered_lines(lines)))
    run_available(read_split_lines(spark, log_folder, streaming=True), sink, f"{out_root}/checkpoint")
    return line_record_source(spark.read.parquet(f"{out_root}/topic"))


def run_chain(spark: SparkSession, topic_folder: str, lines_folder: str, out_root: str, day: dt.date, skip: bool = False) -> DataFrame:
    """One run of the whole chain over what has arrived since the last: load log lines, split the raw topic, reduce.

    ``topic_folder`` holds dumps of the raw topic, ``lines_folder`` tables of ``path, line_no, value``; either may be
    a pattern. Under ``out_root`` lie the offsets, the raw records loaded from lines, a folder per route with the
    quarantine among them, the join state, and the reduced topic. So later runs match their errors with
    earlier context, and the reverse. Each row of the reduced topic carries the ``day`` of the run that wrote it.
    Returns all it holds.

    The chain starts with the earliest record. To start with the latest, make a first run with
    ``skip``: it passes over all that has arrived so far.
    """
    use_utc(spark)
    taken = F.lit(not skip)
    loaded, reduced = f"{out_root}/raw-topic", f"{out_root}/reduced"
    lines = spark.readStream.schema("path string, line_no bigint, value string").parquet(lines_folder)
    records = line_records(lines.where(taken), topic="logs")
    spark.createDataFrame([], records.schema).write.mode("ignore").parquet(loaded)
    run_available(records, FolderSink(loaded), f"{out_root}/loader")
    raw = stream_topic_dump(spark, topic_folder).unionByName(stream_topic_dump(spark, loaded))
    routed = split_topic(spark, raw.where(taken), f"{out_root}/split")
    arrived = spark.readStream.schema(routed.schema).parquet(f"{out_root}/split/out")
    errors, others = (arrived.where(F.col("route") == route) for route in (ROUTE_ERROR, ROUTE_CONTEXT))
    written = jobs.reduced_topic(others, errors).select(F.lit(day).alias("day"), "value")
    spark.createDataFrame([], written.schema).write.mode("ignore").parquet(reduced)
    run_available(written, FolderSink(reduced), f"{out_root}/reducer")
    return spark.read.schema(written.schema).parquet(reduced)
