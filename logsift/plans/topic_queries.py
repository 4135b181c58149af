"""Batch jobs over topic dumps: parsing, splitting, decoding, joining, counting.

The raw topic (``log_topic``) carries pattern-layout lines whose message is a
JSON payload; the split topics (``stdout_topic`` for ordinary messages,
``stderr_topic`` for errors) carry bare payloads; ``json_log_topic`` carries
records in a JSON log layout.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.lines import render_line
from logsift.functions.payloads import decode_payload
from logsift.functions.text import record_text
from logsift.operators import correlate, parsing, payloads, routing, stats, tracks
from logsift.plans.tables import table
from logsift.schemas import PAYLOAD_FIELDS
from logsift.session import shared_folder, stored

POSITION = ("partition", "offset")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_topic")


def _payload_topic(spark: SparkSession, tables_dir: str, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return payloads.decode_payloads(table(spark, tables_dir, name), keep=keep)


def _entries(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = POSITION) -> DataFrame:
    return parsing.parse_logs(_raw(spark, tables_dir), keep=keep)


def _decoded_entries(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Entries with their message decoded as ``payload_*`` fields beside the envelope ``level``."""
    return payloads.with_decoded(entries, F.col("msg"), keep=(*keep, "level"), prefix="payload_")


def _payload_view(decoded: DataFrame) -> DataFrame:
    return decoded.select(*[F.col(f"payload_{f}").alias(f) for f in PAYLOAD_FIELDS])


def _raw_error_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted raw lines with envelope level exactly ERROR, parsing only likely candidates."""
    candidates = parsing.error_line_candidates(_raw(spark, tables_dir))
    return routing.error_entries(parsing.parse_logs(candidates))


# Scans and parsing -----------------------------------------------------------


def read_topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw-topic record's value as UTF-8 text, with its position and arrival time."""
    return parsing.decode_value(_raw(spark, tables_dir), keep=("partition", "offset", "timestamp"))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records as entries of time, level, thread, location and message; misfits dropped."""
    return _entries(spark, tables_dir)


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that do not parse, untrimmed, written to a quarantine table and read back."""
    rejected = parsing.rejected_lines(_raw(spark, tables_dir), keep=POSITION)
    folder = shared_folder(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def error_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed entries whose envelope level is exactly ERROR."""
    return routing.error_entries(_entries(spark, tables_dir))


def non_error_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed entries whose envelope level is anything but exactly ERROR."""
    return routing.non_error_entries(_entries(spark, tables_dir))


def envelope_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bracketed time text of each accepted line and its UTC instant."""
    parsed = parsing.parse_logs_with_time_text(_raw(spark, tables_dir), keep=POSITION)
    return parsed.select(*POSITION, "time_text", "dateTime")


def render_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed entries with a time, written back as pattern-layout lines on a UTC clock."""
    entries = _entries(spark, tables_dir).where(F.col("dateTime").isNotNull())
    line = render_line(F.col("dateTime"), F.col("level"), F.col("thread"), F.col("location"), F.col("msg"))
    return entries.select(*POSITION, line.alias("value"))


# Splitting --------------------------------------------------------------------


def split_raw_topic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record routed to stderr, stdout or rejected, with the value that route carries."""
    return parsing.route_logs(_raw(spark, tables_dir), keep=POSITION)


def route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the raw-topic split: all records and the count on each route."""
    routed = parsing.route_logs(_raw(spark, tables_dir))
    return stats.route_totals(routed)


def hourly_route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route totals per hour of arrival time."""
    routed = parsing.route_logs(_raw(spark, tables_dir), keep=("timestamp",))
    return stats.windowed_route_totals(routed, "1 hour", "timestamp")


def route_json_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-layout records written whole to one folder per route, by their top-level level, in one pass."""
    routed = routing.route_json_logs(table(spark, tables_dir, "json_log_topic"), keep=POSITION)
    folder = shared_folder(spark, "json-routes")
    routed.write.partitionBy("route").parquet(folder)
    return spark.read.schema(routed.schema).parquet(folder).select(*POSITION, "route", "value")


def relay_errors_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every error-topic record's value, unchanged."""
    return routing.relay_errors(table(spark, tables_dir, "stderr_topic"), keep=POSITION)


# Payloads -----------------------------------------------------------------------


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-error topic records decoded into level, trackId, body and ts."""
    return _payload_topic(spark, tables_dir, "stdout_topic", keep=POSITION)


def encode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded payloads encoded back into one compact JSON object per record."""
    decoded = _payload_topic(spark, tables_dir, "stdout_topic", keep=POSITION)
    return payloads.encode_payloads(decoded, keep=POSITION)


def payload_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload's event time from its ts text, declared with a 10-second lateness bound."""
    decoded = _payload_topic(spark, tables_dir, "stdout_topic", keep=POSITION)
    timed = payloads.with_event_time(decoded, watermark=payloads.DEFAULT_LATENESS)
    return timed.select(*POSITION, "trackId", "ts", "event_time")


def undecodable_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split-topic records whose payload gives no tracking id, which no join can match, kept in a quarantine table."""
    keep = ("topic", "partition", "offset")
    parts = []
    for name in ("stdout_topic", "stderr_topic"):
        records = table(spark, tables_dir, name)
        text = record_text(F.col("value"))
        decoded = records.select(*keep, text.alias("value"), decode_payload(text).getField("trackId").alias("_id"))
        parts.append(decoded.where(F.col("_id").isNull()).select(*keep, "value"))
    return stored(parts[0].unionByName(parts[1]), "undecodable-payloads")


def build_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged messages turned into JSON payloads."""
    return payloads.build_payloads(table(spark, tables_dir, "tagged_messages"))


# Error context -----------------------------------------------------------------------


def error_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every error payload, each non-error payload on its track, duplicates kept."""
    context = _payload_topic(spark, tables_dir, "stdout_topic")
    errors = _payload_topic(spark, tables_dir, "stderr_topic")
    return correlate.error_context(errors, context)


def error_context_within(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error context logged at most six hours before its error, by payload event time."""
    context = payloads.with_event_time(_payload_topic(spark, tables_dir, "stdout_topic"))
    errors = payloads.with_event_time(_payload_topic(spark, tables_dir, "stderr_topic"))
    return correlate.error_context_within(errors, context, "6 hours", "0 seconds")


def context_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracking id with an error: error count, context count and joined rows."""
    context = _payload_topic(spark, tables_dir, "stdout_topic")
    errors = _payload_topic(spark, tables_dir, "stderr_topic")
    return correlate.context_per_track(errors, context)


def reduce_topics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error context of the split topics, as the reducer computes it."""
    return error_context(spark, tables_dir)


def reduced_topic_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every error verbatim plus every context row encoded as JSON, as the reduced topic holds them."""
    errors_verbatim = routing.relay_errors(table(spark, tables_dir, "stderr_topic"))
    encoded = payloads.encode_payloads(error_context(spark, tables_dir))
    return correlate.errors_with_context(errors_verbatim, encoded)


def reduce_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines in, error context out: split and join in one job."""
    context_entries = routing.non_error_entries(parsing.parse_logs(_raw(spark, tables_dir)))
    context = _payload_view(_decoded_entries(context_entries))
    errors = _payload_view(_decoded_entries(_raw_error_entries(spark, tables_dir)))
    return correlate.error_context(errors, context)


def error_context_within_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines in, error context out, context at most six hours before its error."""
    context_entries = routing.non_error_entries(parsing.parse_logs(_raw(spark, tables_dir)))
    context = payloads.with_event_time(_payload_view(_decoded_entries(context_entries)))
    errors = payloads.with_event_time(_payload_view(_decoded_entries(_raw_error_entries(spark, tables_dir))))
    return correlate.error_context_within(errors, context, "6 hours", "0 seconds")


def reduce_json_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error context for JSON-layout records: route, decode the embedded payload, join."""
    fields = routing.json_layout_fields(table(spark, tables_dir, "json_log_topic"))
    decoded = payloads.with_decoded(fields, F.col("message_text"), keep=("route",))
    errors = decoded.where(F.col("route") == F.lit("stderr"))
    context = decoded.where(F.col("route") == F.lit("stdout"))
    return correlate.error_context(errors, context)


# Counts ------------------------------------------------------------------------------


def windowed_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines per envelope level in one-second windows of the envelope time."""
    return stats.windowed_level_counts(_entries(spark, tables_dir, keep=()), "1 second")


def hourly_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines per envelope level in one-hour windows of the envelope time."""
    return stats.windowed_level_counts(_entries(spark, tables_dir, keep=()), "1 hour")


def level_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-second level counts ordered by window, then level."""
    return stats.level_timeline(windowed_level_counts(spark, tables_dir))


def level_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted raw lines per envelope level, as written."""
    return stats.level_counts(_entries(spark, tables_dir, keep=()))


def keyword_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw records, and those containing each level word anywhere, in one scan."""
    return stats.keyword_profile(_raw(spark, tables_dir))


def level_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines per payload level, and the error share."""
    decoded = _decoded_entries(_entries(spark, tables_dir, keep=()))
    return stats.level_mix(decoded, level="payload_level")


def level_crosscheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines counted per pair of envelope level and payload level."""
    decoded = _decoded_entries(_entries(spark, tables_dir, keep=()))
    return stats.level_crosscheck(decoded, "level", "payload_level")


def _timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = _decoded_entries(_entries(spark, tables_dir, keep=()))
    return payloads.with_event_time(decoded, ts="payload_ts")


def event_time_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines per payload level in one-hour windows of the payload event time."""
    return stats.windowed_level_counts(_timed_lines(spark, tables_dir), "1 hour", "event_time", "payload_level")


def hourly_error_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of payload event time: accepted lines, envelope errors and their share."""
    return stats.windowed_error_share(_timed_lines(spark, tables_dir), "1 hour", "event_time", "level")


# Data-quality reports ---------------------------------------------------------------


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of payload event time: accepted raw lines, those arriving over 10 s late, the largest lag.

    Sizes the watermark of the streaming jobs from the data itself.
    """
    entries = parsing.parse_logs(_raw(spark, tables_dir), keep=("timestamp",))
    decoded = _decoded_entries(entries, keep=("timestamp",))
    timed = payloads.with_event_time(decoded, ts="payload_ts")
    return stats.windowed_arrival_lag(timed, "10 seconds", "1 hour")


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-topic values delivered more than once: where the first copy sits and how many copies there are."""
    return stats.repeated_values(_raw(spark, tables_dir))


def context_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per error: how many context messages were logged up to it and after it, and how far they reach."""
    errors = payloads.with_event_time(_payload_topic(spark, tables_dir, "stderr_topic", keep=POSITION))
    context = payloads.with_event_time(_payload_topic(spark, tables_dir, "stdout_topic"))
    return correlate.context_before_after(errors, context, POSITION)


def error_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking ids with more than ten errors in an hour, and the joined rows these errors yield."""
    entries = _decoded_entries(parsing.parse_logs(table(spark, tables_dir, "retry_log_topic")))
    errors = payloads.with_event_time(_payload_view(routing.error_entries(entries)))
    return correlate.error_storms(errors, _payload_view(routing.non_error_entries(entries)))


# Whole tracks ------------------------------------------------------------------------


def track_entries(records: DataFrame, keep: tuple[str, ...] = (), envelope: tuple[str, ...] = ("level", "location")) -> DataFrame:
    """Accepted lines as ``keep``, fields of the ``envelope``, and ``trackId, body, event_time`` of the payload."""
    kept = (*keep, *envelope)
    decoded = payloads.with_decoded(parsing.parse_logs(records, keep=keep), F.col("msg"), keep=kept, prefix="payload_")
    timed = payloads.with_event_time(decoded, ts="payload_ts")
    return timed.select(*kept, F.col("payload_trackId").alias("trackId"), F.col("payload_body").alias("body"), "event_time")


def error_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The story of each failure: all messages of every track with an error, each once, in the order logged."""
    records = _raw(spark, tables_dir).withColumn("digest", F.sha2("value", 256))
    return tracks.error_timelines(track_entries(records, keep=("digest", "timestamp", *POSITION)))


def error_prone_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log statements by how much more often than others they occur on failing tracks."""
    return tracks.error_prone_locations(track_entries(_raw(spark, tables_dir)))


def sized_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record as ``day`` of arrival, ``bytes``, envelope ``level`` and payload ``trackId``, both null if it is rejected."""
    sized = _raw(spark, tables_dir).select("value", F.to_date("timestamp").alias("day"), F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"))
    lines = parsing.classify_lines(sized, keep=("day", "bytes"))
    message = F.when(F.col("_accepted"), F.col("msg"))
    level = F.when(F.col("_accepted"), F.col("level")).alias("level")
    decoded = payloads.with_decoded(lines.select("day", "bytes", level, message.alias("msg")), F.col("msg"), keep=("day", "bytes", "level"), prefix="payload_")
    return decoded.withColumnRenamed("payload_trackId", "trackId")


def reduction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: how much of the raw log volume the reduction keeps, and how many records it writes."""
    return tracks.reduction_report(sized_records(spark, tables_dir))


def _daily_lines(records: DataFrame) -> DataFrame:
    """Every record by arrival day: parsed and decoded, or, if it does not parse, as ``rejected`` text."""
    keep = ("day", *POSITION)
    fields = ("accepted", "level", "thread", "location", "rejected")
    lines = parsing.classify_lines(records.withColumn("day", F.to_date("timestamp")), keep=keep)
    accepted = F.col("_accepted")
    shaped = lines.select(
        *keep, accepted.alias("accepted"), *[F.when(accepted, F.col(c)).alias(c) for c in ("level", "thread", "location", "msg")],
        F.when(~accepted, F.col("raw")).alias("rejected"),
    )
    decoded = payloads.with_decoded(shaped, F.col("msg"), keep=(*keep, *fields), prefix="payload_")
    return payloads.with_event_time(decoded, ts="payload_ts").select(
        *keep, "event_time", "level", "thread", "location", "payload_level",
        F.col("payload_trackId").alias("trackId"), F.col("payload_body").alias("body"), "rejected", "accepted",
    )


def load_days(records: DataFrame, folder: str, days: tuple[str, ...] = ()) -> None:
    """Load records into the table of daily log lines in ``folder``: all, or only those that arrived on ``days``.

    The table has a folder per day; ``accepted`` is false for its quarantine, the rejected lines. A day that is
    loaded again replaces all that was held of it, even if nothing of it is left; other days
    stay. So each day loaded again also has a row that is neither accepted nor rejected.
    """
    lines = _daily_lines(records)
    if days:
        chosen = [dt.date.fromisoformat(day) for day in days]
        marks = records.sparkSession.createDataFrame([(day,) for day in chosen], "day date")
        lines = lines.where(F.col("day").isin(chosen)).unionByName(marks, allowMissingColumns=True)
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def daily_log_table(spark: SparkSession, tables_dir: str, reload: tuple[str, ...] = ("2026-03-04", "2026-03-05")) -> DataFrame:
    """Fill a table of parsed log lines by arrival day, load the days ``reload`` again, and read the table."""
    records = _raw(spark, tables_dir)
    folder = shared_folder(spark, "daily-logs")
    load_days(records, folder)
    load_days(records, folder, reload)
    lines = spark.read.schema(_daily_lines(records).schema).parquet(folder)
    return lines.where("accepted").select("day", *POSITION, "event_time", "level", "thread", "location", "payload_level", "trackId", "body")
