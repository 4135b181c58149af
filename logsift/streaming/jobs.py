"""The streaming jobs, as functions of streaming DataFrames.

Each function builds the query's DataFrame from its input streams; pick the
sink and trigger with :func:`logsift.streaming.runner.start`. The same
operators serve batch tables, so a job's batch run is the result its stream must reach.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.payloads import encode_payload
from logsift.operators import correlate, parsing, payloads, routing, stats
from logsift.schemas import PAYLOAD_FIELDS
from logsift.sources.topics import line_records

POSITION = ("partition", "offset")


def decoded_topic(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload records decoded with the fixed schema."""
    return payloads.decode_payloads(records, keep=keep)


# Buckets per tracking id in streaming joins, so that one hot id's context is
# held by several state stores and tasks rather than one.
SALT_BUCKETS = 16


def reduce_topics(context_records: DataFrame, error_records: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join the non-error and error payload streams on tracking id; unbounded join state.

    Without a watermark the join never drops a row as late: a context message
    may arrive before or after its error, in the same or a later micro-batch.
    """
    return correlate.error_context(
        decoded_topic(error_records), decoded_topic(context_records), salt_buckets=salt_buckets
    )


def reduced_topic(context_records: DataFrame, error_records: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """One stream of what the reduced topic holds: errors verbatim plus encoded context."""
    relayed = routing.relay_errors(error_records)
    encoded = payloads.encode_payloads(reduce_topics(context_records, error_records, salt_buckets))
    return correlate.errors_with_context(relayed, encoded)


def _decoded_entries(entries: DataFrame) -> DataFrame:
    return payloads.with_decoded(entries, F.col("msg"), keep=("level",), prefix="p_")


def _payload_view(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"p_{f}").alias(f) for f in PAYLOAD_FIELDS])


def reduce_raw(raw_records: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Raw lines to error context in one query: parse, split, decode and join, no intermediate topics."""
    entries = _decoded_entries(parsing.parse_logs(raw_records))
    errors = _payload_view(routing.error_entries(entries))
    context = _payload_view(routing.non_error_entries(entries))
    return correlate.error_context(errors, context, salt_buckets=salt_buckets)


def reduce_once(raw_records: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Every error, and every other message on a track with an error, once: ``level, trackId, value``.

    Copies of a record are told by a digest of its bytes, however far apart they arrive, and a track's further
    errors do not repeat its context. ``value`` is an error's message as written, or the
    context's payload encoded. The state keeps a digest per message and the context that waits for an error.
    """

    def entries(records: DataFrame) -> DataFrame:
        parsed = parsing.parse_logs(records.withColumn("digest", F.sha2("value", 256)), keep=("digest",))
        return payloads.with_decoded(parsed, F.col("msg"), keep=("digest", "level", "msg"), prefix="p_")

    errors = routing.error_entries(entries(parsing.error_line_candidates(raw_records))).select("digest", "level", F.col("p_trackId").alias("trackId"), F.col("msg").alias("value"))
    encoded = encode_payload(*[F.col(f"p_{field}") for field in PAYLOAD_FIELDS])
    context = routing.non_error_entries(entries(raw_records)).select("digest", "level", F.col("p_trackId").alias("trackId"), encoded.alias("value"))
    context = context.where("trackId is not null").dropDuplicates(["digest"]).withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(salt_buckets)).cast("int"))
    failed = errors.where("trackId is not null").select(F.col("trackId").alias("_track")).dropDuplicates(["_track"])
    failed = failed.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    matched = context.join(failed, (F.col("trackId") == F.col("_track")) & (F.col("bucket") == F.col("_bucket")))
    columns = ["level", "trackId", "value"]
    return errors.dropDuplicates(["digest"]).select(columns).unionByName(matched.select(columns))


def split_errors(raw_records: DataFrame) -> DataFrame:
    """Messages of accepted lines whose envelope level is exactly ERROR: ``partition, offset, value``."""
    entries = parsing.parse_logs(raw_records, keep=POSITION)
    return routing.strip_envelope(routing.error_entries(entries), keep=POSITION)


def split_non_errors(raw_records: DataFrame) -> DataFrame:
    """Messages of accepted lines with any other envelope level: ``partition, offset, value``."""
    entries = parsing.parse_logs(raw_records, keep=POSITION)
    return routing.strip_envelope(routing.non_error_entries(entries), keep=POSITION)


def route_raw(raw_records: DataFrame) -> DataFrame:
    """Every raw record with its route, with totals per route as observed metrics.

    The totals of a micro-batch (``total, stderr, stdout, rejected``) appear in its
    progress report under ``observedMetrics["route_totals"]``; see
    :class:`logsift.streaming.runner.RunningTotals`.
    """
    routed = parsing.route_logs(raw_records, keep=POSITION)
    return routed.observe("route_totals", *stats.route_count_columns("route"))


def routes_to_topics(routed: DataFrame, topics: dict[str, str]) -> DataFrame:
    """Routed records as ``value`` and the ``topic`` that ``topics`` names for their route."""
    names = F.create_map(*[F.lit(text) for pair in topics.items() for text in pair])
    return routed.select("value", names[F.col("route")].alias("topic"))


def level_statistics(raw_records: DataFrame) -> DataFrame:
    """Running count of accepted lines per envelope level; run in complete mode."""
    return stats.level_counts(parsing.parse_logs(raw_records))


def windowed_level_timeline(raw_records: DataFrame, duration: str = "1 second") -> DataFrame:
    """Counts per envelope level and window of the envelope time, ordered; complete mode."""
    return stats.level_timeline(stats.windowed_level_counts(parsing.parse_logs(raw_records), duration))


def windowed_event_counts(raw_records: DataFrame, duration: str = "1 hour", watermark: str = "10 seconds") -> DataFrame:
    """Counts per payload level and event-time window, emitted once the watermark closes a window."""
    entries = _decoded_entries(parsing.parse_logs(raw_records))
    timed = payloads.with_event_time(entries, ts="p_ts", watermark=watermark)
    return stats.windowed_level_counts(timed, duration, "event_time", "p_level")


def error_context_within(
    context_records: DataFrame,
    error_records: DataFrame,
    before: str = "6 hours",
    after: str = "0 seconds",
    watermark: str = "10 seconds",
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Error context with bounded state: both inputs watermarked, pairs within the time range.

    State older than the watermark minus the range is evicted on both sides,
    and rows later than the watermark are dropped.
    """
    context = payloads.with_event_time(decoded_topic(context_records), watermark=watermark)
    errors = payloads.with_event_time(decoded_topic(error_records), watermark=watermark)
    return correlate.error_context_within(errors, context, before, after, salt_buckets=salt_buckets)


def log_folder_records(numbered_lines: DataFrame, topic: str = "logs") -> DataFrame:
    """Lines of newly arrived log files as keyless raw-topic records, path and line number as headers."""
    return line_records(numbered_lines, topic=topic)
