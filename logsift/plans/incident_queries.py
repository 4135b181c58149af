"""Batch jobs over raw log topics that show how tracks fail and what to do about it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.payloads import JSON_OPTIONS, decode_payload
from logsift.functions.text import ascii_lower, trim_control
from logsift.operators import incidents, parsing, paths
from logsift.plans.tables import table
from logsift.plans.topic_queries import POSITION, sized_records, track_entries
from logsift.session import stored


def _with_digest(records: DataFrame) -> DataFrame:
    """Records with a ``digest`` of their bytes, by which copies are told."""
    return records.withColumn("digest", F.sha2("value", 256))


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track's retries in bursts that end after five silent minutes, and whether it gave up or recovered."""
    return incidents.retry_bursts(track_entries(_with_digest(table(spark, tables_dir, "retry_log_topic")), keep=("digest",)))


def thread_history_before_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a thread was doing when it failed: the last five messages it logged before each error."""
    records = _with_digest(table(spark, tables_dir, "log_topic"))
    return incidents.thread_history(track_entries(records, keep=("digest", "timestamp", *POSITION), envelope=("level", "thread")))


def time_to_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long tracks run before they fail, by the source file they fail in: the time to keep their context for."""
    return incidents.time_to_failure(track_entries(table(spark, tables_dir, "log_topic")))


def failure_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequences of source files that lead to failures, and how often the same sequence ends well."""
    records = _with_digest(table(spark, tables_dir, "log_topic"))
    return paths.failure_paths(track_entries(records, keep=("digest", "timestamp", *POSITION)))


def error_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours in which a source file's error rate changed most clearly, to tie failures to releases and outages."""
    return incidents.error_rate_shifts(track_entries(_with_digest(table(spark, tables_dir, "retry_log_topic")), keep=("digest",)))


def noisiest_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty tracking ids that fill most of the log on each day and in each week."""
    return incidents.noisiest_tracks(sized_records(spark, tables_dir))


def tail_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An archive of all failing tracks and one healthy track in twenty, weighted so that totals can be estimated."""
    entries = parsing.parse_logs(table(spark, tables_dir, "log_topic"), keep=POSITION)
    tracked = entries.select(*POSITION, "level", "msg", decode_payload(F.col("msg"))["trackId"].alias("trackId"))
    return stored(incidents.tail_sample(tracked).select(*POSITION, "trackId", "failed", "weight", "level", "msg"), "tail-sample")


def _misspelt_id(message: Column) -> Column:
    """The value of the only key that is ``trackId`` but for its case; null if there are several."""
    fields = F.map_entries(F.from_json(message, "map<string,string>", JSON_OPTIONS))
    alike = F.filter(fields, lambda field: (ascii_lower(field["key"]) == "trackid") & (field["key"] != "trackId"))
    return F.when(F.size(alike) == 1, F.get(alike, F.lit(0))["value"])


def lost_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context that the reduction misses only because a tracking id was damaged by case, spaces or a misspelt key."""
    entries = parsing.parse_logs(table(spark, tables_dir, "log_topic"), keep=POSITION)
    decoded = entries.select(*POSITION, "level", "msg", F.explode(F.array(decode_payload(F.col("msg")))).alias("payload"))
    written = F.coalesce("payload.trackId", F.when(F.col("payload").isNotNull(), _misspelt_id(F.col("msg"))))
    repaired = F.nullif(ascii_lower(trim_control(written)), F.lit(""))
    return incidents.lost_context(decoded.select(*POSITION, "level", "payload.trackId", repaired.alias("repaired_id")))
