"""The long-running streaming applications, wired to Kafka topics.

Each function starts one query and returns it; a checkpoint folder per
query keeps offsets and state, so a restart resumes where it stopped. All
topics are read from their earliest retained offset, tolerating offsets that
have aged out, unless further keywords say otherwise: they go to
:func:`logsift.sources.topics.read_topic`. Set ``max_offsets_per_trigger`` there when a
first run meets a large topic. Joins take ``salt_buckets``, the number of tasks that
share one tracking id; it must not change between restarts. Spark's Kafka connector must be on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsift.schemas import ROUTE_CONTEXT, ROUTE_ERROR, ROUTE_REJECTED
from logsift.sources.files import read_lines
from logsift.sources.topics import read_topic
from logsift.streaming import jobs
from logsift.streaming.runner import ConsoleSink, RunningTotals, TopicSink, start


def _topic(spark: SparkSession, brokers: str, topic: str, **reading) -> DataFrame:
    return read_topic(spark, brokers, topic, **reading)


def run_reducer(spark: SparkSession, brokers: str, stdout_topic: str, stderr_topic: str, reduced_topic: str, checkpoint_root: str, salt_buckets: int = jobs.SALT_BUCKETS, **reading) -> StreamingQuery:
    """Join the non-error and error topics on tracking id; write each context message as JSON."""
    joined = jobs.reduce_topics(_topic(spark, brokers, stdout_topic, **reading), _topic(spark, brokers, stderr_topic, **reading), salt_buckets)
    encoded = jobs.payloads.encode_payloads(joined)
    return start(encoded, TopicSink(brokers, reduced_topic), f"{checkpoint_root}/reducer", "reducer")


def run_relay(spark: SparkSession, brokers: str, stderr_topic: str, reduced_topic: str, checkpoint_root: str, **reading) -> StreamingQuery:
    """Copy every error record unchanged to the reduced topic."""
    relayed = jobs.routing.relay_errors(_topic(spark, brokers, stderr_topic, **reading))
    return start(relayed, TopicSink(brokers, reduced_topic), f"{checkpoint_root}/relay", "relay")


def run_reduced_topic(spark: SparkSession, brokers: str, stdout_topic: str, stderr_topic: str, reduced_topic: str, checkpoint_root: str, salt_buckets: int = jobs.SALT_BUCKETS, **reading) -> StreamingQuery:
    """Relay and reducer as one query writing to one reduced topic."""
    both = jobs.reduced_topic(_topic(spark, brokers, stdout_topic, **reading), _topic(spark, brokers, stderr_topic, **reading), salt_buckets)
    return start(both, TopicSink(brokers, reduced_topic), f"{checkpoint_root}/reduced-topic", "reduced-topic")


def run_splitter(
    spark: SparkSession, brokers: str, raw_topic: str, stderr_topic: str, stdout_topic: str, quarantine_topic: str, checkpoint_root: str, **reading
) -> StreamingQuery:
    """Read each raw record once and forward its message to the error or non-error topic, or the whole line to quarantine.

    Totals per route since the start are printed after every micro-batch.
    """
    routed = jobs.route_raw(_topic(spark, brokers, raw_topic, **reading))
    topics = {ROUTE_ERROR: stderr_topic, ROUTE_CONTEXT: stdout_topic, ROUTE_REJECTED: quarantine_topic}
    spark.streams.addListener(RunningTotals("splitter", "route_totals"))
    return start(jobs.routes_to_topics(routed, topics), TopicSink(brokers), f"{checkpoint_root}/splitter", "splitter")


def run_file_loader(spark: SparkSession, brokers: str, log_folder: str, raw_topic: str, checkpoint_root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every line of the log files in a folder, and of files that arrive there later, to the raw topic."""
    lines = read_lines(spark, log_folder, streaming=True, max_files_per_trigger=max_files_per_trigger, line_break="\n")
    return start(lines, TopicSink(brokers, raw_topic), f"{checkpoint_root}/file-loader", "file-loader")


def run_statistics(spark: SparkSession, brokers: str, raw_topic: str, checkpoint_root: str, every: str = "5 seconds", **reading) -> StreamingQuery:
    """Running counts per envelope level, the complete table printed on each trigger."""
    counts = jobs.level_statistics(_topic(spark, brokers, raw_topic, **reading))
    return start(counts, ConsoleSink(("level",)), f"{checkpoint_root}/statistics", "statistics", "complete", {"processingTime": every})


def run_reduce_raw(spark: SparkSession, brokers: str, raw_topic: str, reduced_topic: str, checkpoint_root: str, salt_buckets: int = jobs.SALT_BUCKETS, **reading) -> StreamingQuery:
    """Raw lines straight to error context in one query, without the split topics."""
    reduced = jobs.payloads.encode_payloads(jobs.reduce_raw(_topic(spark, brokers, raw_topic, **reading), salt_buckets))
    return start(reduced, TopicSink(brokers, reduced_topic), f"{checkpoint_root}/reduce-raw", "reduce-raw")
