"""Starting streaming queries against topic, folder, console and snapshot sinks.

Every query keeps its offsets (and join or aggregation state) in its own
checkpoint folder, so a restart resumes where the last run stopped: nothing
is lost and, with the folder sinks, nothing is repeated.
"""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import LongType, StructField, StructType


@dataclass(frozen=True)
class TopicSink:
    """A Kafka topic; each row's ``value`` becomes a keyless record (at-least-once).

    Without a ``topic``, each row goes to the one that its own ``topic`` column names.
    """

    brokers: str
    topic: str | None = None


@dataclass(frozen=True)
class FolderSink:
    """Files in one folder, exactly once; ``partition_by`` gives a subfolder per value."""

    path: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class ConsoleSink:
    """Print each micro-batch on the driver's console, every row of it, in the order of ``order_by``."""

    order_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class SnapshotSink:
    """Keep the table that each trigger emits under ``path/epoch=<id>``, after ``change`` if there is one.

    Each trigger's table is written to its own folder, replacing a partial
    write of the same epoch after a failure, and optionally printed, every row of it.
    Read the newest one with :func:`latest_snapshot`.
    """

    path: str
    print_table: bool = False
    order_by: tuple[str, ...] = ()
    change: Callable[[DataFrame], DataFrame] | None = None


class RunningTotals(StreamingQueryListener):
    """Adds up what the query ``name`` observes as ``metric`` over its micro-batches, and prints the totals after each.

    ``so_far`` holds the totals of earlier runs. ``finished`` is set once the query
    has ended and all its reports have been counted.
    """

    def __init__(self, name: str, metric: str, so_far: dict[str, int] | None = None):
        self.name, self.metric, self.totals = name, metric, dict(so_far or {})
        self.finished = Event()
        self._run = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        observed = event.progress.observedMetrics.get(self.metric) if event.progress.name == self.name else None
        if observed and event.progress.numInputRows:
            self.totals = {key: self.totals.get(key, 0) + n for key, n in observed.asDict().items()}
            print(self.totals, flush=True)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self.finished.set()


def _print_rows(table: DataFrame) -> None:
    print(*table.columns, sep="\t")
    for row in table.toLocalIterator():
        print(*row, sep="\t", flush=True)


def _console_writer(sink: ConsoleSink):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Ordering reads a batch twice; kept, its query runs once.
        batch.persist()
        try:
            _print_rows(batch.orderBy(*sink.order_by) if sink.order_by else batch)
        finally:
            batch.unpersist()

    return write


def _snapshot_writer(sink: SnapshotSink):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = sink.change(batch) if sink.change else batch
        table = batch.orderBy(*sink.order_by) if sink.order_by else batch
        table.write.mode("overwrite").parquet(f"{sink.path}/epoch={epoch_id}")
        if sink.print_table:
            written = batch.sparkSession.read.schema(batch.schema).parquet(f"{sink.path}/epoch={epoch_id}")
            _print_rows(written.orderBy(*sink.order_by) if sink.order_by else written)

    return write


def start(
    df: DataFrame,
    sink,
    checkpoint: str,
    name: str | None = None,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ``df`` on ``sink`` with its own ``checkpoint`` folder.

    ``trigger`` takes the keywords of ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "5 seconds"}`` or ``{"availableNow": True}``;
    by default a new micro-batch starts as soon as the last one ends.
    """
    if isinstance(sink, TopicSink):
        out = df.select(F.col("value").cast("string").alias("value"), *([] if sink.topic else ["topic"]))
        writer = out.writeStream.format("kafka").option("kafka.bootstrap.servers", sink.brokers)
        if sink.topic:
            writer = writer.option("topic", sink.topic)
    elif isinstance(sink, FolderSink):
        writer = df.writeStream.format(sink.format).option("path", sink.path)
        if sink.partition_by:
            writer = writer.partitionBy(*sink.partition_by)
    elif isinstance(sink, ConsoleSink):
        writer = df.writeStream.foreachBatch(_console_writer(sink))
    elif isinstance(sink, SnapshotSink):
        # An empty table to read back if no input ever arrives.
        empty = df.sparkSession.createDataFrame([], df.schema)
        (sink.change(empty) if sink.change else empty).write.mode("ignore").parquet(f"{sink.path}/epoch=-1")
        writer = df.writeStream.foreachBatch(_snapshot_writer(sink))
    else:
        raise TypeError(f"unknown sink: {sink!r}")
    writer = writer.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_available(
    df: DataFrame, sink, checkpoint: str, name: str | None = None, output_mode: str = "append"
) -> StreamingQuery:
    """Process everything available now in one or more micro-batches, then stop.

    Raises the query's error if it failed.
    """
    query = start(df, sink, checkpoint, name, output_mode, {"availableNow": True})
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name or query.id} failed: {error}")
    return query


def run_every(df: DataFrame, sink, checkpoint: str, every: str, output_mode: str = "append") -> None:
    """Run with a timed trigger until all that is available now has been processed, then stop."""
    query = start(df, sink, checkpoint, output_mode=output_mode, trigger={"processingTime": every})
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest table of ``schema`` that a :class:`SnapshotSink` wrote under ``path``; empty if there is none."""
    tables = spark.read.schema(StructType([*schema.fields, StructField("epoch", LongType())])).parquet(path)
    latest = tables.agg(F.max("epoch")).first()[0]
    return tables.where(F.col("epoch") == F.lit(latest)).drop("epoch")
