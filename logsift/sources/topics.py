"""Message-queue topics, read from Kafka or from Parquet dumps of the same shape.

A topic record has Spark's Kafka row shape (``key, value, topic, partition,
offset, timestamp, timestampType``). Jobs only read ``value`` plus the
record's position, so column pruning keeps the scan narrow.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.schemas import TOPIC_RECORD_SCHEMA


def read_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Scan a Kafka topic, as a stream by default.

    ``fail_on_data_loss=False`` tolerates offsets that have aged out of the
    topic. ``max_offsets_per_trigger`` bounds a micro-batch and
    ``min_partitions`` spreads a topic with few partitions over more tasks.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger is not None and streaming:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions is not None:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def write_topic(df: DataFrame, brokers: str, topic: str) -> None:
    """Append the ``value`` column of a batch table to a Kafka topic, as keyless records.

    Streams write through :class:`logsift.streaming.runner.TopicSink`.
    """
    values = df.select(F.col("value").cast("string").alias("value"))
    values.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A topic dumped to Parquet in the Kafka row shape, as a batch table."""
    return spark.read.parquet(path)


def stream_topic_dump(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet topic dumps in ``folder``, which may be a pattern, as a stream, each new file read once.

    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def line_records(lines: DataFrame, topic: str, path: str = "path", line_no: str = "line_no") -> DataFrame:
    """Log lines as keyless topic records, the source path and line number as headers.

    The result has the columns a Kafka sink takes (``key, value, topic,
    headers``); ``value`` is the line text unchanged.
    """
    headers = F.array(
        F.struct(F.lit("path").alias("key"), F.col(path).cast("binary").alias("value")),
        F.struct(F.lit("line_no").alias("key"), F.col(line_no).cast("string").cast("binary").alias("value")),
    )
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        headers.alias("headers"),
    )


def line_record_source(records: DataFrame) -> DataFrame:
    """Read back ``path, line_no, value`` from records made by :func:`line_records`."""
    header = F.map_from_entries(F.col("headers"))
    return records.select(
        F.element_at(header, F.lit("path")).cast("string").alias("path"),
        F.element_at(header, F.lit("line_no")).cast("string").cast("bigint").alias("line_no"),
        F.col("value").cast("string").alias("value"),
    )
