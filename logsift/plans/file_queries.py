"""Batch jobs over rolled log files (``log_files``: path, line_no, value)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import correlate, parsing, payloads, routing, stats, stitching
from logsift.plans.tables import table
from logsift.schemas import PAYLOAD_FIELDS
from logsift.session import shared_folder
from logsift.sources import files, topics

LINE_ID = ("path", "line_no")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_files")


def load_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every line of the log files, unchanged, as a keyless record of the raw topic.

    The topic is a folder of records in the Kafka row shape; the source
    line's path and number ride along as record headers. The loaded records
    are read back as ``path, line_no, value``.
    """
    folder = shared_folder(spark, "raw-topic")
    records = topics.line_records(_lines(spark, tables_dir), topic="logs")
    records.write.mode("errorifexists").parquet(folder)
    return topics.line_record_source(spark.read.parquet(folder))


def inspect_log_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: its line count and the lines that mention each level word anywhere."""
    return stats.keyword_profile(_lines(spark, tables_dir), group_by=("path",))


def level_counts_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines of the log files per envelope level, as written."""
    return stats.level_counts(parsing.parse_logs(_lines(spark, tables_dir)))


def error_context_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error context straight from the log files: parse, split, decode, join."""
    def decoded(lines: DataFrame) -> DataFrame:
        entries = parsing.parse_logs(lines)
        return payloads.with_decoded(entries, F.col("msg"), keep=("level",), prefix="p_")

    def payload_view(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f"p_{f}").alias(f) for f in PAYLOAD_FIELDS])

    lines = _lines(spark, tables_dir)
    errors = payload_view(routing.error_entries(decoded(parsing.error_line_candidates(lines))))
    context = payload_view(routing.non_error_entries(decoded(lines)))
    return correlate.error_context(errors, context)


def route_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines split into error, non-error and rejected routes, written to one folder by route."""
    routed = parsing.route_logs(_lines(spark, tables_dir), keep=LINE_ID)
    folder = shared_folder(spark, "routed-files")
    routed.write.mode("errorifexists").partitionBy("route").parquet(folder)
    return spark.read.schema(routed.schema).parquet(folder).select(*LINE_ID, "route", "value")


def write_log_lines(spark: SparkSession, tables_dir: str, records_per_file: int = 1_000_000) -> DataFrame:
    """Archive raw records as gzip text files of at most ``records_per_file`` records each; read them back."""
    raw = parsing.decode_value(table(spark, tables_dir, "log_topic"))
    lines = raw.where(F.col("value").isNotNull()).select(files.strip_final_break("value").alias("value"))
    folder = shared_folder(spark, "archive")
    files.write_lines(lines, folder, compression="gzip", max_records_per_file=records_per_file, mode="errorifexists")
    return files.read_lines(spark, folder)


def stitch_stack_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the log files with the stack trace lines that follow them."""
    return stitching.stitch_entries(_lines(spark, tables_dir))
