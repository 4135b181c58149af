"""Multi-line log entries put back together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.lines import envelope_time
from logsift.operators.parsing import classify_lines

# A file is worked through in slices of so many line numbers, so that no task needs a whole file.
SLICE_LINES = 100_000


def stitch_entries(lines: DataFrame, slice_lines: int = SLICE_LINES) -> DataFrame:
    """One row per log entry: the line that begins it and, as ``trace``, the lines that continue it.

    ``lines`` has ``path, line_no, value``. A line that fits the line pattern begins
    an entry; any other, blank ones too, continues the entry before it in its file.
    Lines before the first entry of a file form one of their own, without parsed
    fields. ``trace`` is null for an entry of one parsed line.
    """
    parsed = classify_lines(lines, keep=("path", "line_no")).withColumn("_slice", F.floor(F.col("line_no") / slice_lines))
    begins = F.when(F.col("_accepted"), F.col("line_no"))
    earlier = Window.partitionBy("path").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    open_entries = parsed.groupBy("path", "_slice").agg(F.max(begins).alias("_last")).select(
        "path", "_slice", F.max("_last").over(earlier).alias("_open")
    )
    so_far = Window.partitionBy("path", "_slice").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = parsed.withColumn("_start", F.max(begins).over(so_far)).join(open_entries, ["path", "_slice"])

    head = F.struct(F.col("time_text"), F.col("level"), F.col("location"), F.col("msg"))
    rest = F.when(~F.col("_accepted"), F.struct("line_no", "raw"))
    entries = placed.groupBy("path", F.coalesce("_start", "_open").alias("_entry")).agg(
        F.min("line_no").alias("line_no"),
        F.count("*").alias("lines"),
        F.max(F.when(F.col("_accepted"), head)).alias("_head"),
        F.sort_array(F.collect_list(rest)).alias("_rest"),
    )
    trace = F.when(F.size("_rest") > 0, F.array_join(F.col("_rest.raw"), "\n"))
    return entries.select(
        "path", "line_no", "lines", envelope_time(F.col("_head.time_text")).alias("dateTime"),
        "_head.level", "_head.location", "_head.msg", trace.alias("trace"),
    )
