"""Jobs over generator settings: synthetic traffic, its counts and its reduction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import correlate, parsing, payloads, routing, synthetic
from logsift.plans.tables import table
from logsift.schemas import PAYLOAD_FIELDS
from logsift.session import shared_folder, stored


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "generator_runs")


def generate_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlated synthetic messages for every generator run.

    The messages are made once and written to the shared folder; beside them lie the raw log
    lines they render to, and a report of each run's level counts and error share.
    """
    messages = stored(synthetic.synthetic_logs(_runs(spark, tables_dir)), "generated-messages")
    folder = shared_folder(spark, "generated-logs")
    synthetic.render_generated(messages).write.parquet(f"{folder}/lines")
    synthetic.generated_level_mix(messages).write.parquet(f"{folder}/report")
    return messages.select("run_id", "row_id", "level", "trackId", "body", "ts")


def generated_error_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: messages made, errors made and the error share, counted from the generated rows."""
    runs = _runs(spark, tables_dir)
    mix = synthetic.generated_level_mix(synthetic.synthetic_logs(runs)).select("run_id", "total", "error")
    # A run that makes no messages still gets its row, with zero counts.
    counted = runs.select("run_id").join(mix, "run_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    error = F.coalesce(F.col("error"), F.lit(0)).cast("bigint")
    share = F.coalesce(F.try_divide(error.cast("double"), total.cast("double")), F.lit(0.0))
    return counted.select("run_id", total.alias("total"), error.alias("error"), share.alias("error_share"))


def generated_level_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: generated messages per level and the error share."""
    return synthetic.generated_level_mix(synthetic.synthetic_logs(_runs(spark, tables_dir)))


def render_generated_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated messages rendered as raw log lines."""
    return synthetic.render_generated(synthetic.synthetic_logs(_runs(spark, tables_dir)))


def reduce_generated_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate, render as raw lines, split and join: the error context of every run."""
    # Written once: both branches read the lines instead of generating them again.
    lines = stored(synthetic.render_generated(synthetic.synthetic_logs(_runs(spark, tables_dir))), "generated-lines")

    def decoded(df: DataFrame) -> DataFrame:
        entries = parsing.parse_logs(df, keep=("run_id",))
        return payloads.with_decoded(entries, F.col("msg"), keep=("run_id", "level"), prefix="p_")

    def payload_view(df: DataFrame) -> DataFrame:
        return df.select("run_id", *[F.col(f"p_{f}").alias(f) for f in PAYLOAD_FIELDS])

    errors = payload_view(routing.error_entries(decoded(parsing.error_line_candidates(lines))))
    context = payload_view(routing.non_error_entries(decoded(lines)))
    return correlate.error_context(errors, context, scope=("run_id",))


