"""Loading the input tables of a folder."""

from pyspark.sql import DataFrame, SparkSession

from logsift.session import use_utc


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``, with the session on UTC.

    Files that retention removes while a job reads a topic dump are passed over;
    a missing file of any other table is an error.
    """
    use_utc(spark)
    return spark.read.option("ignoreMissingFiles", name.endswith("_topic")).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
