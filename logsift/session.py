"""Session settings the jobs rely on, and the shared folder they write into."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a logsift session should run with. UTC makes window boundaries and
# rendered times independent of the machine; adaptive execution measures
# join sides at run time (broadcasting only a side it has measured as small)
# and splits a partition that one hot tracking id has made too large. The
# method-size cap keeps generated code within what the JVM compiles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "logsift", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; the web UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Read and write times in UTC, as every job here expects.

    Also caps the size of a generated method at the JVM's own JIT limit, so
    that wide projections fall back to split, compiled code rather than one
    method that the JVM would only interpret.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate data that the driver and every executor can reach.

    This is the session's ``spark.checkpoint.dir`` (or the directory given to
    ``setCheckpointDir``); a session with neither uses its warehouse folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    return base.rstrip("/")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unique folder under :func:`shared_root`."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor repeats no earlier step."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder and read back.

    Like :func:`checkpointed`, but in columns: smaller, and later steps read
    only what they need. The folder stays until the shared folder is emptied.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
