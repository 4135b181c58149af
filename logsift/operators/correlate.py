"""Error context: non-error messages that share a tracking id with an error.

The join is an inner equi-join on the exact ``trackId`` text. A track with
*m* errors and *n* other messages gives *m x n* rows; time and arrival order
play no part; a null id matches nothing while an empty string is a key.

No join hint is given. With adaptive execution on, Spark measures both sides
at run time: a small error side is broadcast, and a hot tracking id on the
context side is split across tasks by the skew-join rule, so one id holding a
large share of the traffic does not land in a single task.

Streaming joins have no adaptive execution, and their state is kept per key:
there ``salt_buckets`` spreads each key over that many buckets. A context row
goes to one bucket chosen by a hash of its fields, and each error row is
copied into every bucket, so every pair still meets exactly once while a
hot id's context is shared among ``salt_buckets`` tasks and state stores.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.schemas import PAYLOAD_FIELDS


def error_context(
    errors: DataFrame,
    context: DataFrame,
    key: str = "trackId",
    scope: tuple[str, ...] = (),
    salt_buckets: int = 1,
) -> DataFrame:
    """Each context payload once per error payload on its track: ``level, trackId, body, ts``.

    ``errors`` and ``context`` are decoded payload tables. Only the key of the
    error side is read, so the other error fields are never decoded. ``scope``
    names further columns that must match too (e.g. a run id) and are kept
    in front of the output. ``salt_buckets`` above 1 spreads each key over
    that many buckets (see the module notes).
    """
    error_keys = errors.select(
        *[F.col(c).alias(f"_error_{c}") for c in scope], F.col(key).alias("_error_key")
    ).where(F.col("_error_key").isNotNull())
    context_rows = context.where(F.col(key).isNotNull())
    condition = F.col(key) == F.col("_error_key")
    for c in scope:
        condition = condition & (F.col(c) == F.col(f"_error_{c}"))
    if salt_buckets > 1:
        buckets = F.lit(salt_buckets)
        context_rows = context_rows.withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in (*scope, *PAYLOAD_FIELDS)]), buckets).cast("int")
        )
        error_keys = error_keys.withColumn("_error_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        condition = condition & (F.col("_salt") == F.col("_error_salt"))
    matched = context_rows.join(error_keys, condition, "inner")
    return matched.select(*scope, *PAYLOAD_FIELDS)


def error_context_within(
    errors: DataFrame,
    context: DataFrame,
    before: str = "6 hours",
    after: str = "0 seconds",
    key: str = "trackId",
    time_col: str = "event_time",
    salt_buckets: int = 1,
) -> DataFrame:
    """Error context limited to messages logged within a window around their error.

    A pair counts when ``error_time - before <= context_time <= error_time +
    after``, both bounds inclusive; a null event time on either side drops the
    pair. The time range lets a streaming join evict state once both inputs
    carry watermarks. Output: ``level, trackId, body, ts, context_time,
    error_time``.
    """
    error_side = errors.select(
        F.col(key).alias("_error_key"), F.col(time_col).alias("error_time")
    ).where(F.col("_error_key").isNotNull() & F.col("error_time").isNotNull())
    context_side = context.select(*PAYLOAD_FIELDS, F.col(time_col).alias("context_time")).where(
        F.col(key).isNotNull() & F.col("context_time").isNotNull()
    )
    condition = (
        (F.col(key) == F.col("_error_key"))
        & (F.col("context_time") >= F.col("error_time") - F.expr(f"INTERVAL {before}"))
        & (F.col("context_time") <= F.col("error_time") + F.expr(f"INTERVAL {after}"))
    )
    if salt_buckets > 1:
        buckets = F.lit(salt_buckets)
        context_side = context_side.withColumn(
            "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in PAYLOAD_FIELDS]), buckets).cast("int")
        )
        error_side = error_side.withColumn("_error_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        condition = condition & (F.col("_salt") == F.col("_error_salt"))
    matched = context_side.join(error_side, condition, "inner")
    return matched.select(*PAYLOAD_FIELDS, "context_time", "error_time")


def errors_with_context(error_values: DataFrame, context_values: DataFrame) -> DataFrame:
    """What the reduced topic holds: each error verbatim plus its encoded context.

    Both inputs have one ``value`` text column; duplicates stay.
    """
    return error_values.select("value").unionByName(context_values.select("value"))


def context_per_track(errors: DataFrame, context: DataFrame, key: str = "trackId") -> DataFrame:
    """Per tracking id with an error: ``errors``, ``context`` and ``pairs = errors x context``.

    Both sides are counted per key before they meet, so the join moves one
    row per key and a hot id costs no more than any other.
    """
    error_counts = (
        errors.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("errors"))
    )
    context_counts = (
        context.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("context"))
    )
    joined = error_counts.join(context_counts, key, "left")
    context_n = F.coalesce(F.col("context"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col(key).alias("trackId"),
        F.col("errors").cast("bigint").alias("errors"),
        context_n.alias("context"),
        (F.col("errors") * context_n).cast("bigint").alias("pairs"),
    )


def context_before_after(errors: DataFrame, context: DataFrame, error_id: tuple[str, ...], track: str = "trackId", time: str = "event_time") -> DataFrame:
    """Per error, its context counted by time: ``before`` (up to it), ``after`` and ``untimed``, and the span counted.

    An error without context, or without a tracking id, has counts of zero.
    """
    minute = F.date_trunc("minute", "_time")
    both = context.select(F.col(track).alias("_track"), F.col(time).alias("_time"), F.lit(False).alias("_own"), *[F.lit(None).alias(c) for c in error_id])
    both = both.unionByName(errors.select(F.col(track).alias("_track"), F.col(time).alias("_time"), F.lit(True).alias("_own"), *error_id)).withColumn("_minute", minute)
    other = F.when(~F.col("_own"), F.col("_time"))
    counted = {"_n": F.count(other), "_first": F.min(other), "_last": F.max(other)}
    # What each minute of a track holds, and all minutes before it: a long track is shared by many tasks.
    sizes = both.where(~F.col("_own") & F.col("_track").isNotNull()).groupBy("_track", "_minute").agg(*[c.alias(name) for name, c in counted.items()], F.count("*").alias("_all"))
    totals = sizes.groupBy("_track").agg(F.sum("_n").alias("_timed"), F.sum("_all").alias("_all"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    marks = both.where(F.col("_own") & F.col("_track").isNotNull()).select("_track", "_minute").distinct()
    minutes = sizes.select("_track", "_minute", "_n").unionByName(marks.withColumn("_n", F.lit(0)))
    minutes = minutes.where("_minute is not null").groupBy("_track", "_minute").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("_track").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = minutes.select("_track", "_minute", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    up_to = Window.partitionBy("_track", "_minute").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumn("_within", F.count(other).over(up_to)).where("_own")
    found = placed.join(starts, ["_track", "_minute"], "left").join(totals, "_track", "left")
    timed = F.col("_time").isNotNull()
    before = F.when(timed, F.coalesce(F.col("_earlier") + F.col("_within"), F.lit(0))).otherwise(0)
    numbers = {"before": before, "after": F.when(timed, F.col("_timed")).otherwise(0) - before, "untimed": F.col("_all") - F.when(timed, F.col("_timed")).otherwise(0)}
    return found.select(
        *error_id, F.col("_track").alias(track), F.col("_time").alias("error_time"),
        *[F.when(F.col("_all").isNull(), 0).otherwise(n).cast("bigint").alias(name) for name, n in numbers.items()],
        F.when(timed, F.col("_first")).alias("first_context"), F.when(timed, F.col("_last")).alias("last_context"),
    )


def error_storms(errors: DataFrame, context: DataFrame, more_than: int = 10, track: str = "trackId", time: str = "event_time") -> DataFrame:
    """Tracks with more than ``more_than`` errors in one hour: ``errors``, ``context`` of any time, and their ``pairs``."""
    hourly = errors.where(F.col(track).isNotNull() & F.col(time).isNotNull()).groupBy(F.date_trunc("hour", time).alias("window_start"), track)
    storms = hourly.agg(F.count("*").alias("errors")).where(F.col("errors") > more_than)
    sizes = context.groupBy(F.col(track).alias("_track")).agg(F.count("*").alias("_context"))
    found = storms.join(sizes, F.col(track) == F.col("_track"), "left").withColumn("context", F.coalesce("_context", F.lit(0)))
    return found.select("window_start", track, "errors", "context", (F.col("errors") * F.col("context")).alias("pairs"))
