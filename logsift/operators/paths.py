"""Sequences of source files that failing tracks have in common before their first error.

The sequences grow by one file at a time. Only those that enough failing tracks hold grow
further, and tracks that go on in the same way are counted together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.incidents import is_error, source_file
from logsift.operators.tracks import UNTIMED_SLICE, first_deliveries
from logsift.session import stored

_RESULT = "files string, failing long, healthy long, error_share double"


def needed_steps(path: Column, longest: int) -> Column:
    """An array of files without those that no sequence of up to ``longest`` files needs to be found in it.

    A file's depth is the length of the shortest sequence whose first occurrence ends there: one more than
    the least depth since the same file was last met. What is left of a path depends on ``longest`` and on how many
    different files it has, not on its length; and parts of a path can be shortened before they are joined.
    """

    def step(state: Column, file: Column) -> Column:
        depth = F.coalesce(state["least"][file], F.lit(0)) + 1
        others = F.transform_values(F.map_filter(state["least"], lambda other, _: other != file), lambda _, least: F.least(least, depth))
        kept = F.when(depth <= longest, F.concat(state["kept"], F.array(file))).otherwise(state["kept"])
        return F.struct(kept.alias("kept"), F.map_concat(others, F.create_map(file, depth)).alias("least"))

    start = F.struct(F.array().cast("array<string>").alias("kept"), F.create_map().cast("map<string,int>").alias("least"))
    return F.aggregate(path, start, step)["kept"]


def _joined(parts: DataFrame, longest: int, *keys: str) -> DataFrame:
    """Join the parts of paths under equal ``keys`` in their order."""
    in_order = F.sort_array(F.collect_list(F.struct("at", "path")))
    found = parts.groupBy(*keys).agg(F.min("at").alias("at"), in_order.alias("parts"))
    return found.select(*keys, "at", needed_steps(F.flatten("parts.path"), longest).alias("path"))


def _frequent_sequences(paths: DataFrame, least_tracks: int) -> list[DataFrame]:
    """Tables of ``files, failing, healthy``, one for each length from 1, of the sequences in ``least_tracks`` failing tracks."""
    found, rest = [], paths.select(F.array().cast("array<string>").alias("files"), F.col("path").alias("rest"), "failing", "healthy")
    sums = [F.sum(c).alias(c) for c in ("failing", "healthy")]
    while True:
        longer = rest.withColumn("file", F.explode(F.array_distinct("rest")))
        after = F.expr("slice(rest, cast(array_position(rest, file) as int) + 1, size(rest))")
        longer = longer.select(F.concat("files", F.array("file")).alias("files"), after.alias("rest"), "failing", "healthy")
        longer = stored(longer.groupBy("files", "rest").agg(*sums), "longer-sequences")
        # Written first, so that the join can spread the tracks of a common sequence over tasks.
        frequent = stored(longer.groupBy("files").agg(*sums).where(F.col("failing") >= least_tracks), "frequent-sequences")
        if frequent.isEmpty():
            return found
        found.append(frequent)
        rest = longer.where(F.size("rest") > 0).join(frequent.select("files"), "files", "left_semi")


def failure_paths(entries: DataFrame, least_tracks: int = 3, least_share: float = 0.01) -> DataFrame:
    """Sequences of two or more source files that failing tracks share, and how often the same sequence ends well.

    A track's path is the files of its messages before its first error, or of all if it has none. It holds a
    sequence if the files occur in that order, with or without others between; a file may recur.
    Returns ``files`` (joined by `` > ``), ``failing`` and ``healthy``, the tracks that hold it, and
    ``error_share``, for each sequence in at least ``least_tracks`` and ``least_share`` of the failing tracks.

    ``entries`` has the columns that :func:`~logsift.operators.tracks.error_timelines` takes. Copies count once, messages without an event time
    come last, and entries without a tracking id are on no track. A busy track is put together from
    minutes and days, each shortened to the steps that matter, so it is never gathered whole.
    """
    at = F.struct(F.col("event_time").isNull().alias("untimed"), "event_time", "partition", "offset")
    messages = first_deliveries(entries.where("trackId is not null")).select("trackId", "partition", "offset", "event_time", at.alias("at"), is_error().alias("error"), source_file().alias("file"))
    messages = stored(messages, "track-messages")
    failures = stored(messages.where("error").groupBy("trackId").agg(F.min("at").alias("failure")), "first-errors")
    before = messages.join(failures, "trackId", "left").where("failure is null or at < failure").withColumn("failed", F.col("failure").isNotNull())

    least = max(least_tracks, -int(-failures.count() * least_share // 1))
    sizes = stored(before.where("failed").groupBy("trackId").agg(F.count("*").alias("steps")), "path-lengths")
    tracks = sizes.count()
    if tracks < least:
        return entries.sparkSession.createDataFrame([], _RESULT)
    # No sequence in so many tracks is longer than the path that is as many places from the longest.
    longest = -int(-sizes.select(F.percentile("steps", F.lit((tracks - least) / max(1, tracks - 1)))).first()[0] // 1)

    untimed = F.col("event_time").isNull()
    parts = before.select(
        "trackId",
        "failed",
        "at",
        F.array("file").alias("path"),
        F.to_date("event_time").alias("day"),
        F.date_trunc("minute", "event_time").alias("minute"),
        F.when(untimed, F.struct("partition", F.floor(F.col("offset") / UNTIMED_SLICE))).alias("run"),
    )
    parts = _joined(parts, longest, "trackId", "failed", "day", "minute", "run")
    paths = _joined(_joined(parts, longest, "trackId", "failed", "day"), longest, "trackId", "failed").where(F.size("path") > 1)
    alike = paths.groupBy("path").agg(F.count_if("failed").alias("failing"), F.count_if(~F.col("failed")).alias("healthy"))

    result = entries.sparkSession.createDataFrame([], _RESULT)
    for sequences in _frequent_sequences(alike, least)[1:]:
        share = F.col("failing") / (F.col("failing") + F.col("healthy"))
        result = result.union(sequences.select(F.array_join("files", " > "), "failing", "healthy", share))
    return result
