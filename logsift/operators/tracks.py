"""Reports on whole tracks: the messages that share a tracking id, errors included.

The inputs are decoded log entries: the envelope ``level`` and ``location`` beside
the payload's ``trackId``. One id may carry a large share of all traffic, so
rows are counted per id before ids are compared, and a long track is numbered in
slices of time rather than sorted as a whole.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.schemas import ERROR_LEVEL
from logsift.session import stored

# Messages without a time are ordered by offset; a slice of a track holds those of so many offsets.
UNTIMED_SLICE = 1_000_000


def _is_error() -> Column:
    return F.col("level") == F.lit(ERROR_LEVEL)


def first_deliveries(entries: DataFrame, digest: str = "digest") -> DataFrame:
    """One row per ``digest``: the copy that arrived first, ties going to the lowest partition, then offset."""
    position = ["timestamp", "partition", "offset"]
    others = [c for c in entries.columns if c not in (digest, *position)]
    return entries.groupBy(digest).agg(F.min(F.struct(*position, *others)).alias("_first")).select(digest, "_first.*")


def numbered(messages: DataFrame, key: str) -> DataFrame:
    """``messages`` with their ``position`` from 1 under ``key``: by ``event_time``, nulls last, then partition and offset.

    A key's messages are numbered within slices of time, and slices by their sizes, so
    that one busy key is shared by many tasks.
    """
    untimed = F.col("event_time").isNull()
    slices = ("_minute", "_part", "_run")
    sliced = messages.withColumns({
        "_minute": F.date_trunc("minute", "event_time"),
        "_part": F.when(untimed, F.col("partition")),
        "_run": F.when(untimed, F.floor(F.col("offset") / UNTIMED_SLICE)),
    })
    slice_order = [F.col("_minute").asc_nulls_last(), "_part", "_run"]
    earlier = Window.partitionBy(key).orderBy(*slice_order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(key, *slices).agg(F.count("*").alias("_size"))
    starts = sizes.select(F.col(key).alias("_key"), *[F.col(c).alias(f"{c}_of") for c in slices], F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, *slices).orderBy("event_time", "partition", "offset")
    same_slice = [F.col(key) == F.col("_key"), *[F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in slices]]
    placed = sliced.withColumn("_place", F.row_number().over(within)).join(starts, same_slice)
    return placed.select(*messages.columns, (F.col("_before") + F.col("_place")).alias("position"))


def error_timelines(entries: DataFrame) -> DataFrame:
    """Every message of each track that had an error, once, numbered from 1 in the order they were logged.

    ``entries`` has ``digest`` (of the record's bytes, to find copies), ``timestamp``,
    ``partition``, ``offset``, ``level``, ``location``, ``trackId``, ``body`` and
    ``event_time``. Messages without an event time come last; ties go by partition
    and offset. Entries without a tracking id belong to no track.
    """
    # Written first, so that the join can spread the messages of one long track over tasks.
    failed = stored(entries.where(_is_error() & F.col("trackId").isNotNull()).select("trackId").distinct(), "failed-tracks")
    messages = first_deliveries(entries.join(failed, "trackId", "left_semi"))
    return numbered(messages, "trackId").select("trackId", "position", "partition", "offset", "event_time", "level", "location", "body")


def error_prone_locations(entries: DataFrame) -> DataFrame:
    """Per location of a non-error message: its tracks, how many of them failed, and the lift over all tracks.

    A track needs a tracking id and at least one non-error message, and counts once
    per location. ``lift`` is the location's share of failed tracks by that of all
    tracks; null if no track failed.
    """
    seen = entries.where(F.col("trackId").isNotNull()).groupBy("trackId", "location").agg(
        F.bool_or(~_is_error()).alias("_context"), F.bool_or(_is_error()).alias("_error")
    )
    track = Window.partitionBy("trackId")
    first = F.row_number().over(track.orderBy("location")) == 1
    marked = seen.withColumn("_failed", F.bool_or("_error").over(track)).where("_context").withColumn("_first", first)
    counts = marked.groupBy("location").agg(
        F.count("*").alias("tracks"),
        F.count_if("_failed").alias("error_tracks"),
        F.count_if("_first").alias("_new"),
        F.count_if(F.col("_first") & F.col("_failed")).alias("_new_failed"),
    )
    usual = counts.select(F.try_divide(F.sum("_new_failed"), F.sum("_new"))).scalar()
    share = F.col("error_tracks") / F.col("tracks")
    return counts.select("location", "tracks", "error_tracks", share.alias("error_share"), F.try_divide(share, usual).alias("lift"))


def reduction_report(records: DataFrame) -> DataFrame:
    """Per arrival day: records and bytes, those the reduction keeps, and the records it writes for them.

    ``records`` has ``day``, ``bytes``, ``level`` (null for a rejected line) and
    ``trackId``. Errors are kept, and so is every other message on a track with an error
    on any day, which is written once for each of these errors.
    """
    is_error, is_context = F.coalesce(_is_error(), F.lit(False)), F.coalesce(~_is_error(), F.lit(False))
    per_track = records.groupBy("day", "trackId").agg(
        F.count("*").alias("_total"),
        F.sum("bytes").alias("_bytes"),
        F.count_if(is_error).alias("_errors"),
        F.sum(F.when(is_error, F.col("bytes")).otherwise(0)).alias("_error_bytes"),
        F.count_if(is_context).alias("_context"),
        F.sum(F.when(is_context, F.col("bytes")).otherwise(0)).alias("_context_bytes"),
    )
    # Rows without a tracking id are on no track: at most one row per day here.
    on_track = F.when(F.col("trackId").isNotNull(), F.sum("_errors").over(Window.partitionBy("trackId"))).otherwise(0)
    joined = per_track.withColumn("_matches", on_track)
    matched = F.col("_matches") > 0
    daily = joined.groupBy("day").agg(
        F.sum("_total").alias("total"),
        F.sum("_bytes").alias("total_bytes"),
        F.sum(F.col("_errors") + F.when(matched, F.col("_context")).otherwise(0)).alias("kept"),
        F.sum(F.col("_error_bytes") + F.when(matched, F.col("_context_bytes")).otherwise(0)).alias("kept_bytes"),
        F.sum(F.col("_errors") + F.col("_context") * F.col("_matches")).alias("written"),
    )
    return daily.withColumn("kept_share", F.col("kept") / F.col("total"))
