"""Reports on how tracks fail: retry bursts, what came before an error, how long it took, and which tracks to keep.

The inputs are log entries with the envelope ``level`` and ``location`` beside the payload's
``trackId`` and ``event_time``. Busy tracking ids and threads are counted in slices of time,
so none of them is gathered in one task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.tracks import first_deliveries, numbered
from logsift.schemas import ERROR_LEVEL
from logsift.session import stored


def is_error() -> Column:
    """Whether the envelope level is exactly ``ERROR``."""
    return F.col("level") == F.lit(ERROR_LEVEL)


def source_file(location: str = "location") -> Column:
    """A location without its last colon and what follows: ``Cart.java:31`` is in ``Cart.java``."""
    return F.regexp_replace(location, r":[^:]*\z", "")


def retry_bursts(entries: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Each track's messages in bursts that end when it is silent for more than ``gap_seconds``; those with an error.

    Returns ``trackId, burst_start, burst_end, messages, errors`` and ``gave_up``: whether an error is among
    the messages logged last. Copies, by ``digest``, count once; entries without a tracking id
    or an event time take no part.
    """
    once = entries.where("trackId is not null and event_time is not null").select("digest", "trackId", "event_time", is_error().alias("error")).distinct()
    # Messages of one slot are never further apart than the gap, so only slots need comparing.
    gap = gap_seconds * 1_000_000
    slots = once.groupBy("trackId", F.floor(F.unix_micros("event_time") / gap).alias("slot")).agg(
        F.min("event_time").alias("first"), F.max(F.struct("event_time", "error")).alias("last"), F.count("*").alias("messages"), F.count_if("error").alias("errors")
    )
    in_order = Window.partitionBy("trackId").orderBy("slot")
    silence = F.unix_micros("first") - F.lag(F.unix_micros("last.event_time")).over(in_order)
    bursts = slots.withColumn("silence", silence).withColumn("burst", F.count_if(F.col("silence") > gap).over(in_order))
    found = bursts.groupBy("trackId", "burst").agg(F.min("first").alias("burst_start"), F.max("last").alias("last"), F.sum("messages").alias("messages"), F.sum("errors").alias("errors"))
    return found.where("errors > 0").select("trackId", "burst_start", F.col("last.event_time").alias("burst_end"), "messages", "errors", F.col("last.error").alias("gave_up"))


def thread_history(entries: DataFrame, messages: int = 5) -> DataFrame:
    """The last ``messages`` messages that a thread logged before each of its errors, ``back`` 1 being the nearest.

    Copies, by ``digest``, count once, as the one that arrived first; entries without an event time
    take no part. A message of the thread is any, whatever its tracking id.
    """
    placed = stored(numbered(first_deliveries(entries).where("event_time is not null"), "thread"), "thread-messages")
    errors = placed.where(is_error()).select(F.col("partition").alias("error_partition"), F.col("offset").alias("error_offset"), F.col("thread"), F.col("position").alias("_at"))
    wanted = errors.withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(messages)))).withColumn("position", F.col("_at") - F.col("back"))
    found = wanted.join(placed, ["thread", "position"])
    return found.select("error_partition", "error_offset", "back", "partition", "offset", "event_time", "level", "trackId", "body")


def exact_percentiles(values: DataFrame, group: str, value: str, percents: tuple[int, ...], slice_width: int) -> DataFrame:
    """For each ``group`` the least ``value`` that so many per cent of its values do not exceed, as columns ``p50`` and so on.

    Equal values are counted first, and only the slices of ``slice_width`` that hold a wanted value are read value by value.
    """
    counted = stored(values.groupBy(group, value).agg(F.count("*").alias("_n")).withColumn("_slice", F.floor(F.col(value) / slice_width)), "value-counts")
    sizes = counted.groupBy(group, "_slice").agg(F.sum("_n").alias("_size"))
    whole = Window.partitionBy(group)
    up_to = F.sum("_size").over(whole.orderBy("_slice"))
    sizes = sizes.select(group, "_slice", (up_to - F.col("_size")).alias("_before"), up_to.alias("_up_to"), F.sum("_size").over(whole).alias("_total"))
    percent = F.explode(F.array(*map(F.lit, percents))).alias("_percent")
    wanted = sizes.select("*", percent).withColumn("_rank", F.ceil(F.col("_total") * F.col("_percent") / 100))
    wanted = wanted.where("_before < _rank and _rank <= _up_to").select(group, "_slice", "_percent", (F.col("_rank") - F.col("_before")).alias("_rank"))
    running = F.sum("_n").over(Window.partitionBy(group, "_slice").orderBy(value))
    reached = counted.withColumn("_running", running).join(wanted, [group, "_slice"]).where("_running >= _rank")
    return reached.groupBy(group).agg(*[F.min(F.when(F.col("_percent") == p, F.col(value))).alias(f"p{p}") for p in percents])


def time_to_failure(entries: DataFrame) -> DataFrame:
    """Per source file, how many seconds tracks had run when they had their first error there.

    ``tracks`` is their number; ``p50``, ``p90`` and ``p99`` are the least delays that so many per cent of them do
    not exceed, ``longest`` is the greatest. Entries without a tracking id or an event time take no part.
    """
    timed = entries.where("trackId is not null and event_time is not null").withColumn("file", source_file())
    first_error = F.min(F.when(is_error(), F.struct("event_time", "file")))
    per_track = timed.groupBy("trackId").agg(F.min("event_time").alias("start"), first_error.alias("failure")).where("failure is not null")
    delays = stored(per_track.select("failure.file", (F.unix_micros("failure.event_time") - F.unix_micros("start")).alias("delay")), "failure-delays")
    longest = delays.groupBy("file").agg(F.count("*").alias("tracks"), F.max("delay").alias("longest"))
    found = longest.join(exact_percentiles(delays, "file", "delay", (50, 90, 99), 1_000_000), "file")
    return found.select("file", "tracks", *[(F.col(c) / 1e6).alias(c) for c in ("p50", "p90", "p99", "longest")])


def noisiest_tracks(records: DataFrame, best: int = 20) -> DataFrame:
    """The tracking ids with the most bytes per day and per week, Monday to Sunday.

    ``records`` has ``day``, ``bytes``, ``level`` and ``trackId``, the last two null for a rejected line, which only
    counts in the period's total that ``share`` is measured by. Records without a day are in no period.
    """
    daily = records.where("day is not null").groupBy("day", "trackId").agg(F.count("*").alias("records"), F.sum("bytes").alias("bytes"), F.count_if(is_error()).alias("errors"))
    periods = F.inline(F.array(F.struct(F.lit("day").alias("period"), F.col("day").alias("start")), F.struct(F.lit("week").alias("period"), F.trunc("day", "week").alias("start"))))
    sums = [F.sum(c).alias(c) for c in ("records", "bytes", "errors")]
    counted = stored(daily.select(periods, "trackId", "records", "bytes", "errors").groupBy("period", "start", "trackId").agg(*sums), "track-volumes")
    totals = counted.groupBy("period", "start").agg(F.sum("bytes").alias("_total"))
    rank = F.row_number().over(Window.partitionBy("period", "start").orderBy(F.desc("bytes"), "trackId"))
    ranked = counted.where("trackId is not null").withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.join(totals, ["period", "start"]).select("period", "start", "rank", "trackId", "records", "bytes", "errors", F.try_divide("bytes", "_total").alias("share"))


def _shifts(hours: pd.DataFrame, least_gain: float) -> pd.DataFrame:
    """Split one file's hours where their error share changes most clearly, then each side in the same way."""
    hours = hours.sort_values("hour", ignore_index=True)
    messages, errors = (np.concatenate([[0], hours[c].cumsum()]) for c in ("messages", "errors"))

    def fit(n: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Log-likelihood of k errors among n messages, at their own share."""
        parts = [np.where(part > 0, part * np.log(np.where(part > 0, part, 1) / n), 0.0) for part in (k, n - k)]
        return parts[0] + parts[1]

    found, open_spans = [], [(0, len(hours))]
    while open_spans:
        start, end = open_spans.pop()
        if end - start < 2:
            continue
        cuts = np.arange(start + 1, end)
        before, after = ((messages[b] - messages[a], errors[b] - errors[a]) for a, b in ((start, cuts), (cuts, end)))
        gains = 2 * (fit(*before) + fit(*after) - fit(messages[end] - messages[start], errors[end] - errors[start]))
        best = int(np.flatnonzero(gains >= gains.max() - 1e-6)[0])
        if gains[best] >= least_gain:
            found.append((hours["file"][0], hours["hour"][cuts[best]], before[1][best] / before[0][best], after[1][best] / after[0][best], gains[best]))
            open_spans += [(start, cuts[best]), (cuts[best], end)]
    return pd.DataFrame(found, columns=["file", "hour", "share_before", "share_after", "gain"])


def error_rate_shifts(entries: DataFrame, least_gain: float = 10.0) -> DataFrame:
    """The hours in which a source file's share of errors changed: ``file, hour, share_before, share_after, gain``.

    ``gain`` is twice the log-likelihood won by giving the hours before and after their own shares. Copies, by ``digest``,
    count once; entries without an event time take no part. Messages are counted per file and hour
    first, so one task holds no more than a row for each hour of a file.
    """
    hour = F.date_trunc("hour", "event_time").alias("hour")
    once = entries.where("event_time is not null").select("digest", source_file().alias("file"), hour, is_error().alias("error")).distinct()
    hourly = once.groupBy("file", "hour").agg(F.count("*").alias("messages"), F.count_if("error").alias("errors"))
    return hourly.groupBy("file").applyInPandas(lambda hours: _shifts(hours, least_gain), "file string, hour timestamp, share_before double, share_after double, gain double")


def tail_sample(entries: DataFrame, one_in: int = 20) -> DataFrame:
    """All entries of tracks with an error and of one in so many others, with the ``weight`` that makes up for the rest.

    Whether another track is kept depends on a checksum of its id alone, so it is kept or dropped whole, also in
    later samples. Entries without a tracking id are all kept; for them ``failed`` is null.
    """
    # Written first, so that the join can spread the entries of one long track over tasks.
    failed = stored(entries.where(is_error() & F.col("trackId").isNotNull()).select("trackId").distinct(), "failed-tracks")
    marked = entries.join(failed.withColumn("_failed", F.lit(True)), "trackId", "left")
    has_track = F.col("trackId").isNotNull()
    marked = marked.withColumn("failed", F.when(has_track, F.coalesce("_failed", F.lit(False))))
    sampled = F.crc32(F.col("trackId").cast("binary")) % one_in == 0
    weight = F.when(has_track & ~F.col("failed"), one_in).otherwise(1).cast("bigint")
    return marked.where(~has_track | F.col("failed") | sampled).withColumn("weight", weight).drop("_failed")


def lost_context(entries: DataFrame) -> DataFrame:
    """Context that matches no error by its tracking id, but does once damage to the ids is repaired.

    ``entries`` has ``partition, offset, level, trackId`` and ``repaired_id``. ``errors`` counts the errors with
    the same repaired id; the damage may lie on either side.
    """
    context, errors = entries.where(~is_error()), entries.where(is_error())
    found = stored(errors.select("trackId").where("trackId is not null").distinct(), "error-tracks")
    repaired = stored(errors.where("repaired_id is not null").groupBy("repaired_id").agg(F.count("*").alias("errors")), "repaired-error-tracks")
    return context.join(repaired, "repaired_id").join(found, "trackId", "left_anti").select("partition", "offset", "trackId", "repaired_id", "errors")
