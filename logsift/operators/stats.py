"""Counts by level, route, keyword and time window.

Every aggregate here is a plain ``groupBy``/``agg`` of built-in expressions,
so Spark combines partial counts on the map side before the shuffle and a
hot level, path or window costs one row per task, not one row per record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.text import ascii_lower, record_text
from logsift.schemas import ERROR_LEVEL, KEYWORDS, PAYLOAD_LEVELS, ROUTE_CONTEXT, ROUTE_ERROR, ROUTE_REJECTED


def _count_if(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def _windowed(time_col: str, duration: str) -> Column:
    return F.window(F.col(time_col), duration).alias("_w")


def _flat_window() -> list[Column]:
    return [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")]


def level_counts(entries: DataFrame, level: str = "level") -> DataFrame:
    """Running count of entries per level, exactly as written: ``level, count``."""
    return entries.groupBy(F.col(level).alias("level")).agg(F.count(F.lit(1)).alias("count"))


def windowed_level_counts(
    entries: DataFrame, duration: str = "1 second", time_col: str = "dateTime", level: str = "level"
) -> DataFrame:
    """Count per level in tumbling windows of ``time_col``; rows with no time are left out.

    Output: ``window_start, window_end, level, count``, one row per window and
    level that holds at least one entry.
    """
    timed = entries.where(F.col(time_col).isNotNull())
    counts = timed.groupBy(_windowed(time_col, duration), F.col(level).alias("level")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(*_flat_window(), "level", "count")


def level_timeline(windowed: DataFrame) -> DataFrame:
    """Windowed counts ordered by window, then level in code-point order."""
    return windowed.orderBy(F.col("window_start").asc(), F.col("level").asc())


def route_totals(routed: DataFrame, route: str = "route") -> DataFrame:
    """Totals of a split: ``total, stderr, stdout, rejected``; zeros for no input."""
    return routed.agg(*route_count_columns(route))


def route_count_columns(route: str = "route") -> list[Column]:
    """Aggregates ``total, stderr, stdout, rejected`` over a routed table."""
    r = F.col(route)
    return [
        F.count(F.lit(1)).alias("total"),
        _count_if(r == F.lit(ROUTE_ERROR)).alias("stderr"),
        _count_if(r == F.lit(ROUTE_CONTEXT)).alias("stdout"),
        _count_if(r == F.lit(ROUTE_REJECTED)).alias("rejected"),
    ]


def windowed_route_totals(
    routed: DataFrame, duration: str = "1 hour", time_col: str = "timestamp", route: str = "route"
) -> DataFrame:
    """Route totals per tumbling window of ``time_col`` (arrival time by default)."""
    counts = routed.groupBy(_windowed(time_col, duration)).agg(*route_count_columns(route))
    return counts.select(*_flat_window(), "total", "stderr", "stdout", "rejected")


def keyword_counts(text: Column, words: tuple[str, ...] = KEYWORDS) -> list[Column]:
    """Aggregates counting rows whose text holds each word anywhere, ASCII case ignored."""
    lowered = ascii_lower(text)
    return [_count_if(lowered.contains(word)).alias(word) for word in words]


def keyword_profile(records: DataFrame, value: str = "value", group_by: tuple[str, ...] = ()) -> DataFrame:
    """Count all records and those containing each level word, in one scan.

    Substring matching, so ``terroris`` counts under ``error`` and one record
    can count under several words. A null value counts only in ``total``.
    With ``group_by`` (e.g. a file path) there is one row per group.
    """
    text = record_text(F.col(value))
    aggs = [F.count(F.lit(1)).alias("total"), *keyword_counts(text)]
    if group_by:
        return records.groupBy(*group_by).agg(*aggs)
    return records.agg(*aggs)


def level_mix(payloads: DataFrame, level: str = "level") -> DataFrame:
    """Counts per payload level and the error share of all rows.

    ``total`` counts every row; each level column counts rows whose payload
    level is exactly that lower-case word. ``error_share`` is null for no rows.
    """
    lv = F.col(level)
    counts = [_count_if(lv == F.lit(name)).alias(name) for name in PAYLOAD_LEVELS]
    mixed = payloads.agg(F.count(F.lit(1)).alias("total"), *counts)
    share = F.try_divide(F.col("error").cast("double"), F.col("total").cast("double"))
    return mixed.select("total", *PAYLOAD_LEVELS, share.alias("error_share"))


def windowed_error_share(
    rows: DataFrame, duration: str = "1 hour", time_col: str = "event_time", level: str = "level"
) -> DataFrame:
    """Per window of ``time_col``: ``total``, ``errors`` (envelope level ``ERROR``), ``error_share``."""
    timed = rows.where(F.col(time_col).isNotNull())
    counts = timed.groupBy(_windowed(time_col, duration)).agg(
        F.count(F.lit(1)).alias("total"), _count_if(F.col(level) == F.lit(ERROR_LEVEL)).alias("errors")
    )
    share = F.try_divide(F.col("errors").cast("double"), F.col("total").cast("double"))
    return counts.select(*_flat_window(), "total", "errors", share.alias("error_share"))


def level_crosscheck(rows: DataFrame, envelope_level: str = "level", payload_level: str = "payload_level") -> DataFrame:
    """Count rows per pair of envelope level and payload level; null is its own group."""
    return rows.groupBy(
        F.col(envelope_level).alias("envelope_level"), F.col(payload_level).alias("payload_level")
    ).agg(F.count(F.lit(1)).alias("count"))


def windowed_arrival_lag(
    rows: DataFrame, bound: str = "10 seconds", duration: str = "1 hour", time_col: str = "event_time", arrival: str = "timestamp"
) -> DataFrame:
    """Per window of event time: rows, rows arriving more than ``bound`` after their event, largest lag.

    The lag is arrival time minus event time, in seconds. The share of late
    rows shows what a watermark of ``bound`` would drop.
    """
    timed = rows.where(F.col(time_col).isNotNull() & F.col(arrival).isNotNull())
    lag = (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(time_col))).cast("double") / F.lit(1_000_000.0)
    late = F.col(arrival) > F.col(time_col) + F.expr(f"INTERVAL {bound}")
    counts = (
        timed.select(_windowed(time_col, duration), lag.alias("_lag"), late.alias("_late"))
        .groupBy("_w")
        .agg(F.count(F.lit(1)).alias("total"), _count_if(F.col("_late")).alias("late"), F.max("_lag").alias("max_lag_seconds"))
    )
    return counts.select(*_flat_window(), "total", "late", "max_lag_seconds")


def repeated_values(records: DataFrame, value: str = "value", scope: tuple[str, ...] = ("topic",)) -> DataFrame:
    """Values that occur more than once: the first copy's ``partition, offset`` and the number of copies.

    Copies are counted per ``scope`` (the topic); the first copy is the one
    with the smallest partition and offset. A null value is never a copy.
    Values are compared byte by byte, by their SHA-256.
    """
    first = F.min(F.struct(F.col("partition"), F.col("offset"))).alias("_first")
    grouped = records.where(F.col(value).isNotNull()).groupBy(*scope, F.sha2(F.col(value).cast("binary"), 256).alias("_digest")).agg(
        first, F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("copies") > 1).select(
        *scope, F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"), "copies"
    )
