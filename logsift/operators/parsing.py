"""Raw log records into entries, routes and a quarantine of rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.lines import (
    envelope_of,
    envelope_time,
    line_parts,
    message_after,
    plain_message,
    standard_fields,
)
from logsift.functions.text import record_text, trim_control
from logsift.schemas import ERROR_LEVEL, LINE_PATTERN, ROUTE_CONTEXT, ROUTE_ERROR, ROUTE_REJECTED

ENTRY_COLUMNS = ("dateTime", "level", "thread", "location", "msg")


def decode_value(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep a record's value as UTF-8 text, with only the ``keep`` columns beside it.

    The Kafka key and the other record metadata are dropped.
    """
    return df.select(*keep, record_text(F.col(value)).alias("value"))


_FIELD_NAMES = ("accepted", "time_text", "level", "thread", "location", "msg")


def _named(parts: dict) -> list[Column]:
    return [parts[name].alias("_accepted" if name == "accepted" else name) for name in _FIELD_NAMES]


def classify_lines(
    df: DataFrame, value: str = "value", keep: tuple[str, ...] = (), pattern: str = LINE_PATTERN
) -> DataFrame:
    """Every record with its parse: ``_accepted``, the five fields and ``raw`` text.

    ``raw`` is the record decoded as UTF-8 and untrimmed. Fields are empty
    strings on rejected rows; use :func:`parse_logs` or :func:`route_logs`
    rather than reading them directly.

    The trimmed line and, for the standard layout, its envelope are computed
    in their own projections, and the fields come from a generator over a
    one-element array. A later filter on the fields then stays above the
    parse instead of being pushed below it with the pattern matches copied
    into its condition, so each record is decoded and matched once.
    """
    decoded = df.select(*keep, record_text(F.col(value)).alias("raw"))
    lined = decoded.select(*keep, "raw", trim_control(F.col("raw")).alias("_line"))
    if pattern == LINE_PATTERN:
        staged = lined.select(*keep, "raw", "_line", envelope_of(F.col("_line")).alias("_envelope")).select(
            *keep, "raw", "_line", "_envelope", message_after(F.col("_line"), F.col("_envelope")).alias("_rest")
        ).select(
            *keep, "raw", "_line", "_envelope", "_rest", plain_message(F.col("_envelope"), F.col("_rest")).alias("_plain")
        )
        parts = standard_fields(F.col("_line"), F.col("_envelope"), F.col("_rest"), F.col("_plain"))
    else:
        staged = lined
        parts = line_parts(F.col("_line"), pattern, trimmed=True)
    return staged.select(*keep, "raw", F.inline(F.array(F.struct(*_named(parts)))))


def parse_logs(
    df: DataFrame, value: str = "value", keep: tuple[str, ...] = (), pattern: str = LINE_PATTERN
) -> DataFrame:
    """Turn raw log records into entries: ``dateTime, level, thread, location, msg``.

    Each record is decoded as UTF-8, trimmed of characters of code 0 to 32 and
    must wholly match the line pattern; other records are dropped (see
    :func:`rejected_lines`). ``level`` and ``location`` are kept as written,
    ``thread`` loses its brackets and padding, ``msg`` starts after the first
    ``" - "`` that follows the location. An unreadable time gives a null
    ``dateTime`` and the entry stays.
    """
    parsed = classify_lines(df, value, keep, pattern).where(F.col("_accepted"))
    return parsed.select(*keep, envelope_time(F.col("time_text")).alias("dateTime"), *ENTRY_COLUMNS[1:])


def parse_logs_with_time_text(
    df: DataFrame, value: str = "value", keep: tuple[str, ...] = (), pattern: str = LINE_PATTERN
) -> DataFrame:
    """As :func:`parse_logs`, also keeping the bracketed ``time_text`` as written."""
    parsed = classify_lines(df, value, keep, pattern).where(F.col("_accepted"))
    return parsed.select(
        *keep, "time_text", envelope_time(F.col("time_text")).alias("dateTime"), *ENTRY_COLUMNS[1:]
    )


def rejected_lines(
    df: DataFrame, value: str = "value", keep: tuple[str, ...] = (), pattern: str = LINE_PATTERN
) -> DataFrame:
    """The records :func:`parse_logs` drops, as untrimmed UTF-8 text (null stays null).

    Null, empty and blank records, multi-line records, lines with no time or an
    empty message and anything else that does not wholly match the pattern. A
    line whose time cannot be read is accepted, not rejected.
    """
    parsed = classify_lines(df, value, keep, pattern).where(~F.col("_accepted"))
    return parsed.select(*keep, F.col("raw").alias("value"))


def route_logs(
    df: DataFrame, value: str = "value", keep: tuple[str, ...] = (), pattern: str = LINE_PATTERN
) -> DataFrame:
    """Split raw records in one pass into ``route`` and ``value``.

    ``stderr`` with the message for accepted lines whose envelope level is
    exactly ``ERROR``; ``stdout`` with the message for every other accepted
    line (``FATAL`` and lower-case ``error`` included); ``rejected`` with the
    untrimmed record text otherwise. The routes partition the input.
    """
    parsed = classify_lines(df, value, keep, pattern)
    accepted = F.col("_accepted")
    route = (
        F.when(~accepted, F.lit(ROUTE_REJECTED))
        .when(F.col("level") == F.lit(ERROR_LEVEL), F.lit(ROUTE_ERROR))
        .otherwise(F.lit(ROUTE_CONTEXT))
    )
    routed_value = F.when(accepted, F.col("msg")).otherwise(F.col("raw"))
    return parsed.select(*keep, route.alias("route"), routed_value.alias("value"))


def error_line_candidates(df: DataFrame, value: str = "value") -> DataFrame:
    """Records that may be error lines: those holding ``"] ERROR "``.

    An accepted line with envelope level exactly ``ERROR`` always holds the
    time's closing bracket, a space, the level and a space, so this cheap
    substring test keeps every error line while skipping the pattern match
    for the large majority of records. Parse the result as usual.
    """
    return df.where(record_text(F.col(value)).contains("] " + ERROR_LEVEL + " "))
