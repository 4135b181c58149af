"""Filters and projections that separate errors from ordinary traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.payloads import complete_object
from logsift.functions.text import record_text
from logsift.schemas import ERROR_LEVEL, JSON_LAYOUT_SCHEMA, ROUTE_CONTEXT, ROUTE_ERROR, ROUTE_REJECTED


def error_entries(entries: DataFrame, level: str = "level") -> DataFrame:
    """Entries whose envelope level is exactly ``ERROR``; case and spelling count."""
    return entries.where(F.col(level) == F.lit(ERROR_LEVEL))


def non_error_entries(entries: DataFrame, level: str = "level") -> DataFrame:
    """Entries whose envelope level is anything but exactly ``ERROR``, ``FATAL`` included."""
    return entries.where(F.col(level) != F.lit(ERROR_LEVEL))


def strip_envelope(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep only each entry's message, as ``value``, without checking that it is JSON."""
    return entries.select(*keep, F.col("msg").alias("value"))


def relay_errors(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Copy error-topic records unchanged: value as UTF-8 text, no parsing or dedup."""
    return records.select(*keep, record_text(F.col("value")).alias("value"))


def json_layout_fields(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read JSON-layout records' top-level ``level`` and ``message`` as variants.

    Adds ``raw`` (the record text), ``route`` and ``message_text``: the message
    when it is a JSON string, else null. Routing is ``stderr`` when ``level``
    is exactly the string ``ERROR``, ``stdout`` for any other non-null level
    (lower-case ``error`` included) and ``rejected`` when the level is missing
    or null or the record is not one complete JSON object.
    """
    text = record_text(F.col("value"))
    # The generator keeps filters on the route above the JSON parse.
    layout = F.array(F.struct(complete_object(F.col("raw"), JSON_LAYOUT_SCHEMA).alias("_j")))
    shaped = records.select(*keep, text.alias("raw")).select(*keep, "raw", F.inline(layout))
    level = F.col("_j.level")
    has_level = level.isNotNull() & ~F.expr("is_variant_null(_j.level)")
    level_text = F.expr("try_variant_get(_j.level, '$', 'string')")
    level_is_string = F.expr("schema_of_variant(_j.level)") == F.lit("STRING")
    route = (
        F.when(~F.coalesce(has_level, F.lit(False)), F.lit(ROUTE_REJECTED))
        .when(level_is_string & (level_text == F.lit(ERROR_LEVEL)), F.lit(ROUTE_ERROR))
        .otherwise(F.lit(ROUTE_CONTEXT))
    )
    message_is_string = F.expr("schema_of_variant(_j.message)") == F.lit("STRING")
    message_text = F.when(message_is_string, F.expr("variant_get(_j.message, '$', 'string')"))
    return shaped.select(*keep, "raw", route.alias("route"), message_text.alias("message_text"))


def route_json_logs(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split JSON-layout records by top-level level, forwarding each whole record.

    ``value`` is the record text unchanged on every route, not its message.
    """
    fields = json_layout_fields(records, keep)
    return fields.select(*keep, "route", F.col("raw").alias("value"))
