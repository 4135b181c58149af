"""Payload decoding, encoding and event time, as table operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.payloads import (
    decode_payload,
    encode_payload,
    payload_event_time,
    tagged_payload,
)
from logsift.functions.text import record_text
from logsift.schemas import PAYLOAD_FIELDS

# How late a row may arrive, by event time, before stateful operators drop it.
DEFAULT_LATENESS = "10 seconds"


def with_decoded(df: DataFrame, text: Column, keep: tuple[str, ...] = (), prefix: str = "") -> DataFrame:
    """``keep`` plus the four payload fields of ``text``, named ``prefix + field``.

    The decoded struct is the one element of an array fed to a generator, so
    each text is parsed as JSON once: filters on the fields (such as the
    join's non-null key) stay above the decode instead of being pushed below
    it with a second copy of the parse in their condition.
    """
    fields = ",".join(f"`{prefix}{name}`:string" for name in PAYLOAD_FIELDS)
    payload = decode_payload(F.col("_json_text")).cast(f"struct<{fields}>")
    return df.select(*keep, text.alias("_json_text")).select(*keep, F.inline(F.array(payload)))


def decode_payloads(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode JSON payload records with the fixed schema: ``level, trackId, body, ts``.

    ``value`` may be binary or text. Missing keys give nulls, extra keys are
    ignored, and a record that is not one complete JSON object gives nulls in
    all four. Values are neither trimmed nor case-folded.
    """
    return with_decoded(df, record_text(F.col(value)), keep)


def encode_payloads(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode ``level, trackId, body, ts`` as one compact JSON ``value`` per row."""
    fields = [F.col(name) for name in PAYLOAD_FIELDS]
    return df.select(*keep, encode_payload(*fields).alias("value"))


def with_event_time(
    payloads: DataFrame, ts: str = "ts", name: str = "event_time", watermark: str | None = None
) -> DataFrame:
    """Add ``event_time`` read from the payload ``ts`` text; optionally declare a watermark.

    A missing or unreadable ``ts`` gives a null event time and the row stays.
    With ``watermark`` set, the column becomes the event time of stateful
    streaming operators downstream, which drop rows later than that bound.
    """
    out = payloads.withColumn(name, payload_event_time(F.col(ts)))
    return out.withWatermark(name, watermark) if watermark else out


def build_payloads(
    df: DataFrame, body: str = "body", ts: str = "ts", tags: str = "tags", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Turn tagged messages into JSON log payloads, ``ts`` and ``body`` overriding tags."""
    return df.select(*keep, tagged_payload(F.col(body), F.col(ts), F.col(tags)).alias("value"))
