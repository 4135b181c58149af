"""JSON payloads: decoding with the fixed schema, encoding and building them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA, PAYLOAD_TS_FORMAT

# Strict JSON: no single-quoted strings, no NaN or Infinity. Malformed text
# decodes to nulls instead of failing the job.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_SPACE = " \t\n\r"


def complete_object(text: Column, schema: T.StructType) -> Column:
    """Read text that is exactly one JSON object, white space around it aside; anything else gives null.

    The JSON reader stops after the first complete value, so ``{"a":1}}`` alone
    would still decode. The text is therefore read as the first element of an
    array that has to end in a known last element.
    """
    core = F.btrim(text, F.lit(_JSON_SPACE))
    braced = F.when(core.startswith("{") & core.endswith("}"), core)
    listed = T.ArrayType(T.StructType([*schema.fields, T.StructField("_last", T.StringType())]))
    parsed = F.from_json(F.concat(F.lit("["), braced, F.lit(',{"_last":"yes"}]')), listed, JSON_OPTIONS)

    def only(rows: Column) -> Column:
        first, last = F.get(rows, F.lit(0)), F.get(rows, F.lit(1))
        whole = (F.size(rows) == 2) & (last["_last"] == "yes")
        return F.when(whole, F.struct(*[first[name].alias(name) for name in schema.names]))

    # Binding the array to a lambda variable keeps it from being parsed once per use.
    return F.get(F.transform(F.array(parsed), only), F.lit(0))


def decode_payload(text: Column) -> Column:
    """Decode payload text into a struct of level, trackId, body and ts.

    Keys are matched with case; a string gives its content and any other
    non-null value its JSON text (7 gives "7"). A null or missing key gives
    null, and text that is not one complete JSON object gives nulls in all four.
    """
    return complete_object(text, PAYLOAD_SCHEMA)


def payload_columns(struct_col: Column) -> list[Column]:
    """The four payload fields of a decoded struct as top-level columns."""
    return [struct_col.getField(name).alias(name) for name in PAYLOAD_FIELDS]


def encode_payload(level: Column, track_id: Column, body: Column, ts: Column) -> Column:
    """One compact JSON object of the four fields in order, null fields left out."""
    return F.to_json(
        F.struct(level.alias("level"), track_id.alias("trackId"), body.alias("body"), ts.alias("ts"))
    )


def payload_event_time(ts: Column) -> Column:
    """The payload's ISO-8601 ``ts`` text as a UTC timestamp, null when unreadable.

    Accepts ``yyyy-MM-dd'T'HH:mm`` with optional seconds and a fraction of 1 to
    6 digits, then ``Z`` or a ``±hh:mm`` offset.
    """
    return F.try_to_timestamp(ts, F.lit(PAYLOAD_TS_FORMAT))


def payload_ts_text(ts: Column) -> Column:
    """Format a timestamp as the payload's ISO-8601 UTC text.

    ``yyyy-MM-dd'T'HH:mm``, then ``:ss`` unless seconds and fraction are both
    zero, then the shortest exact fraction of 3 or 6 digits when it is not
    zero, then ``Z``. Requires the session time zone to be UTC.
    """
    micros_of_second = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    whole_second = F.pmod(F.unix_seconds(ts), F.lit(60))
    minutes = F.date_format(ts, "yyyy-MM-dd'T'HH:mm")
    seconds = F.date_format(ts, ":ss")
    text = (
        F.when((micros_of_second == 0) & (whole_second == 0), minutes)
        .when(micros_of_second == 0, F.concat(minutes, seconds))
        .when(F.pmod(micros_of_second, F.lit(1000)) == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS"))
        .otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    )
    return F.concat(text, F.lit("Z"))


def tagged_payload(body: Column, ts: Column, tags: Column) -> Column:
    """A tagged message as one JSON payload: its tags plus ``ts`` and ``body``.

    ``ts`` and ``body`` override tags of the same name; a null map counts as
    empty. Null tag values, a null body and a null ts are written as JSON null.
    """
    own_tags = F.map_filter(
        F.coalesce(tags, F.create_map().cast("map<string,string>")),
        lambda k, _v: ~k.isin("ts", "body"),
    )
    fixed = F.create_map(F.lit("ts"), payload_ts_text(ts), F.lit("body"), body.cast("string"))
    return F.to_json(F.map_concat(own_tags, fixed))
