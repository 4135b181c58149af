"""Record layouts, level names and text patterns shared by every operator."""

from pyspark.sql import types as T

# One record of a message-queue topic, in the shape Spark's Kafka source returns it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The JSON payload a log message carries, read with a fixed schema: four
# nullable strings. Other keys of the payload are ignored.
PAYLOAD_FIELDS = ("level", "trackId", "body", "ts")
PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])

# The top-level fields of a JSON-layout log record that routing needs. Both
# are read as variants so that a JSON null, a string and any other value can
# be told apart.
JSON_LAYOUT_SCHEMA = T.StructType(
    [T.StructField("level", T.VariantType()), T.StructField("message", T.VariantType())]
)

# One line of a rolled log file, as a line reader sees it.
LOG_FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# The pattern-layout log line: time, level, thread, location and message.
# The thread is either bracketed or the shortest run of text before the
# location; the message starts after the first " - " that follows the location.
LINE_PREFIX_PATTERN = r"\[([^\]]+)\] (\S+) +(\[[^\]]*\]|.+?) (\S+) - "
LINE_PATTERN = LINE_PREFIX_PATTERN + r"(.+)"

# Characters that end a line for the pattern's "."; the message may hold none.
LINE_TERMINATORS = ("\n", "\r", "\u0085", "\u2028", "\u2029")

# Envelope time inside the leading brackets, e.g. "05/Mar/2024:10:00:00 +0000".
ENVELOPE_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Payload time: ISO-8601 with optional seconds and a fraction of 1 to 6
# digits, then "Z" or a +hh:mm offset, e.g. "2024-03-05T10:00Z".
PAYLOAD_TS_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]]XXX"

# The one envelope level that counts as an error. Matching is exact: "error",
# "Error" and "FATAL" are ordinary traffic.
ERROR_LEVEL = "ERROR"

# Payload levels as the application writes them, lower case.
PAYLOAD_LEVELS = ("trace", "debug", "warn", "info", "error", "fatal")

# Words the file profile searches for anywhere in a line, in report order.
KEYWORDS = ("trace", "warn", "info", "debug", "error", "fatal")

# Routes of the raw-log split.
ROUTE_ERROR = "stderr"
ROUTE_CONTEXT = "stdout"
ROUTE_REJECTED = "rejected"
ROUTES = (ROUTE_ERROR, ROUTE_CONTEXT, ROUTE_REJECTED)

# Characters that line trimming removes at both ends: codes 0 to 32.
TRIM_CHARACTERS = "".join(chr(code) for code in range(33))
