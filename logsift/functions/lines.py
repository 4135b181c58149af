"""Pattern-layout log lines: parsing into entries and rendering back."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.text import trim_control
from logsift.schemas import ENVELOPE_TIME_FORMAT, LINE_PATTERN, LINE_PREFIX_PATTERN, LINE_TERMINATORS


def _anchored(pattern: str) -> str:
    # Whole-text match: \A and \z, since $ would also match before a final newline.
    return r"\A(?:" + pattern + r")\z"


def line_parts(text: Column, pattern: str = LINE_PATTERN, trimmed: bool = False) -> dict[str, Column]:
    """Expressions for the five fields of a log line and whether it is accepted.

    ``text`` is the decoded record. It is trimmed of control characters and
    spaces (unless ``trimmed`` says it already is), then must wholly match
    ``pattern`` (five groups: time, level, thread, location, message). A line
    is accepted exactly when the match succeeds; its message group is then
    never empty, so the message doubles as the match test.
    """
    line = text if trimmed else trim_control(text)
    regex = _anchored(pattern)
    if pattern == LINE_PATTERN:
        return _standard_line_parts(line, regex)
    msg = F.regexp_extract(line, regex, 5)
    return _fields(
        msg,
        F.regexp_extract(line, regex, 1),
        F.regexp_extract(line, regex, 2),
        F.regexp_extract(line, regex, 3),
        F.regexp_extract(line, regex, 4),
    )


def _fields(msg: Column, time_text: Column, level: Column, raw_thread: Column, location: Column) -> dict[str, Column]:
    return {
        "accepted": F.coalesce(msg != F.lit(""), F.lit(False)),
        "time_text": time_text,
        "level": level,
        "thread": F.trim(F.regexp_replace(raw_thread, r"(?s)\A\[(.*)\]\z", "$1")),
        "location": location,
        "msg": msg,
    }


def envelope_of(line: Column) -> Column:
    """The envelope of a trimmed standard line: everything before its message, or ``""``."""
    return F.regexp_extract(line, r"\A(" + LINE_PREFIX_PATTERN + ")", 1)


def message_after(line: Column, envelope: Column) -> Column:
    """The text that follows the envelope."""
    return line.substr(F.length(envelope) + F.lit(1), F.length(line))


def plain_message(envelope: Column, rest: Column) -> Column:
    """True when the envelope matched and the rest is non-empty with no line terminator.

    Exactly then the whole-line pattern picks this same envelope, because
    the message group can only match such a run to the end of the line.
    """
    clean = (envelope != F.lit("")) & (rest != F.lit(""))
    for terminator in LINE_TERMINATORS:
        clean = clean & ~rest.contains(terminator)
    return clean


def standard_fields(line: Column, envelope: Column, rest: Column, plain: Column) -> dict[str, Column]:
    """The fields of a standard line from its envelope, or from the whole-line pattern when not plain.

    The four envelope fields are read from the short envelope text, so the
    message is scanned once rather than once per field. Lines that are not
    plain fall back to the whole-line pattern, which keeps results exact.
    """
    whole = _anchored(LINE_PATTERN)
    short = r"\A" + LINE_PREFIX_PATTERN + r"\z"

    def group(i: int) -> Column:
        return F.when(plain, F.regexp_extract(envelope, short, i)).otherwise(F.regexp_extract(line, whole, i))

    msg = F.when(plain, rest).otherwise(F.regexp_extract(line, whole, 5))
    return _fields(msg, group(1), group(2), group(3), group(4))


def _standard_line_parts(line: Column, regex: str) -> dict[str, Column]:
    envelope = envelope_of(line)
    rest = message_after(line, envelope)
    return standard_fields(line, envelope, rest, plain_message(envelope, rest))


def envelope_time(time_text: Column) -> Column:
    """The bracketed envelope time as a UTC timestamp, its zone offset applied.

    Reads ``dd/MMM/yyyy:HH:mm:ss Z`` on a 24-hour clock with English month
    abbreviations. Text that does not fit, or names an impossible date such as
    day 32, gives null; nothing rolls over.
    """
    return F.try_to_timestamp(time_text, F.lit(ENVELOPE_TIME_FORMAT))


def render_line(date_time: Column, level: Column, thread: Column, location: Column, msg: Column) -> Column:
    """Render entry fields as a pattern-layout line on a 24-hour UTC clock.

    Level is upper-cased and padded to 5, thread padded to 7; longer fields are
    never cut (``format_string`` pads, unlike ``rpad`` which truncates).
    Requires the session time zone to be UTC.
    """
    stamp = F.date_format(date_time, "dd/MMM/yyyy:HH:mm:ss")
    return F.format_string("[%s +0000] %-5s [%-7s] %s - %s", stamp, F.upper(level), thread, location, msg)
