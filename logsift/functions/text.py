"""Text helpers that stay inside Catalyst expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.schemas import TRIM_CHARACTERS

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def record_text(value: Column) -> Column:
    """A record value as UTF-8 text, each invalid byte sequence read as U+FFFD.

    Works on binary Kafka values and on strings alike; a null stays null.
    """
    return F.make_valid_utf8(value.cast("string"))


def trim_control(text: Column) -> Column:
    """Strip leading and trailing characters of code 0 to 32 (tabs, CR, LF, ...)."""
    return F.btrim(text, F.lit(TRIM_CHARACTERS))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def contains_word(lowered_text: Column, word: str) -> Column:
    """True where already-lowered text holds ``word`` anywhere, as a substring."""
    return lowered_text.contains(word)
