"""Column expressions: decoding, parsing and formatting of log text."""

from logsift.functions.lines import (
    envelope_time,
    line_parts,
    render_line,
)
from logsift.functions.payloads import (
    decode_payload,
    encode_payload,
    payload_event_time,
    payload_ts_text,
    tagged_payload,
)
from logsift.functions.text import ascii_lower, contains_word, record_text, trim_control
