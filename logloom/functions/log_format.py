"""Validation, reject reasons and formatting for the combined log format.

    address ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "method uri protocol" status bytes "ref" "agent"

Fields are positional and space-delimited. Quotes are not interpreted, so a space inside a URI shifts
the later fields, and anything after the user agent's first token is ignored during validation.
"""

from logloom.functions.addresses import ADDRESS_PATTERN
from logloom.functions.numbers import SIZE_BITS, STATUS_BITS, unsigned_pattern
from logloom.functions.sql import literal, literals
from logloom.functions.text import tokens
from logloom.functions.times import CLOCK_TOKEN_PATTERN, OFFSET_TOKEN_PATTERN, log_time

_ANY_TOKEN = "[^ ]+"
_TOKEN_END = "(?![^ ])"

# Required leading tokens, in order, as (pattern, reject reason) pairs.
_GRAMMAR = (
    (ADDRESS_PATTERN, "bad_ip"),
    (_ANY_TOKEN, "missing_user"),
    (_ANY_TOKEN, "missing_user"),
    (CLOCK_TOKEN_PATTERN, "bad_date"),
    (OFFSET_TOKEN_PATTERN, "bad_date"),
    (_ANY_TOKEN, "missing_method"),
    (_ANY_TOKEN, "missing_uri"),
    (_ANY_TOKEN, "missing_protocol"),
    (unsigned_pattern(STATUS_BITS), "bad_status"),
    (unsigned_pattern(SIZE_BITS), "bad_bytes"),
    (_ANY_TOKEN, "missing_referrer"),
    (_ANY_TOKEN, "missing_user_agent"),
)
_PATTERNS, _REASONS = zip(*_GRAMMAR, strict=True)

# Values written to the log line for null request fields.
_PLACEHOLDERS = {
    "remote_user": "-",
    "resp_bytes": 0,
    "referrer": "-",
    "user_agent": "-",
}


def is_valid_line(line: str) -> str:
    """Check whether the line is well formed, using a single regex match."""
    line_pattern = rf"\A *{' +'.join(_PATTERNS)}"
    return f"regexp_like({line}, {literal(line_pattern)})"


def first_failed_check(line: str) -> str:
    """Return the reject reason for an invalid line, determined by counting its valid leading tokens."""
    prefix_pattern = ""
    for pattern in reversed(_PATTERNS):
        prefix_pattern = f"(?: *{pattern}{_TOKEN_END}{prefix_pattern})?"
    valid_tokens = tokens(f"regexp_extract({line}, {literal(prefix_pattern)}, 0)")
    return f"IF(ltrim({line}) != '', get(array({literals(_REASONS)}), size({valid_tokens})), 'empty_line')"


def format_log_field(column: str) -> str:
    """Format a request column for a log line, replacing null with the column's placeholder, if any."""
    if column not in _PLACEHOLDERS:
        return column
    return f"coalesce({column}, {literal(_PLACEHOLDERS[column])})"


def log_line() -> str:
    """Build a log line from typed, unquoted request columns. Values are not escaped."""
    return f"""concat(
        ip, ' - ', {format_log_field("remote_user")}, ' ', {log_time("ts", "utc_offset_min")},
        ' "', method, ' ', uri, ' ', protocol, '" ',
        string(status), ' ', string({format_log_field("resp_bytes")}),
        ' "', {format_log_field("referrer")}, '" "', {format_log_field("user_agent")}, '"')"""
