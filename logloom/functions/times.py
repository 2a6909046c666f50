"""Log timestamps: parsing, bucketing and formatting.

A log timestamp is an instant plus the server's UTC offset; its *local time* is the wall-clock time
in the log line. Spark's ``date_trunc`` and ``date_format`` depend on the session time zone, so this
module uses arithmetic on epoch seconds instead, which gives the same results in any session.
"""

from logloom.functions.text import ascii_lower, matches

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Bucket width in seconds for each date granularity that reports support.
GRANULARITIES = {"none": 1, "hour": HOUR, "day": DAY}

# Month abbreviations used in access logs.
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_VALID_DATE = (
    r"(?:(?:0[1-9]|1\d|2[0-8])/|(?:29|30)/(?!(?i:Feb))|31/(?!(?i:Feb|Apr|Jun|Sep|Nov))"
    rf"|29/(?=(?i:Feb)/{_LEAP_YEAR}))(?i:{_MONTHS.replace(',', '|')})/\d\d\d\d"
)
_CLOCK = r"(?:[01]\d|2[0-3]|\d):[0-5]\d:[0-5]\d"
_OFFSET = r"[+-](?:0\d[0-5]\d|1[0-7][0-5]\d|1800)"
CLOCK_TOKEN_PATTERN = rf"[\[\]]*{_VALID_DATE}:{_CLOCK}"
OFFSET_TOKEN_PATTERN = rf"{_OFFSET}[\[\]]*"
LOG_TIME_PATTERN = f"{CLOCK_TOKEN_PATTERN} +{OFFSET_TOKEN_PATTERN}"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_RFC3339_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"

# A packed time stores epoch seconds in the high bits and the offset, biased to be positive, in the low bits.
_OFFSET_BITS = 12
_OFFSET_BIAS = 2 ** (_OFFSET_BITS - 1)


def bucket_width(dates_by: str) -> int:
    """Return a granularity's bucket width in seconds. Raise ``ValueError`` for an unknown granularity."""
    if dates_by not in GRANULARITIES:
        raise ValueError(
            f"dates_by must be one of {', '.join(GRANULARITIES)}, not {dates_by!r}"
        )
    return GRANULARITIES[dates_by]


def is_log_time(text: str) -> str:
    """Check for a valid log timestamp like ``[05/Feb/2024:07:08:09 -0330]``. Brackets are optional."""
    return matches(text, LOG_TIME_PATTERN)


def log_time_fields(clock_token: str, offset_token: str) -> dict[str, str]:
    """Return expressions for ``ts``, ``ts_local`` and ``utc_offset_min``, preceded by their intermediate columns.

    The tokens are the two parts of a valid log timestamp, e.g. ``[05/Feb/2024:07:08:09`` and ``-0330]``.
    """
    month = f"string(find_in_set({ascii_lower('substr(_clock, 4, 3)')}, '{_MONTHS.lower()}'))"
    iso_datetime = f"concat(substr(_clock, 8, 4), '-', {month}, '-', left(_clock, 2), ' ', substr(_clock, 13))"
    return {
        "_clock": f"substr({clock_token}, instr({clock_token}, '/') - 2)",
        "_hhmm": f"try_cast(left({offset_token}, 5) AS INT)",
        "_offset": "int(_hhmm div 100 * 60 + _hhmm % 100)",
        "_wall": f"try_cast({iso_datetime} AS TIMESTAMP_NTZ)",
        "ts": f"timestamp_seconds(bigint(_wall - {_EPOCH}) - _offset * {MINUTE})",
        "ts_local": "_wall",
        "utc_offset_min": "_offset",
    }


def parse_rfc3339(text: str) -> str:
    """Parse an RFC 3339 timestamp like ``2024-02-05T07:08:09-03:30``. Invalid input yields null."""
    return f"IF({matches(text, _RFC3339_PATTERN)}, try_cast({text} AS TIMESTAMP_LTZ), NULL)"


def period(ts: str, width: int) -> str:
    """Return the index of the ``width``-second UTC period containing a timestamp, starting at 0 at the epoch."""
    return f"floor(unix_seconds({ts}) / {width})"


def period_start(period_index: str, width: int) -> str:
    """Return the start timestamp for a :func:`period` index."""
    return f"timestamp_seconds(({period_index}) * {width})"


def day_number_to_date(day_number: str) -> str:
    """Convert days since the epoch to a date."""
    return f"date_from_unix_date(int({day_number}))"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return day_number_to_date(period(ts, DAY))


def local_epoch_seconds(ts: str, offset: str, width: int = 1) -> str:
    """Return the local time as epoch seconds, rounded down to a multiple of ``width``."""
    seconds = f"(unix_seconds({ts}) + {offset} * {MINUTE})"
    return seconds if width == 1 else f"(floor({seconds} / {width}) * {width})"


def local_timestamp(ts: str, offset: str, width: int = 1) -> str:
    """Return the local time as ``TIMESTAMP_NTZ``, rounded down to a multiple of ``width`` seconds."""
    seconds = local_epoch_seconds(ts, offset, width)
    return f"({_EPOCH} + CAST({seconds} AS INTERVAL SECOND))"


def local_date(ts: str, offset: str) -> str:
    """Return the date in the server's local time."""
    return day_number_to_date(f"floor({local_epoch_seconds(ts, offset)} / {DAY})")


def bucket_start(ts: str, offset: str, width: int) -> str:
    """Return the instant at which a timestamp's local-time bucket starts, using its own UTC offset."""
    return f"timestamp_seconds({local_epoch_seconds(ts, offset, width)} - {offset} * {MINUTE})"


def display_time(ts: str, offset: str) -> str:
    """Format the local time without an offset, e.g. ``2024-02-05 07:08:09``."""
    return f"string({local_timestamp(ts, offset)})"


def rfc3339_time(ts: str, offset: str) -> str:
    """Format a timestamp as RFC 3339, e.g. ``2024-02-05T07:08:09-03:30``, with ``Z`` for a zero offset."""
    suffix = f"IF({offset} = 0, 'Z', {_format_offset(offset, ':')})"
    return f"concat(replace({display_time(ts, offset)}, ' ', 'T'), {suffix})"


def log_time(ts: str, offset: str) -> str:
    """Format a timestamp for an access log, e.g. ``[05/Feb/2024:07:08:09 -0330]``."""
    formatted = display_time(ts, offset)
    month = f"substr('{_MONTHS}', int(substr({formatted}, -14, 2)) * 4 - 3, 3)"
    return (
        f"concat('[', substr({formatted}, -11, 2), '/', {month}, '/', substring_index({formatted}, '-', 1),"
        f" ':', substr({formatted}, -8), ' ', {_format_offset(offset, '')}, ']')"
    )


def pack_time(ts: str, offset: str) -> str:
    """Pack a timestamp and UTC offset into one integer that sorts by timestamp, then offset.

    ``min`` and ``max`` can use hash aggregation on an integer, whereas a struct forces a sort of every row.
    """
    return (
        f"(shiftleft(unix_seconds({ts}), {_OFFSET_BITS}) + {offset} + {_OFFSET_BIAS})"
    )


def unpack_time(packed: str) -> tuple[str, str]:
    """Unpack a :func:`pack_time` value into its timestamp and UTC offset."""
    return (
        f"timestamp_seconds(shiftright({packed}, {_OFFSET_BITS}))",
        f"int(({packed} & {2**_OFFSET_BITS - 1}) - {_OFFSET_BIAS})",
    )


def _format_offset(offset: str, separator: str) -> str:
    return (
        f"concat(IF({offset} < 0, '-', '+'), lpad(string(abs({offset}) div 60), 2, '0'),"
        f" '{separator}', lpad(string(abs({offset}) % 60), 2, '0'))"
    )
