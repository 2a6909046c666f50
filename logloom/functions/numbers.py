"""Strict unsigned integer parsing, byte size conversion and HTTP status classes."""

from logloom.functions.text import matches

STATUS_BITS = 16
SIZE_BITS = 32

CLIENT_ERROR = "status BETWEEN 400 AND 499"
SERVER_ERROR = "status BETWEEN 500 AND 599"
ANY_ERROR = "status BETWEEN 400 AND 599"


def unsigned_pattern(bits: int) -> str:
    """Build a regex for ASCII digits whose value fits in ``bits`` bits. Leading zeros are allowed."""
    max_value = str(2**bits - 1)
    shorter_patterns = [rf"\d{{1,{len(max_value) - 1}}}"] if len(max_value) > 1 else []
    same_length_patterns = [
        rf"{max_value[:i]}[0-{int(digit) - 1}]\d{{{len(max_value) - i - 1}}}"
        for i, digit in enumerate(max_value)
        if digit != "0"
    ]
    return (
        "0*(?:" + "|".join([*shorter_patterns, *same_length_patterns, max_value]) + ")"
    )


def parse_unsigned(text: str, bits: int) -> str:
    """Parse an unsigned integer of ``bits`` bits (at most 63). Signs, whitespace and overflow yield null."""
    return (
        f"IF({matches(text, unsigned_pattern(bits))}, try_cast({text} AS BIGINT), NULL)"
    )


def bytes_to_mib(size: str) -> str:
    """Convert a byte count to MiB, rounded half to even at two decimal places."""
    return (
        f"CAST(bround(CAST({size} AS DECIMAL(27, 10)) / 1048576, 2) AS DECIMAL(18, 2))"
    )
