"""IPv4 and IPv6 addresses: validation, canonicalization (RFC 5952) and subnets."""

from functools import reduce

from logloom.functions.sql import literal
from logloom.functions.text import ascii_lower, matches

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]\d|\d)"
_IPV4 = r"\.".join([_OCTET] * 4)
_HEXTET = r"[0-9a-fA-F]{1,4}+"
_IPV6_FULL = rf"(?:{_HEXTET}:){{6}}(?:{_HEXTET}:{_HEXTET}|{_IPV4})"
# "::" replaces at least one group, so at most seven are explicit; an embedded IPv4 suffix counts as two.
_IPV6_SHORT = (
    rf"(?!(?::*+{_HEXTET}){{7}}(?:\.|:+{_HEXTET}))"
    rf"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?::(?:(?:{_HEXTET}:){{0,6}}(?:{_IPV4}|{_HEXTET}))?"
)
ADDRESS_PATTERN = rf"(?:{_IPV4}|(?:{_IPV6_FULL}|{_IPV6_SHORT})(?:%[^ ]+)?)"

_IPV4_MAPPED_PREFIX = ":0:0:0:0:0:ffff:"
_LEADING_ZEROS = "0+(?=[^:])"
_EXTRA_COLONS_AND_ZEROS = f"::+(?:{_LEADING_ZEROS})?|:{_LEADING_ZEROS}"
_LONE_OUTER_COLONS = "^:(?!:)|(?<!:):$"
# Match the first run of zero groups with no longer run after it, i.e. the leftmost longest run.
_LONGEST_ZERO_RUN = r"\A(.*?)((?::0){2,}+):(?!.*\2:0:)"


def is_address(text: str) -> str:
    """Check whether the text is an IPv4 address without leading zeros, or IPv6 with an optional zone ID."""
    return matches(text, ADDRESS_PATTERN)


def is_ipv6(address: str) -> str:
    """Check whether a valid address is IPv6. IPv4-mapped addresses count as IPv6."""
    return f"contains({address}, ':')"


def address_parts(address: str) -> dict[str, str]:
    """Return ordered intermediate columns that parse a valid address; each may reference earlier ones.

    The columns are null for IPv4. :func:`canonical_address` and :func:`subnet` depend on them.
    """
    hex_tail = f"overlay(lpad(hex({ipv4_to_int('_tail')}), 8, '0'), ':', 5, 0)"
    hex_address = f"IF(contains(_tail, '.'), replace(_ipv6, _tail, {hex_tail}), _ipv6)"
    zero_groups = f"repeat('0:', 8 - size(array_remove(split({hex_address}, ':'), '')))"
    expanded = (
        f"concat(':', replace({hex_address}, '::', concat(':', {zero_groups})), ':')"
    )
    low_groups = (
        "concat(split_part(_groups, ':', 8), lpad(split_part(_groups, ':', 9), 4, '0'))"
    )
    mapped_int = f"IF(startswith(_groups, '{_IPV4_MAPPED_PREFIX}'), bigint(conv({low_groups}, 16, 10)), NULL)"
    return {
        "_ipv6": f"IF({is_ipv6(address)}, substring_index({address}, '%', 1), NULL)",
        "_tail": "substring_index(_ipv6, ':', -1)",
        # All eight groups, without leading zeros and enclosed in colons, e.g. :2001:db8:0:0:0:0:0:1:
        "_groups": ascii_lower(
            f"regexp_replace({expanded}, '{_EXTRA_COLONS_AND_ZEROS}', ':')"
        ),
        "_mapped_ipv4": int_to_ipv4(mapped_int),
    }


def canonical_address(address: str) -> str:
    """Return the canonical form of a valid address. Requires the :func:`address_parts` columns."""
    ipv6 = f"coalesce('::ffff:' || _mapped_ipv4, {_compress_ipv6('_groups')})"
    zone = f"substr({address}, length(_ipv6) + 1)"
    return f"coalesce({ipv6} || {zone}, {address})"


def subnet(address: str) -> str:
    """Return the /24 (IPv4) or /48 (IPv6) subnet of an address. Requires the :func:`address_parts` columns."""
    network = _compress_ipv6("concat(substring_index(_groups, ':', 4), ':0:0:0:0:0:')")
    return f"IF(_ipv6 IS NULL, substring_index({address}, '.', 3) || '.0/24', {network} || '/48')"


def address_bits(address: str) -> str:
    """Convert a valid address to a 32- or 128-digit bit string. Requires the :func:`address_parts` columns."""
    groups = ", ".join(
        f"lpad(conv(split_part(_groups, ':', {i}), 16, 2), 16, '0')"
        for i in range(2, 10)
    )
    return f"IF(_ipv6 IS NULL, lpad(bin({ipv4_to_int(address)}), 32, '0'), concat({groups}))"


def from_bits(bits: str) -> str:
    """Convert a 32- or 128-digit bit string to an address, not necessarily in canonical form."""
    octets = ", ".join(
        f"conv(substr({bits}, {start}, 8), 2, 10)" for start in range(1, 32, 8)
    )
    groups = ", ".join(
        f"conv(substr({bits}, {start}, 16), 2, 16)" for start in range(1, 128, 16)
    )
    return (
        f"IF(length({bits}) = 32, concat_ws('.', {octets}), concat_ws(':', {groups}))"
    )


def ipv4_to_int(address: str) -> str:
    """Convert a dotted-decimal IPv4 address to its 32-bit integer value."""
    octets = (
        f"try_cast(substring_index(substring_index({address}, '.', {i}), '.', -1) AS BIGINT)"
        for i in range(1, 5)
    )
    return reduce(lambda acc, octet: f"(shiftleft({acc}, 8) | {octet})", octets)


def int_to_ipv4(number: str) -> str:
    """Convert a 32-bit integer to a dotted-decimal IPv4 address."""
    octets = (
        f"string(shiftright({number}, {shift}) & 255)" for shift in (24, 16, 8, 0)
    )
    return "concat(" + ", '.', ".join(octets) + ")"


def _compress_ipv6(groups: str) -> str:
    compressed = f"regexp_replace({groups}, {literal(_LONGEST_ZERO_RUN)}, '$1::')"
    return f"regexp_replace({compressed}, '{_LONE_OUTER_COLONS}', '')"
