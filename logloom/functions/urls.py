"""Request path and referrer parsing. Values are not decoded or normalized, apart from lowercasing hosts."""

from logloom.functions.sql import literal
from logloom.functions.text import ascii_lower

# Paths under these prefixes are assets, downloads and service calls rather than pages.
ASSET_PREFIX = "/static/"
DOWNLOAD_PREFIX = "/files/"
SERVICE_PREFIX = "/svc/"


def request_path(uri: str) -> str:
    """Strip the query string and fragment from a URI."""
    return f"substring_index(substring_index({uri}, '?', 1), '#', 1)"


def has_path_prefix(uri: str, *prefixes: str) -> str:
    """Check whether a URI starts with any of the prefixes."""
    return (
        "("
        + " OR ".join(f"startswith({uri}, {literal(prefix)})" for prefix in prefixes)
        + ")"
    )


def is_page(uri: str) -> str:
    """Check whether a URI refers to a page rather than an asset, download or service call."""
    return f"({has_path_prefix(uri, '/')} AND NOT {has_path_prefix(uri, ASSET_PREFIX, DOWNLOAD_PREFIX, SERVICE_PREFIX)})"


def referrer_host(referrer: str) -> str:
    """Extract the lowercased host and port of an HTTP(S) referrer. Any other input yields null."""
    host = f"regexp_extract({referrer}, '^(?i:https?)://([^/?#]*)', 1)"
    return ascii_lower(f"nullif({host}, '')")


def referrer_path(referrer: str) -> str:
    """Extract the path of a referrer that has a :func:`referrer_host`, defaulting to ``/``."""
    return f"concat('/', regexp_extract({referrer}, '^[^/]*//[^/?#]*/([^?#]*)', 1))"
