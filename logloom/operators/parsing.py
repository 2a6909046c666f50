"""Parse raw log lines into typed request records.

A single regular expression validates each line. Fields are then extracted from valid lines by
position, each in its own expression, so Spark can prune those a query does not use. Malformed lines
never raise an error. Input columns are passed through.
"""

from pyspark.sql import DataFrame

from logloom.functions import addresses, log_format, text, times
from logloom.functions.sql import extend, quote_identifiers

REQUEST_COLUMNS = (
    "ip",
    "remote_user",
    "ts",
    "ts_local",
    "utc_offset_min",
    "method",
    "uri",
    "protocol",
    "status",
    "resp_bytes",
    "referrer",
    "user_agent",
)


def parse_lines(
    lines: DataFrame, column: str = "raw_line", clean: bool = False
) -> DataFrame:
    """Add :data:`REQUEST_COLUMNS` and ``reject_reason`` to every line.

    Valid lines have a null ``reject_reason``; invalid lines have null request columns. By default,
    fields are left as logged: method, protocol, referrer and user agent keep their quotes, and the
    user agent is truncated to its first word. With ``clean``, quotes are stripped and the full user
    agent is kept. Both modes accept the same lines.
    """
    line_col = quote_identifiers(column)
    return extend(
        lines,
        _line=f"IF({log_format.is_valid_line(line_col)}, {line_col}, NULL)",
        **_request_field_exprs("_line", clean),
        reject_reason=f"IF(_line IS NULL, {log_format.first_failed_check(line_col)}, NULL)",
    )


def valid_requests(
    lines: DataFrame, column: str = "raw_line", clean: bool = False
) -> DataFrame:
    """Filter to valid lines and add :data:`REQUEST_COLUMNS` as in :func:`parse_lines`."""
    line_col = quote_identifiers(column)
    return extend(
        lines.filter(log_format.is_valid_line(line_col)),
        **_request_field_exprs(line_col, clean),
    )


def rejected_lines(lines: DataFrame, column: str = "raw_line") -> DataFrame:
    """Filter to invalid lines, including nulls, and add their ``reject_reason``."""
    line_col = quote_identifiers(column)
    invalid_lines = lines.filter(f"{log_format.is_valid_line(line_col)} IS NOT TRUE")
    return extend(invalid_lines, reject_reason=log_format.first_failed_check(line_col))


def parse_archive_records(lines: DataFrame) -> DataFrame:
    """Deduplicate ``access_lines`` and parse the valid rows into the ``request_archive`` schema.

    This is the format the analyses expect: unquoted fields, full user agents and null for missing values.
    """
    deduplicated = lines.select("line_id", "host_id", "raw_line").distinct()
    return valid_requests(deduplicated, clean=True).selectExpr(
        "line_id AS request_id",
        "host_id",
        "ip",
        "nullif(remote_user, '-') AS remote_user",
        *("ts", "utc_offset_min", "method", "uri", "protocol", "status", "resp_bytes"),
        "nullif(referrer, '-') AS referrer",
        "nullif(user_agent, '-') AS user_agent",
    )


def with_canonical_ip(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column into a canonical ``ip`` and its ``family``. Invalid addresses yield null."""
    source_col = quote_identifiers(column)
    return extend(
        df.selectExpr(
            "*",
            f"IF({addresses.is_address(source_col)}, {source_col}, NULL) AS _address",
        ),
        **addresses.address_parts("_address"),
        ip=addresses.canonical_address("_address"),
        family=f"CASE {addresses.is_ipv6('_address')} WHEN true THEN 6 WHEN false THEN 4 END",
    ).drop("_address")


def with_log_time(df: DataFrame, column: str) -> DataFrame:
    """Parse a log timestamp into ``ts``, ``ts_local`` and ``utc_offset_min``. Invalid values yield null."""
    source_col = quote_identifiers(column)
    return extend(
        df.selectExpr(
            "*", f"IF({times.is_log_time(source_col)}, {source_col}, NULL) AS _time"
        ),
        **times.log_time_fields(
            text.first_token("_time"), "substring_index(_time, ' ', -1)"
        ),
    ).drop("_time")


def _request_field_exprs(line_col: str, clean: bool) -> dict[str, str]:
    """Return expressions for the request columns, preceded by the intermediate columns they depend on.

    Every value in ``line_col`` must be a valid line or null.
    """
    fields = {
        "_address": text.first_token(line_col),
        **addresses.address_parts("_address"),
        "_tokens": text.leading_tokens(line_col, 11),
        "ip": addresses.canonical_address("_address"),
        "remote_user": _token_expr(2),
        **times.log_time_fields(_token_expr(3), _token_expr(4)),
        "method": _token_expr(5),
        "uri": _token_expr(6),
        "protocol": _token_expr(7),
        "status": f"try_cast({_token_expr(8)} AS INT)",
        "resp_bytes": f"try_cast({_token_expr(9)} AS BIGINT)",
        "referrer": _token_expr(10),
        "user_agent": f"substring_index({_token_expr(11)}, ' ', 1)",
    }
    if clean:
        fields.update(
            method=text.strip_leading(fields["method"], '"'),
            protocol=text.strip_trailing(fields["protocol"], '"'),
            referrer=text.strip_trailing(
                text.strip_leading(fields["referrer"], '"'), '"'
            ),
            user_agent=_full_user_agent_expr(_token_expr(11)),
        )
    return fields


def _token_expr(position: int) -> str:
    return f"get(_tokens, {position})"


def _full_user_agent_expr(remainder: str) -> str:
    """Return an expression for the user agent at the start of ``remainder``, up to its closing quote if any."""
    starts_with_quote = f"""startswith({remainder}, '"')"""
    after_quote = f"substr({remainder}, 2)"
    fallback = (
        f"IF({starts_with_quote}, {after_quote}, substring_index({remainder}, ' ', 1))"
    )
    return rf"""IF({starts_with_quote} AND contains({after_quote}, '"'),
                   substring_index({after_quote}, '"', 1),
                   regexp_replace({fallback}, r'\r\z', ''))"""
