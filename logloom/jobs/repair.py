"""Recover legitimate requests from rejected lines.

The strict parser splits fields on spaces, so it rejects requests with a space in the URI, a ``-`` for
the response size, or no referrer and user agent. This job reparses those lines with a quote-aware parser.
"""

from pyspark.sql import DataFrame, SparkSession

from logloom.functions import addresses, text, times
from logloom.functions.numbers import SIZE_BITS, STATUS_BITS, unsigned_pattern
from logloom.functions.sql import extend, literal
from logloom.jobs.ingest import append_new_lines, read_appended
from logloom.operators.parsing import rejected_lines
from logloom.sources.filesystem import Location
from logloom.sources.tables import SCHEMAS

RECOVERED = "recovered"
UNRECOVERED = "unrecovered"

_SCHEMAS = {
    RECOVERED: f"{SCHEMAS['request_archive']}, reject_reason STRING",
    UNRECOVERED: f"{SCHEMAS['access_lines']}, reject_reason STRING",
}
_QUOTED = '"[^"]*+"'
_RECOVERABLE_PATTERN = (
    rf"\A *{addresses.ADDRESS_PATTERN} +[^ ]+ +[^ ]+ +{times.LOG_TIME_PATTERN} +{_QUOTED}"
    rf" +{unsigned_pattern(STATUS_BITS)} +(?:-|{unsigned_pattern(SIZE_BITS)})(?:\z| +{_QUOTED} +{_QUOTED})"
)


def repair_lines(lines: DataFrame, warehouse: Location) -> None:
    """Append each invalid ``access_lines`` row exactly once to :data:`RECOVERED` or :data:`UNRECOVERED`.

    ``lines`` may also be the quarantine table of ``jobs.ingest``, and ``warehouse`` may be that job's directory.
    Like ingestion, this is idempotent: repeated or interrupted runs neither lose nor duplicate lines.
    """
    append_new_lines(
        lines.select("line_id", "host_id", "file_id", "shipped_at", "raw_line"),
        _reparse_invalid_lines,
        warehouse,
    )


def read_repaired(
    spark: SparkSession, warehouse: Location, table: str = RECOVERED
) -> DataFrame:
    """Read the recovered requests (``request_archive`` schema) or the unrecovered raw lines.

    Both tables include the original line's ``reject_reason``.
    """
    return read_appended(spark, warehouse, table, _SCHEMAS[table]).drop(
        "utc_day", "shipped_day"
    )


def _reparse_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their target ``table`` and, where recoverable, their parsed fields."""
    trimmed_line = r"trim(TRAILING ' \r' FROM raw_line)"
    uri_expr = "trim(substr(_request, length(_first) + 1, length(_request) - length(_first) - length(_last)))"
    parsed_df = extend(
        rejected_lines(lines),
        _line=f"IF(regexp_like({trimmed_line}, {literal(_RECOVERABLE_PATTERN)}), {trimmed_line}, NULL)",
        _tokens=text.leading_tokens("_line", 5),
        _address="get(_tokens, 0)",
        **addresses.address_parts("_address"),
        ip=addresses.canonical_address("_address"),
        remote_user="nullif(get(_tokens, 2), '-')",
        **times.log_time_fields("get(_tokens, 3)", "get(_tokens, 4)"),
        # Split the text after the timestamp on quotes: empty, request, status and size, referrer, spaces, user agent.
        _parts="""split(get(_tokens, 5), '"', 7)""",
        _request="trim(get(_parts, 1))",
        _first="substring_index(_request, ' ', 1)",
        _last="substring_index(_request, ' ', -1)",
        _middle=uri_expr,
        method="IF(_middle = '', '', _first)",
        uri="IF(_middle = '', get(_parts, 1), _middle)",
        protocol="IF(_middle = '', '', _last)",
        _numbers="trim(get(_parts, 2))",
        status="try_cast(substring_index(_numbers, ' ', 1) AS INT)",
        resp_bytes="try_cast(substring_index(_numbers, ' ', -1) AS BIGINT)",
        referrer="nullif(get(_parts, 3), '-')",
        user_agent="nullif(get(_parts, 5), '-')",
        request_id="line_id",
        unread="IF(_line IS NULL, raw_line, NULL)",
        table=f"IF(_line IS NULL, '{UNRECOVERED}', '{RECOVERED}')",
    )
    return parsed_df.drop("raw_line", "ts_local").withColumnRenamed(
        "unread", "raw_line"
    )
