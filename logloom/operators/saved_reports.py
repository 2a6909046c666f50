"""Strictly parse JSON reports from earlier runs and merge their truncated top-N lists."""

from pyspark.sql import DataFrame

from logloom.functions.sql import extend, named_columns
from logloom.functions.times import parse_rfc3339
from logloom.sources.scratch import materialize_and_measure

# Leaf fields are variants so that type mismatches are detected instead of coerced.
# List entries are kept as JSON strings and parsed individually, so a bad entry does not affect the others.
_REPORT_SCHEMA = """STRUCT<
    ips ARRAY<STRING>, totalRequests VARIANT, uniqueIps VARIANT, uniqueUserAgents VARIANT,
    timeRange STRUCT<start VARIANT, end VARIANT>,
    processingStats STRUCT<fileSize VARIANT, parseErrors VARIANT>>"""
_ENTRY_SCHEMA = "STRUCT<key VARIANT, hits VARIANT>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Sentinel timestamp that older reports use for a log with no requests.
_ZERO_TIMESTAMP = "0001-01-01T00:00:00Z"


def parse_saved_reports(reports: DataFrame) -> DataFrame:
    """Parse ``report_text`` into typed metric columns and a ``readable`` flag.

    A report is readable if it is a single JSON object with an integer ``totalRequests`` of any size.
    Fields that are missing, have the wrong type or overflow 64 bits are null, as are all fields of
    an unreadable report. Unknown fields are ignored, even if duplicated.
    """

    def timestamp_expr(field: str) -> str:
        return parse_rfc3339(
            f"nullif({_strict_cast_expr(f'report.timeRange.{field}', 'STRING')}, '{_ZERO_TIMESTAMP}')"
        )

    return extend(
        _with_parsed_report(reports),
        readable="report IS NOT NULL",
        total_requests=_strict_cast_expr("report.totalRequests", "BIGINT"),
        unique_ips=_strict_cast_expr("report.uniqueIps", "BIGINT"),
        unique_user_agents=_strict_cast_expr("report.uniqueUserAgents", "BIGINT"),
        file_size=_strict_cast_expr("report.processingStats.fileSize", "BIGINT"),
        parse_errors=_strict_cast_expr("report.processingStats.parseErrors", "BIGINT"),
        start_ts=timestamp_expr("start"),
        end_ts=timestamp_expr("end"),
        ip_entries="array_size(listed)",
        first_ip="get(listed, 0).ip",
        first_ip_hits="get(listed, 0).hits",
    ).drop("report", "listed")


def client_hit_bounds(reports: DataFrame) -> DataFrame:
    """Compute lower and upper bounds on the request count of each client listed in a descending report.

    A client missing from a full top-N list had at most as many hits as the list's last entry (its
    ``floor``). The upper bound is therefore the client's listed hits, plus the sum of all floors,
    minus the floors of the lists that contain the client. This avoids a cross join of clients and
    reports. Bounds that overflow 64 bits are null.
    """
    top_lists = extend(
        _with_parsed_report(reports.filter("is_desc")),
        entries="filter(listed, entry -> entry.ip IS NOT NULL AND entry.hits IS NOT NULL)",
        floor="IF(array_size(entries) >= top_n, array_min(entries.hits), 0)::DECIMAL(20)",
    )
    top_lists, totals = materialize_and_measure(
        top_lists.select("report_id", "floor", "entries"),
        floors="string(coalesce(sum(floor), 0))",
    )
    return (
        top_lists.selectExpr("report_id", "floor", "inline(entries)")
        .groupBy("ip", "report_id", "floor")
        .agg(*named_columns(hits="sum(hits::DECIMAL(20))"))
        .groupBy("ip")
        .agg(
            *named_columns(
                report_count="count(*)",
                hits_min="try_cast(sum(hits) AS BIGINT)",
                hits_max=f"try_cast(sum(hits - floor) + {totals['floors']} AS BIGINT)",
            )
        )
    )


def _with_parsed_report(reports: DataFrame) -> DataFrame:
    """Add the parsed ``report`` struct and its ``listed`` clients ``(ip, hits)``, both null if unreadable.

    Spark's JSON parser ignores anything after the first value. To detect trailing content, the text
    is wrapped in an array followed by a sentinel derived from its hash. It is accepted only if the
    sentinel is parsed as the second and last element.
    """
    wrapped_json = (
        """concat('[', report_text, ', {"totalRequests": "', md5(report_text), '"}]')"""
    )
    is_single_value = f"array_size(_values) = 2 AND {_strict_cast_expr('get(_values, 1).totalRequests', 'STRING')} = md5(report_text)"
    has_integer_total = """schema_of_variant(get(_values, 0).totalRequests) != 'STRING'
        AND _as_written.totalRequests RLIKE '^-?[0-9]+$'"""
    # A string containing a JSON object would parse like a real object, but its quotes are escaped in the raw JSON.
    parsed_entry = f"IF(contains(_as_written.ips, text), from_json(text, '{_ENTRY_SCHEMA}', {_STRICT_JSON_OPTIONS}), NULL)"
    typed_entry = f"struct({_strict_cast_expr('entry.key', 'STRING')} AS ip, {_strict_cast_expr('entry.hits', 'BIGINT')} AS hits)"
    return extend(
        reports,
        _values=f"from_json({wrapped_json}, 'ARRAY<{_REPORT_SCHEMA}>', {_STRICT_JSON_OPTIONS})",
        _as_written="from_json(report_text, 'ips STRING, totalRequests STRING')",
        report=f"IF({is_single_value} AND {has_integer_total}, get(_values, 0), NULL)",
        listed=f"transform(transform(report.ips, text -> {parsed_entry}), entry -> {typed_entry})",
    )


def _strict_cast_expr(variant: str, sql_type: str) -> str:
    return f"IF(schema_of_variant({variant}) = '{sql_type}', try_cast({variant} AS {sql_type}), NULL)"
