"""Query plans for reports built from log lines, stored summaries and JSON reports from earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from logloom.jobs import reporting, summary_archive
from logloom.operators import frequencies, reports, summaries
from logloom.operators.joins import union_all
from logloom.operators.saved_reports import client_hit_bounds
from logloom.plans.inputs import (
    LOGGED_REQUESTS_SQL,
    read_archived_requests,
    read_logged_requests,
    rfc3339_sql,
)
from logloom.sources.scratch import create_scratch_dir
from logloom.sources.table_store import TableStore
from logloom.sources.tables import load_table


def line_summary_sql(unit: str, scope: str = "0") -> str:
    """Build the DuckDB CTEs ``line_keys`` and ``line_totals``, with date keys truncated to ``unit``."""
    return f"""{LOGGED_REQUESTS_SQL},
line_keys AS (
    SELECT {scope} AS scope, unnest(['ips', 'codes', 'dates', 'agents']) AS dimension,
        unnest([ip, status::TEXT, {rfc3339_sql(f"date_trunc('{unit}', ts_local)")}, user_agent])
            AS hit_key, 1 AS hits
    FROM requests),
line_totals AS (
    SELECT {scope} AS scope, (reject_reason IS NULL)::INT AS total_requests,
        1 - total_requests AS parse_errors, strlen(coalesce(raw_line, '')) + 1 AS file_size,
        IF(reject_reason IS NULL, ts, NULL) AS first_ts, utc_offset_min AS first_offset,
        first_ts AS last_ts, utc_offset_min AS last_offset
    FROM judged)"""


STORED_SUMMARY_SQL = """
stored_keys AS (SELECT 0 AS scope, dimension, hit_key, hits FROM (SELECT DISTINCT * FROM summary_hits)),
stored_totals AS (
    SELECT 0 AS scope, total_requests, parse_errors, file_size,
        first_ts, coalesce(first_offset_min, 0) AS first_offset,
        last_ts, coalesce(last_offset_min, 0) AS last_offset
    FROM (SELECT DISTINCT * FROM summary_totals))"""


def merge_summary_ctes_sql(
    keys_table: str,
    totals_table: str,
    scopes_sql: str = "SELECT 0",
    order: str = "DESC",
) -> str:
    """Build the DuckDB CTEs ``ranked``, ``figures`` and ``sections``, which merge keys and totals per scope."""

    def format_bound_sql(bound: str) -> str:
        return rfc3339_sql(
            f"timezone('UTC', {bound}_ts) + to_minutes({bound}_offset)",
            f"{bound}_offset",
        )

    return f"""
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY scope, dimension ORDER BY hits {order},
        IF(dimension = 'codes', try_cast(hit_key AS INT), 0),
        IF(dimension = 'dates', hit_key[:19], hit_key),
        IF(hit_key[20] = 'Z', 0, try_cast(replace(hit_key[20:], ':', '') AS INT))))::INT AS rank
    FROM (SELECT scope, dimension, hit_key, sum(hits)::BIGINT AS hits FROM {keys_table} GROUP BY ALL)),
figures AS (
    SELECT scope, coalesce(sum(total_requests), 0)::BIGINT AS requests,
        coalesce(sum(parse_errors), 0)::BIGINT AS errors, coalesce(sum(file_size), 0)::BIGINT AS bytes,
        first({format_bound_sql("first")} ORDER BY first_ts NULLS LAST, first_offset) AS start_time,
        last({format_bound_sql("last")} ORDER BY last_ts NULLS FIRST, last_offset) AS end_time
    FROM ({scopes_sql}) AS scopes(scope) FULL JOIN {totals_table} USING (scope) GROUP BY ALL),
sections AS (
    SELECT scope, dimension AS section, rank, hit_key AS item, hits AS amount
    FROM ranked WHERE rank <= 10 AND dimension IN ('ips', 'codes', 'dates')
    UNION ALL
    SELECT scope, unnest(['start', 'end', 'totalRequests', 'parseErrors', 'fileSize', 'uniqueIps',
                          'uniqueUserAgents']), 1, unnest([start_time, end_time]),
        unnest([NULL, NULL, requests, errors, bytes, coalesce(ips, 0), coalesce(agents, 0)])
    FROM figures LEFT JOIN (
        SELECT scope, count(*) FILTER (dimension = 'ips') AS ips,
            count(*) FILTER (dimension = 'agents') AS agents
        FROM ranked GROUP BY ALL) USING (scope))"""


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report over all collected log lines, including the ten busiest hours."""
    summary = summaries.summarize_lines(
        load_table(spark, data_dir, "access_lines"), "hour"
    )
    return reports.flatten_reports(reports.build_report(summary))


FLEET_REPORT_SQL = f"""{line_summary_sql("hour")}, {merge_summary_ctes_sql("line_keys", "line_totals")}
SELECT * EXCLUDE (scope) FROM sections"""


def log_report_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report per host with daily buckets, save it as JSON and read it back."""
    lines_df, hosts_df = (
        load_table(spark, data_dir, name) for name in ("access_lines", "web_hosts")
    )
    reports_df = reporting.save_host_reports(
        lines_df, hosts_df, create_scratch_dir(spark), dates_by="day"
    )
    return reports.flatten_reports(reports_df, ["host_id"])


LOG_REPORT_BY_HOST_SQL = f"""{line_summary_sql("day", "host_id")},
{merge_summary_ctes_sql("line_keys", "line_totals", "SELECT host_id FROM web_hosts")}
SELECT scope AS host_id, * EXCLUDE (scope) FROM sections"""


def ranked_hits(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    descending: bool = True,
    dates_by: str = "hour",
) -> DataFrame:
    """Rank the most frequent clients, status codes and hours in a single table."""
    summary = summaries.summarize_lines(
        load_table(spark, data_dir, "access_lines"), dates_by
    )
    return reports.rank_hits(summary, top_n, descending)


def ranked_hits_rarest(
    spark: SparkSession, data_dir: str, top_n: int = 10, dates_by: str = "hour"
) -> DataFrame:
    """Rank the least frequent clients, status codes and hours in a single table."""
    return ranked_hits(spark, data_dir, top_n, descending=False, dates_by=dates_by)


def _ranked_hits_sql(order: str) -> str:
    return f"""{line_summary_sql("hour")}, {merge_summary_ctes_sql("line_keys", "line_totals", order=order)}
SELECT dimension, rank, hit_key, hits FROM ranked WHERE rank <= 10 AND dimension != 'agents'"""


RANKED_HITS_SQL = _ranked_hits_sql("DESC")
RANKED_HITS_RAREST_SQL = _ranked_hits_sql("ASC")


def summarize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a mergeable summary of each log file and read the summaries back."""
    store = TableStore(spark, create_scratch_dir(spark))
    lines_df, files_df = (
        load_table(spark, data_dir, name) for name in ("access_lines", "log_files")
    )
    summary_archive.summarize_files(lines_df, files_df, store)
    return summary_archive.list_summaries(store)


SUMMARIZE_LOGS_SQL = f"""{line_summary_sql("hour", "file_id")},
{merge_summary_ctes_sql("line_keys", "line_totals", "SELECT file_id FROM log_files")}
SELECT scope AS file_id, dimension, hit_key, hits FROM ranked
UNION ALL
SELECT * FROM (
    SELECT scope, unnest(['totals', 'totals', 'totals', 'start', 'end']),
        unnest(['total_requests', 'parse_errors', 'file_size', start_time, end_time]) AS hit_key,
        unnest([requests, errors, bytes])
    FROM figures)
WHERE hit_key IS NOT NULL"""


def merge_summaries(
    spark: SparkSession, data_dir: str, top_n: int = 10, descending: bool = True
) -> DataFrame:
    """Merge stored summaries into one exact report without rescanning the logs."""
    merged_summary = summaries.merge_stored_summaries(
        *_load_stored_summaries(spark, data_dir)
    )
    return reports.flatten_reports(
        reports.build_report(merged_summary, top_n, descending)
    )


MERGE_SUMMARIES_SQL = f"""WITH {STORED_SUMMARY_SQL}, {merge_summary_ctes_sql("stored_keys", "stored_totals")}
SELECT * EXCLUDE (scope) FROM sections"""


def summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored summary for completeness; run this before merging."""
    return summaries.audit_stored_summaries(*_load_stored_summaries(spark, data_dir))


SUMMARY_AUDIT_SQL = """
WITH sums AS (
    SELECT summary_id, total_requests, sum(IF(dimension = 'ips', hits, 0))::BIGINT AS ip_hits,
        sum(IF(dimension = 'codes', hits, 0))::BIGINT AS code_hits,
        sum(IF(dimension = 'dates', hits, 0))::BIGINT AS date_hits,
        sum(IF(dimension = 'agents', hits, 0))::BIGINT AS agent_hits,
        max(greatest(totals.copies, keys.copies)) > 1 AS saved_twice
    FROM (SELECT *, count(*) AS copies FROM summary_totals GROUP BY ALL) AS totals
    FULL JOIN (SELECT *, count(*) AS copies FROM summary_hits GROUP BY ALL) AS keys USING (summary_id)
    GROUP BY ALL)
SELECT * EXCLUDE (saved_twice),
    CASE WHEN total_requests IS NULL THEN 'no_totals'
         WHEN list_unique([total_requests, ip_hits, code_hits, date_hits, agent_hits]) > 1
         THEN 'mismatch' ELSE 'ok' END AS verdict, saved_twice
FROM sums"""


def union_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time requests per client and per status across summarized, archived and raw logs."""
    dimensions = ("ips", "codes")
    return frequencies.union_hits(
        summaries.deduplicate_stored_hits(
            load_table(spark, data_dir, "summary_hits"), *dimensions
        ),
        frequencies.explode_request_keys(
            read_archived_requests(spark, data_dir), *dimensions
        ),
        frequencies.explode_request_keys(
            read_logged_requests(spark, data_dir), *dimensions
        ),
    )


UNION_HITS_SQL = f"""{line_summary_sql("hour")}, {STORED_SUMMARY_SQL}
SELECT dimension, hit_key, sum(hits)::BIGINT AS hits, count(DISTINCT origin)::INT AS sources
FROM (
    SELECT 1 AS origin, dimension, hit_key, hits FROM stored_keys
    UNION ALL SELECT 2, unnest(['ips', 'codes']), unnest([ip, status::TEXT]), 1 FROM request_archive
    UNION ALL SELECT 3, dimension, hit_key, hits FROM line_keys)
WHERE dimension IN ('ips', 'codes') GROUP BY ALL"""


def union_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct clients and user agents, flagging whether each appears in summaries, log lines or both."""
    summary_keys_df = load_table(spark, data_dir, "summary_hits").filter(
        "dimension IN ('ips', 'agents')"
    )
    line_keys_df = frequencies.explode_request_keys(
        read_logged_requests(spark, data_dir), "ips", "agents"
    )
    return frequencies.union_distinct_keys(
        summaries=summary_keys_df, lines=line_keys_df
    )


UNION_DISTINCT_KEYS_SQL = f"""{line_summary_sql("hour")}
SELECT dimension, hit_key, stored IS NOT NULL AS in_summaries, logged IS NOT NULL AS in_lines
FROM (SELECT DISTINCT dimension, hit_key, 1 AS stored FROM summary_hits)
FULL JOIN (SELECT DISTINCT dimension, hit_key, 1 AS logged FROM line_keys) USING (dimension, hit_key)
WHERE dimension IN ('ips', 'agents')"""


def saved_reports_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved JSON reports into a typed table and a quarantine table, then read both back."""
    raw_df = load_table(spark, data_dir, "saved_reports")
    typed_df, quarantine_df = reporting.load_saved_reports(
        raw_df, create_scratch_dir(spark)
    )
    parsed_cols = [
        column for column in typed_df.columns if column not in raw_df.columns
    ]
    return union_all(
        [
            typed_df.selectExpr("report_id", "true AS readable", *parsed_cols),
            quarantine_df.selectExpr("report_id", "false AS readable"),
        ]
    )


def _integer_sql(document: str, path: str) -> str:
    value = f"try_cast({document} ->> '$.{path}' AS BIGINT)"
    return (
        f"IF(json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT'), {value}, NULL)"
    )


def _string_sql(document: str, path: str) -> str:
    return f"IF(json_type({document}, '$.{path}') = 'VARCHAR', {document} ->> '$.{path}', NULL)"


def _timestamp_sql(path: str) -> str:
    pattern = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"
    text = f"regexp_extract({_string_sql('doc', path)}, '{pattern}')"
    return f"try_cast(nullif({text}, '0001-01-01T00:00:00Z') AS TIMESTAMPTZ)"


_DOCUMENTS_SQL = """
WITH documents AS (
    SELECT *, IF(json_type(parsed, '$.totalRequests') IN ('BIGINT', 'UBIGINT'), parsed, NULL) AS doc
    FROM (SELECT *, try_cast(report_text AS JSON) AS parsed FROM saved_reports))"""

SAVED_REPORTS_LOAD_SQL = f"""{_DOCUMENTS_SQL}
SELECT report_id, doc IS NOT NULL AS readable,
    {_integer_sql("doc", "totalRequests")} AS total_requests,
    {_integer_sql("doc", "uniqueIps")} AS unique_ips,
    {_integer_sql("doc", "uniqueUserAgents")} AS unique_user_agents,
    {_integer_sql("doc", "processingStats.fileSize")} AS file_size,
    {_integer_sql("doc", "processingStats.parseErrors")} AS parse_errors,
    {_timestamp_sql("timeRange.start")} AS start_ts, {_timestamp_sql("timeRange.end")} AS end_ts,
    IF(json_type(doc, '$.ips') = 'ARRAY', json_array_length(doc, '$.ips')::INT, NULL) AS ip_entries,
    {_string_sql("doc", "ips[0].key")} AS first_ip,
    {_integer_sql("doc", "ips[0].hits")} AS first_ip_hits
FROM documents"""


def merge_saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each listed client's request count from truncated top-N lists."""
    return client_hit_bounds(load_table(spark, data_dir, "saved_reports"))


MERGE_SAVED_REPORTS_SQL = f"""{_DOCUMENTS_SQL},
entries AS (
    SELECT report_id, top_n, {_string_sql("entry", "key")} AS ip,
        {_integer_sql("entry", "hits")} AS hits
    FROM (SELECT *, unnest(json_extract(doc, '$.ips[*]')) AS entry FROM documents WHERE is_desc)
    WHERE ip IS NOT NULL AND hits IS NOT NULL),
full_lists AS (
    SELECT list(ip) AS listed, min(hits) AS least_hits
    FROM entries GROUP BY report_id, top_n HAVING count(*) >= top_n),
clients AS (
    SELECT ip, count(DISTINCT report_id) AS report_count, sum(hits)::BIGINT AS hits_min
    FROM entries GROUP BY ALL)
SELECT *, hits_min + (SELECT coalesce(sum(least_hits), 0)::BIGINT FROM full_lists
                      WHERE NOT list_contains(listed, ip)) AS hits_max
FROM clients"""


def _load_stored_summaries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "summary_totals"), load_table(
        spark, data_dir, "summary_hits"
    )
