"""Log ingestion, export and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import quality, templates
from logloom.functions.sql import named_columns
from logloom.jobs import ingest, repair
from logloom.jobs.export import export_logs
from logloom.jobs.pseudonymize import write_pseudonymized
from logloom.jobs.timeline import merge_logs, read_timeline
from logloom.operators.joins import union_all
from logloom.operators.parsing import parse_archive_records, rejected_lines
from logloom.plans.inputs import (
    LOGGED_REQUESTS_SQL,
    SITE_REQUESTS_SQL,
    read_archived_requests,
    offset_sql,
    parse_lines_sql,
)
from logloom.sources.log_files import partition_id_expr, read_log_lines
from logloom.sources.scratch import create_scratch_dir
from logloom.sources.tables import load_table


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lines twice to exercise idempotency, then summarize the request and quarantine tables."""
    lines = load_table(spark, data_dir, "access_lines")
    warehouse_dir = create_scratch_dir(spark)
    ingest.ingest_lines(lines, warehouse_dir)
    ingest.ingest_lines(lines, warehouse_dir)
    return ingest.summarize_ingestion(spark, warehouse_dir)


LOG_INGEST_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT host_id, 'loaded' AS outcome, timezone('UTC', ts)::DATE AS utc_day, count(*) AS line_count,
    sum(resp_bytes)::BIGINT AS resp_bytes, count(DISTINCT ip) AS unique_ips
FROM (SELECT DISTINCT ON (line_id) * FROM requests) GROUP BY ALL
UNION ALL
SELECT host_id, reject_reason, timezone('UTC', shipped_at)::DATE, count(DISTINCT line_id), NULL, NULL
FROM judged WHERE reject_reason IS NOT NULL GROUP BY ALL"""


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into the request archive schema, so any analysis of that table can use them."""
    return parse_archive_records(load_table(spark, data_dir, "access_lines"))


ARCHIVE_LINES_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT DISTINCT line_id AS request_id, host_id, ip, nullif(remote_user, '-') AS remote_user, ts,
    utc_offset_min, method, uri, protocol, status, resp_bytes, nullif(referrer, '-') AS referrer,
    nullif(user_agent, '-') AS user_agent
FROM clean_requests"""


def log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived requests to log files partitioned by server, and read the lines back."""
    output_dir = create_scratch_dir(spark)
    export_logs(read_archived_requests(spark, data_dir), output_dir)
    lines = read_log_lines(spark, output_dir)
    return lines.select(
        *named_columns(host_id=partition_id_expr("host_id"), log_line="raw_line")
    )


_EXPORTED_SQL = f"""{SITE_REQUESTS_SQL},
sent AS (
    SELECT * REPLACE (coalesce(remote_user, '-') AS remote_user, coalesce(resp_bytes, 0) AS resp_bytes,
        coalesce(referrer, '-') AS referrer, coalesce(user_agent, '-') AS user_agent)
    FROM archive),
exported AS (
    SELECT request_id, host_id, printf('%s - %s [%s %s] "%s %s %s" %d %d "%s" "%s"', ip, remote_user,
        strftime(ts_local, '%d/%b/%Y:%H:%M:%S'), {offset_sql("utc_offset_min", "")},
        method, uri, protocol, status, resp_bytes, referrer, user_agent) AS raw_line
    FROM sent)"""
LOG_EXPORT_SQL = f"{_EXPORTED_SQL} SELECT host_id, raw_line AS log_line FROM exported"


def log_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid lines from all servers into one log sorted by UTC time, and read it back with line numbers."""
    output_dir = create_scratch_dir(spark)
    merge_logs(load_table(spark, data_dir, "access_lines"), output_dir)
    return read_timeline(spark, output_dir).withColumnRenamed("raw_line", "log_line")


LOG_TIMELINE_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT row_number() OVER (ORDER BY ts, host_id, line_id) AS line_no, ts, raw_line AS log_line
FROM (SELECT DISTINCT line_id, host_id, ts, raw_line FROM requests)"""


def log_pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize IP addresses and usernames in the archive. For demonstration only, as the secret is public."""
    return write_pseudonymized(
        read_archived_requests(spark, data_dir),
        "sample-secret",
        create_scratch_dir(spark),
    )


def export_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived requests that would be rejected or altered in an export and parse round trip."""
    return quality.find_round_trip_failures(read_archived_requests(spark, data_dir))


EXPORT_LOSSES_SQL = f"""{_EXPORTED_SQL}, {parse_lines_sql("exported")}
SELECT request_id, 'rejected' AS outcome, reject_reason AS detail FROM judged WHERE detail IS NOT NULL
UNION ALL
SELECT request_id, 'changed', CASE
    WHEN got.ip != sent.ip THEN 'ip' WHEN got.remote_user != sent.remote_user THEN 'remote_user'
    WHEN got.ts != sent.ts THEN 'ts'
    WHEN got.utc_offset_min != sent.utc_offset_min THEN 'utc_offset_min'
    WHEN got.method != sent.method THEN 'method' WHEN got.uri != sent.uri THEN 'uri'
    WHEN got.protocol != sent.protocol THEN 'protocol' WHEN got.status != sent.status THEN 'status'
    WHEN got.resp_bytes != sent.resp_bytes THEN 'resp_bytes'
    WHEN got.referrer != sent.referrer THEN 'referrer'
    WHEN got.user_agent != sent.user_agent THEN 'user_agent' END AS detail
FROM clean_requests AS got JOIN sent USING (request_id) WHERE detail IS NOT NULL"""


def parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, duplicate and late lines per log file, to find servers that are misconfigured or not logging."""
    lines, files = (
        load_table(spark, data_dir, name) for name in ("access_lines", "log_files")
    )
    return quality.parse_health(lines, files)


PARSE_HEALTH_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT file_id, file_name, count(line_id) AS line_count,
    line_count - count(DISTINCT line_id) AS repeated_lines, count(reject_reason) AS rejected_lines,
    rejected_lines / nullif(line_count, 0) AS reject_rate,
    first(reject_reason ORDER BY alike DESC, reject_reason) AS top_reason,
    count(*) FILTER (reject_reason IS NULL AND shipped_at > ts + INTERVAL 1 HOUR) AS late_lines
FROM (SELECT *, count(reject_reason) OVER (PARTITION BY file_id, reject_reason) AS alike FROM judged)
FULL JOIN log_files USING (file_id) GROUP BY file_id, file_name"""


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log shipping latency per server, and count negative delays, which indicate clock skew."""
    return quality.shipping_delays(load_table(spark, data_dir, "access_lines"))


SHIPPING_DELAYS_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT host_id, count(*) AS line_count, count(*) FILTER (delay < 0) AS early_lines,
    max(delay) AS max_seconds,
    list_sort(list(delay))[ceil(50 * count(*) / 100)::BIGINT] AS median_seconds,
    list_sort(list(delay))[ceil(95 * count(*) / 100)::BIGINT] AS p95_seconds,
    list_sort(list(delay))[ceil(99 * count(*) / 100)::BIGINT] AS p99_seconds
FROM (SELECT DISTINCT line_id, host_id, floor(epoch(shipped_at) - epoch(ts))::BIGINT AS delay FROM requests)
GROUP BY host_id"""


def reject_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster malformed lines into recurring patterns, with a count and an example for each."""
    return templates.cluster_rejected_lines(
        rejected_lines(load_table(spark, data_dir, "access_lines"))
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job and read back one row per distinct invalid line, with any recovered request fields."""
    warehouse_dir = create_scratch_dir(spark)
    repair.repair_lines(load_table(spark, data_dir, "access_lines"), warehouse_dir)
    fields = (
        "ip",
        "ts",
        "method",
        "uri",
        "protocol",
        "status",
        "resp_bytes",
        "referrer",
        "user_agent",
    )
    recovered = repair.read_repaired(spark, warehouse_dir, repair.RECOVERED)
    unrecovered = repair.read_repaired(spark, warehouse_dir, repair.UNRECOVERED)
    return union_all(
        [
            recovered.selectExpr(
                "request_id AS line_id", "reject_reason", "true AS recovered", *fields
            ),
            unrecovered.selectExpr("line_id", "reject_reason", "false AS recovered"),
        ]
    )


QUARANTINE_REPAIR_SQL = rf"""{LOGGED_REQUESTS_SQL},
invalid AS (
    SELECT DISTINCT line_id, reject_reason, ip, ts, regexp_extract(rtrim(raw_line, ' ' || chr(13)),
        '^ *(?:[^ ]+ +){{5}}"([^"]*)" +(\d+) +(\d+|-)($| +"([^"]*)" +"([^"]*)")',
        ['request', 'status', 'size', 'more', 'referrer', 'agent']) AS found
    FROM judged WHERE reject_reason IS NOT NULL),
repaired AS (
    SELECT line_id, ip, ts, asked.method, IF(asked.uri = '', found.request, asked.uri) AS uri, asked.protocol,
        found.status::INT AS status, try_cast(nullif(found.size, '-') AS BIGINT) AS resp_bytes,
        IF(found.more = '', NULL, nullif(found.referrer, '-')) AS referrer,
        IF(found.more = '', NULL, nullif(found.agent, '-')) AS user_agent
    FROM (SELECT *, regexp_extract(found.request, '^ *([^ ]+) +([^ ].*?) +([^ ]+) *$',
              ['method', 'uri', 'protocol']) AS asked FROM invalid)
    WHERE ip IS NOT NULL AND ts IS NOT NULL AND try_cast(found.status AS USMALLINT) IS NOT NULL
        AND (found.size = '-' OR try_cast(found.size AS UINTEGER) IS NOT NULL))
SELECT line_id, reject_reason, status IS NOT NULL AS recovered, repaired.* EXCLUDE (line_id)
FROM invalid LEFT JOIN repaired USING (line_id)"""
