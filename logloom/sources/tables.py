"""Schemas and loaders for the Parquet tables that describe a fleet of web servers."""

from os import fspath

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.filesystem import Location

SCHEMAS = {
    # Raw lines as received by the collector. Redelivered lines appear as exact duplicate rows.
    "access_lines": (
        "line_id BIGINT, host_id BIGINT, file_id BIGINT, shipped_at TIMESTAMP, raw_line STRING"
    ),
    # Catalog of log files, including empty ones.
    "log_files": "file_id BIGINT, host_id BIGINT, file_name STRING, log_date DATE",
    # Servers and the site each one serves. The site is null for spare hosts.
    "web_hosts": "host_id BIGINT, host_name STRING, site STRING",
    # Typed, unquoted requests. Remote user, response size, referrer and user agent are null if unknown.
    "request_archive": (
        "request_id BIGINT, host_id BIGINT, ip STRING, remote_user STRING, ts TIMESTAMP,"
        " utc_offset_min INT, method STRING, uri STRING, protocol STRING, status INT,"
        " resp_bytes BIGINT, referrer STRING, user_agent STRING"
    ),
    # Bot labels for client IPs. Held-out rows are used for evaluation only, never for training.
    "client_labels": "ip STRING, is_bot BOOLEAN, held_out BOOLEAN",
    # Aggregates retained after a log's raw lines are deleted. Saving a summary twice duplicates its rows.
    "summary_totals": (
        "summary_id BIGINT, host_id BIGINT, total_requests BIGINT, parse_errors BIGINT,"
        " first_ts TIMESTAMP, first_offset_min INT, last_ts TIMESTAMP, last_offset_min INT,"
        " file_size BIGINT"
    ),
    "summary_hits": "summary_id BIGINT, dimension STRING, hit_key STRING, hits BIGINT",
    # JSON reports from previous runs, with the options used for each run.
    "saved_reports": (
        "report_id BIGINT, host_id BIGINT, saved_at TIMESTAMP, top_n INT, is_desc BOOLEAN,"
        " dates_by STRING, report_text STRING"
    ),
    # Usage counter increments. Redelivered changes appear as exact duplicate rows.
    "counter_changes": "change_id BIGINT, counter_key STRING, delta BIGINT, changed_at TIMESTAMP",
}


def load_table(spark: SparkSession, data_dir: Location, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` without running a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{fspath(data_dir)}/{table_name}.parquet"
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) WHERE false"
    )
