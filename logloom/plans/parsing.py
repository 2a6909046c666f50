"""Query plans for parsing and formatting log lines and individual fields."""

from pyspark.sql import DataFrame, SparkSession

from logloom.functions import numbers, text, times
from logloom.functions.sql import extend, named_columns
from logloom.operators import parsing
from logloom.plans.inputs import (
    LOGGED_REQUESTS_SQL,
    SITE_REQUESTS_SQL,
    read_archived_requests,
    read_logged_requests,
    offset_sql,
    rfc3339_sql,
)
from logloom.sources.tables import load_table

_SELECTED_TOKEN_INDEXES = (0, 6, 11, 12)
_CLEAN_COLUMNS = [column for column in parsing.REQUEST_COLUMNS if column != "ts_local"]


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed request, or return its reject reason if it is malformed."""
    parsed_df = parsing.parse_lines(load_table(spark, data_dir, "access_lines"))
    return parsed_df.selectExpr("line_id", *parsing.REQUEST_COLUMNS, "reject_reason")


LOG_PARSE_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT line_id, {", ".join(parsing.REQUEST_COLUMNS)}, reject_reason FROM requests
UNION ALL BY NAME SELECT line_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL"""


def log_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines as typed requests, keeping field values as logged."""
    return read_logged_requests(spark, data_dir).selectExpr(
        "line_id", *parsing.REQUEST_COLUMNS
    )


LOG_VALID_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT line_id, {", ".join(parsing.REQUEST_COLUMNS)} FROM requests"""


def log_parse_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines as typed requests, with quotes stripped and the full user agent."""
    requests_df = parsing.valid_requests(
        load_table(spark, data_dir, "access_lines"), clean=True
    )
    return requests_df.selectExpr("line_id", *_CLEAN_COLUMNS)


LOG_PARSE_CLEAN_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT line_id, {", ".join(_CLEAN_COLUMNS)} FROM clean_requests"""


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw malformed lines with their reject reason, for inspection and repair."""
    rejected_df = parsing.rejected_lines(load_table(spark, data_dir, "access_lines"))
    return rejected_df.select("line_id", "file_id", "raw_line", "reject_reason")


LOG_REJECTS_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT line_id, file_id, raw_line, reject_reason FROM judged WHERE reject_reason IS NOT NULL"""


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's token count, its IP, URI and user agent tokens, and the token after the user agent."""
    token_exprs = {
        f"token_{index}": text.token_at("tokens", index)
        for index in _SELECTED_TOKEN_INDEXES
    }
    return _load_tokenized_lines(spark, data_dir).select(
        "line_id", *named_columns(token_count="size(tokens)", **token_exprs)
    )


SPLIT_FIELDS_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT line_id, len(t)::INT AS token_count, coalesce(t[1], '') AS token_0,
    coalesce(t[7], '') AS token_6, coalesce(t[12], '') AS token_11, coalesce(t[13], '') AS token_12
FROM tokenized"""


def normalize_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per raw IP token, adding the canonical address and address family where it is valid."""
    ip_counts_df = (
        load_table(spark, data_dir, "access_lines")
        .groupBy(
            *named_columns(ip_text=f"coalesce({text.first_token('raw_line')}, '')")
        )
        .agg(*named_columns(line_count="count(*)"))
    )
    return parsing.with_canonical_ip(ip_counts_df, "ip_text").select(
        "ip_text", "ip", "family", "line_count"
    )


NORMALIZE_IPS_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT ip_text, ip, family, count(*) AS line_count
FROM tokenized JOIN addresses USING (ip_text) GROUP BY ALL"""


def parse_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's timestamp, local time and UTC offset, even if its other fields are invalid."""
    timestamp_expr = (
        f"concat({text.token_at('tokens', 3)}, ' ', {text.token_at('tokens', 4)})"
    )
    timestamps_df = extend(
        _load_tokenized_lines(spark, data_dir, leading=5), stamp=timestamp_expr
    )
    return parsing.with_log_time(timestamps_df, "stamp").select(
        "line_id", "ts", "ts_local", "utc_offset_min"
    )


PARSE_LOG_TIMES_SQL = (
    f"{LOGGED_REQUESTS_SQL} SELECT line_id, ts, ts_local, utc_offset_min FROM fields"
)


def parse_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's status and byte count independently as strict unsigned integers."""
    status_expr = numbers.parse_unsigned(
        text.token_at("tokens", 8), numbers.STATUS_BITS
    )
    size_expr = numbers.parse_unsigned(text.token_at("tokens", 9), numbers.SIZE_BITS)
    lines_df = _load_tokenized_lines(spark, data_dir, leading=10)
    return lines_df.select(
        "line_id", *named_columns(status=f"int({status_expr})", resp_bytes=size_expr)
    )


PARSE_UNSIGNED_SQL = (
    f"{LOGGED_REQUESTS_SQL} SELECT line_id, status, resp_bytes FROM fields"
)


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived request's local hour and day buckets, and their start timestamps."""
    time_cols = ("ts", "utc_offset_min")
    return read_archived_requests(spark, data_dir).select(
        "request_id",
        "utc_offset_min",
        *named_columns(
            ts_local=times.local_timestamp(*time_cols),
            hour_bucket=times.local_timestamp(*time_cols, times.HOUR),
            day_bucket=times.local_date(*time_cols),
            hour_start=times.bucket_start(*time_cols, times.HOUR),
            day_start=times.bucket_start(*time_cols, times.DAY),
        ),
    )


TIME_BUCKETS_SQL = f"""{SITE_REQUESTS_SQL}
SELECT request_id, utc_offset_min, ts_local, date_trunc('hour', ts_local) AS hour_bucket,
    ts_local::DATE AS day_bucket,
    timezone('UTC', hour_bucket - to_minutes(utc_offset_min)) AS hour_start,
    timezone('UTC', day_bucket - to_minutes(utc_offset_min)) AS day_start
FROM archive"""


def format_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each archived request's timestamp in the log, display and RFC 3339 formats."""
    time_cols = ("ts", "utc_offset_min")
    return read_archived_requests(spark, data_dir).select(
        "request_id",
        *named_columns(
            log_time=times.log_time(*time_cols),
            display_time=times.display_time(*time_cols),
            rfc3339_time=times.rfc3339_time(*time_cols),
        ),
    )


FORMAT_TIMES_SQL = f"""{SITE_REQUESTS_SQL}
SELECT request_id,
    strftime(ts_local, '[%d/%b/%Y:%H:%M:%S ') || {offset_sql("utc_offset_min", "")} || ']' AS log_time,
    strftime(ts_local, '%Y-%m-%d %H:%M:%S') AS display_time, {rfc3339_sql("ts_local")} AS rfc3339_time
FROM archive"""


def _load_tokenized_lines(
    spark: SparkSession, data_dir: str, leading: int | None = None
) -> DataFrame:
    tokens_expr = (
        text.leading_tokens("raw_line", leading) if leading else text.tokens("raw_line")
    )
    return extend(load_table(spark, data_dir, "access_lines"), tokens=tokens_expr)
